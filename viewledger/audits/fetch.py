"""Completeness audits for raw API responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.text import is_blank
from viewledger.operators.joins import join_skewed
from viewledger.operators.snapshots import (
    snapshot_dates_subquery,
    collect_snapshot_dates,
)
from viewledger.schemas import PLAYLIST_DAY_KEY
from viewledger.sources.bodies import parse_bodies
from viewledger.sources.catalog import replace_partitions
from viewledger.sources.playlists import listed_videos, parse_pages
from viewledger.sources.responses import (
    ITEM_KEY,
    Responses,
    channel_items,
    explode_items,
    find_invalid_records,
)


def quarantine_responses(responses: Responses, table: str) -> None:
    """Write invalid response bodies and items with their reasons, overwriting the partitions for the audited dates."""
    channels, playlists, videos = (df.select("inserted_date") for df in responses)
    date_filter = F.col("inserted_date").isin(
        collect_snapshot_dates(channels.union(playlists).union(videos))
    )
    replace_partitions(
        find_invalid_records(responses), table, ["inserted_date"], scope=date_filter
    )


def audit_playlist_pages(responses: DataFrame) -> DataFrame:
    """Check whether pagination is ``complete`` for each playlist and date.

    It is complete if the first and last pages exist and every next-page token points to a parsed page.
    """
    is_readable = F.col("video_ids").isNotNull()
    pages = (
        parse_pages(responses)
        .groupBy(*PLAYLIST_DAY_KEY, "page_no")
        .agg(
            F.max(
                F.when(is_readable, F.struct("response_id", "page_token", "next_token"))
            ).alias("page"),
            F.count_if(~is_readable).alias("unreadable"),
        )
    )
    # Emit rows for each page's own token and its next token, so grouping by token matches links to their pages.
    readable_flag = F.col("page").isNotNull().cast("bigint")
    zero = F.lit(0).cast("bigint")
    token_rows = F.stack(
        F.lit(2),
        "page.page_token",
        readable_flag,
        zero,
        "unreadable",
        "page.next_token",
        zero,
        readable_flag,
        zero,
    ).alias("token", "pages", "links", "unreadable")
    token_counts = (
        pages.select(*PLAYLIST_DAY_KEY, token_rows)
        .groupBy(*PLAYLIST_DAY_KEY, "token")
        .agg(*(F.sum(name).alias(name) for name in ("pages", "links", "unreadable")))
    )
    no_token = F.col("token").isNull()
    return (
        token_counts.groupBy(*PLAYLIST_DAY_KEY)
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("unreadable").alias("unreadable"),
            F.sum(
                F.when(~no_token & (F.col("pages") == 0), F.col("links")).otherwise(0)
            ).alias("dangling_tokens"),
            F.bool_or(no_token & (F.col("pages") > 0)).alias("has_first"),
            F.bool_or(no_token & (F.col("links") > 0)).alias("has_last"),
        )
        .withColumn(
            "complete",
            F.col("has_first") & F.col("has_last") & (F.col("dangling_tokens") == 0),
        )
    )


def find_missing_videos(
    playlist_responses: DataFrame, video_responses: DataFrame
) -> DataFrame:
    """Find videos listed in a playlist that have no response item, valid or invalid, on the same date."""
    listed = listed_videos(parse_pages(playlist_responses)).distinct()
    returned = (
        explode_items(video_responses, "struct<id: string>")
        .groupBy(F.col("item.id").alias("video_id"))
        .agg(F.collect_set("inserted_date").alias("returned_on"))
    )
    ever_returned = F.col("returned_on").isNotNull()
    return (
        join_skewed(listed, returned, ["video_id"], "left")
        .where(
            ~ever_returned | ~F.array_contains("returned_on", F.col("inserted_date"))
        )
        .select(
            *PLAYLIST_DAY_KEY, "video_id", ever_returned.alias("returned_other_day")
        )
    )


def tracked_channel_coverage(
    tracked_channels: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return ``times_returned`` and the last non-blank playlist id for each tracked channel and run date."""
    expected = (
        tracked_channels.select("channel_id")
        .dropna()
        .distinct()
        .withColumn("run_dates", snapshot_dates_subquery(responses))
        .select("channel_id", F.explode("run_dates").alias("inserted_date"))
    )
    item_with_playlist = F.when(
        ~is_blank(F.col("playlist_id")), F.struct(*ITEM_KEY, "playlist_id")
    )
    returned = (
        channel_items(responses)
        .groupBy("channel_id", "inserted_date")
        .agg(
            F.count("*").alias("times_returned"),
            F.max(item_with_playlist)["playlist_id"].alias("playlist_id"),
        )
    )
    return expected.join(returned, ["channel_id", "inserted_date"], "left").fillna(
        {"times_returned": 0}
    )


def api_quota_usage(responses: Responses) -> DataFrame:
    """Summarize API quota usage per run and ``source``, including wasted requests.

    ``unreadable`` and ``empty`` count requests that yielded no items. ``items_per_request`` is the mean
    item count of the remaining requests.
    """

    def summarize_usage(source: str, df: DataFrame) -> DataFrame:
        item_count = F.array_size("payload.items")
        return (
            parse_bodies(df, "items", "struct<id: string>")
            .groupBy(F.lit(source).alias("source"), "inserted_date")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(item_count.isNull()).alias("unreadable"),
                F.count_if(item_count == 0).alias("empty"),
                F.avg(F.when(item_count > 0, item_count)).alias("items_per_request"),
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
            )
        )

    return reduce(
        DataFrame.unionByName, map(summarize_usage, responses._fields, responses)
    )
