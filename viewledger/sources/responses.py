"""Flatten raw statistics API responses into typed, validated items.

A response table has one row per response, with ``response_id``, ``inserted_date`` and the JSON ``body``.
The ``*_items`` functions return one row per item, with a 1-based ``item_no``, and one row with ``item_no``
0 for each malformed body. ``reason`` is the rejection reason, or null for a valid row;
``evidence`` holds the item's JSON or the malformed body for error reporting.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.counters import to_count
from viewledger.functions.dates import to_published_date
from viewledger.functions.text import is_blank
from viewledger.operators.columns import with_columns_once
from viewledger.schemas import CHANNELS, VIDEOS
from viewledger.sources.bodies import parse_bodies
from viewledger.sources.tables import load_table

# Counter columns mapped to their field names in an item's statistics. The API returns them all as strings.
CHANNEL_STATISTICS = {
    "subscriber": "subscriberCount",
    "views": "viewCount",
    "videos": "videoCount",
}
VIDEO_STATISTICS = {
    "views": "viewCount",
    "likes": "likeCount",
    "favorite": "favoriteCount",
    "comments": "commentCount",
}

# The fields that the jobs read from each kind of item.
CHANNEL_ITEM = """struct<
    id: string,
    snippet: struct<title: string>,
    contentDetails: struct<relatedPlaylists: struct<uploads: string>>,
    statistics: struct<subscriberCount: string, viewCount: string, videoCount: string>>"""
PLAYLIST_ITEM = "struct<contentDetails: struct<videoId: string>>"
VIDEO_ITEM = """struct<
    id: string,
    snippet: struct<title: string, publishedAt: string>,
    statistics: struct<viewCount: string, likeCount: string, favoriteCount: string, commentCount: string>>"""

ITEM_KEY = ("response_id", "item_no")


class Responses(NamedTuple):
    """The three response tables of the daily fetch."""

    channel_responses: DataFrame
    playlist_responses: DataFrame
    video_responses: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Responses":
        """Load the response tables from ``data_dir``."""
        return cls(*(load_table(spark, data_dir, name) for name in cls._fields))

    def where(self, condition: Column) -> "Responses":
        """Apply the same filter to all three tables."""
        return Responses(*(table.where(condition) for table in self))


def explode_items(responses: DataFrame, item_schema: str) -> DataFrame:
    """Explode responses to one row per raw ``item``, plus one row with a null item per malformed body."""
    items = F.col("payload.items")
    return (
        parse_bodies(responses, "items", item_schema)
        .select(
            "response_id",
            "inserted_date",
            items.isNull().alias("unreadable"),
            F.when(items.isNull(), F.col("body")).alias("unreadable_body"),
            F.coalesce(items, F.array(F.lit(None))).alias("items"),
        )
        .select("*", F.posexplode_outer("items").alias("offset", "item"))
        .where(F.col("offset").isNotNull())
        .select(
            "response_id",
            F.when(F.col("unreadable"), 0)
            .otherwise(F.col("offset") + 1)
            .alias("item_no"),
            "inserted_date",
            "item",
            F.coalesce("unreadable_body", F.to_json("item")).alias("evidence"),
        )
    )


def channel_items(responses: DataFrame) -> DataFrame:
    """Parse and validate channel items. The title, uploads playlist and all three counters are required."""
    items = _extract_fields(
        explode_items(responses, CHANNEL_ITEM),
        CHANNEL_STATISTICS,
        channel_id="id",
        playlist_id="contentDetails.relatedPlaylists.uploads",
        channel_name="snippet.title",
    )
    has_missing_counter = F.greatest(*map(F.isnull, CHANNEL_STATISTICS.values()))
    return _with_rejection_reason(
        items,
        missing_field=F.isnull("channel_name")
        | is_blank(F.col("playlist_id"))
        | has_missing_counter,
        bad_counter=_has_invalid_counter(CHANNEL_STATISTICS),
    )


def playlist_items(responses: DataFrame) -> DataFrame:
    """Parse and validate playlist items. The video id is required."""
    items = _extract_fields(
        explode_items(responses, PLAYLIST_ITEM), {}, video_id="contentDetails.videoId"
    )
    return _with_rejection_reason(items, missing_field=is_blank(F.col("video_id")))


def video_items(responses: DataFrame) -> DataFrame:
    """Parse and validate video items. The id, title and publication time are required; counters are optional."""
    items = _extract_fields(
        explode_items(responses, VIDEO_ITEM),
        VIDEO_STATISTICS,
        video_id="id",
        title="snippet.title",
        published_at="snippet.publishedAt",
    )
    return _with_rejection_reason(
        items.withColumn("published_date", to_published_date(F.col("published_at"))),
        missing_field=is_blank(F.col("video_id"))
        | F.isnull("title")
        | F.isnull("published_at"),
        bad_date=F.isnull("published_date"),
        bad_counter=_has_invalid_counter(VIDEO_STATISTICS),
    )


def flatten_channels(responses: DataFrame) -> DataFrame:
    """Return one typed row per channel item, with nulls for invalid fields."""
    items = channel_items(responses).where(F.col("item_no") > 0)
    return items.select(*ITEM_KEY, "inserted_date", "channel_id", *CHANNELS.fields)


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Return one typed row per video item, with nulls for invalid fields."""
    return (
        video_items(responses)
        .where(F.col("item_no") > 0)
        .select(*ITEM_KEY, "inserted_date", *VIDEOS.fields)
    )


def find_invalid_records(responses: Responses) -> DataFrame:
    """Return the rejected bodies and items from all three tables, with the table name in ``source``."""
    channels, playlists, videos = (
        flatten(table)
        .where(F.col("reason").isNotNull())
        .select(
            F.lit(source).alias("source"),
            *ITEM_KEY,
            "reason",
            "evidence",
            "inserted_date",
        )
        for (source, table), flatten in zip(
            responses._asdict().items(), (channel_items, playlist_items, video_items)
        )
    )
    return channels.unionByName(playlists).unionByName(videos)


def _extract_fields(
    items: DataFrame, counter_fields: dict[str, str], **paths: str
) -> DataFrame:
    """Replace the ``item`` struct with its fields at ``paths`` and its counters, both raw and parsed."""
    paths |= {field: f"statistics.{field}" for field in counter_fields.values()}
    flattened = items.withColumns(
        {name: F.col(f"item.{path}") for name, path in paths.items()}
    ).drop("item")
    return with_columns_once(
        flattened,
        {name: to_count(F.col(field)) for name, field in counter_fields.items()},
    )


def _has_invalid_counter(counter_fields: dict[str, str]) -> Column:
    return F.greatest(
        *(F.isnotnull(field) & F.isnull(name) for name, field in counter_fields.items())
    )


def _with_rejection_reason(items: DataFrame, **checks: Column) -> DataFrame:
    """Add a ``reason`` column with the name of the first check that each item fails."""
    reason = F.when(F.col("item_no") == 0, "bad_body")
    for name, failed in checks.items():
        reason = reason.when(failed, name)
    return with_columns_once(items, {"reason": reason})
