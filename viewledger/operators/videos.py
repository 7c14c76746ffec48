"""Projections and joins of the video and channel tables that many jobs share."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.counters import resolve_choice
from viewledger.operators.groups import count_by_group, distinct_values
from viewledger.operators.joins import join_null_safe, join_skewed
from viewledger.operators.snapshots import latest_per_key, get_latest_snapshot
from viewledger.schemas import (
    PLAYLIST_DAY_KEY,
    PLAYLIST_VIDEO_KEY,
    VIDEO_COUNTERS,
    VIDEO_DAY_KEY,
)
from viewledger.scratch import fits_broadcast, with_size_stats

SnapshotMode = Literal["all", "latest"]


def select_snapshots(
    videos_df: DataFrame, snapshots: SnapshotMode, predicate: Column | None = None
) -> DataFrame:
    """Select ``all`` snapshots, in which case a video counts once per date, or only each playlist's ``latest``.

    Only rows matching ``predicate`` are returned, but the latest snapshot is determined before filtering.
    """
    if snapshots not in ("all", "latest"):
        raise ValueError(f"snapshots must be 'all' or 'latest', not {snapshots!r}")
    filtered_df = videos_df if predicate is None else videos_df.where(predicate)
    return (
        filtered_df
        if snapshots == "all"
        else latest_per_key(filtered_df, ["playlist_id"], dated_by=videos_df)
    )


def filter_channels_by_name(channels_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the channel rows whose ``channel_name`` is in ``names``."""
    return channels_df.where(F.col("channel_name").isin(*names))


def filter_by_playlists(videos_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Return the video rows whose playlist appears in ``channels_df`` on any date."""
    return join_skewed(
        videos_df,
        with_size_stats(distinct_values(channels_df, ["playlist_id"])),
        ["playlist_id"],
        "left_semi",
    )


def cast_counters(videos_df: DataFrame) -> DataFrame:
    """Cast the four video counters to bigint, regardless of their input types."""
    schema = videos_df.schema
    return videos_df.withColumns(
        {
            name: resolve_choice(F.col(name), schema[name].dataType)
            for name in VIDEO_COUNTERS
        }
    )


def build_video_dimension(videos_df: DataFrame) -> DataFrame:
    """Select each video's descriptive attributes per snapshot. Duplicates are preserved."""
    return videos_df.select(
        "playlist_id", "video_id", "title", "inserted_date", "published_date"
    )


def build_video_daily_facts(videos_df: DataFrame) -> DataFrame:
    """Select each video's counters per snapshot. The playlist is stored in the dimension."""
    return cast_counters(videos_df).select(*VIDEO_COUNTERS, *VIDEO_DAY_KEY)


def attach_channel(
    videos_df: DataFrame,
    channels_df: DataFrame,
    columns: Sequence[str] = ("channel_name",),
) -> DataFrame:
    """Left join each video row to all channel rows with the same playlist and date."""
    return join_skewed(
        videos_df,
        channels_df.select(*PLAYLIST_DAY_KEY, *columns),
        PLAYLIST_DAY_KEY,
        "left",
    )


def attach_playlist(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    columns: Sequence[str] = ("playlist_id",),
) -> DataFrame:
    """Left join each fact to all dimension rows with the same video and date.

    One video can be in very many playlists. A left join cannot split a skewed right side, so for a
    large dimension the matched and unmatched facts are computed separately.
    """
    lookup_df = dimension_df.select(*VIDEO_DAY_KEY, *columns)
    if fits_broadcast(lookup_df):
        return join_null_safe(facts_df, lookup_df, VIDEO_DAY_KEY, "left")
    unmatched_df = join_skewed(
        facts_df, distinct_values(lookup_df, VIDEO_DAY_KEY), VIDEO_DAY_KEY, "left_anti"
    )
    return unmatched_df.unionByName(
        join_skewed(lookup_df, facts_df, VIDEO_DAY_KEY, spread_by=columns),
        allowMissingColumns=True,
    )


def attach_latest_channel(
    df: DataFrame, channels_df: DataFrame, columns: Sequence[str] = ("channel_name",)
) -> DataFrame:
    """Left join each row, regardless of its date, to its playlist's rows in the latest channel snapshot."""
    return join_skewed(
        df,
        get_latest_snapshot(channels_df).select("playlist_id", *columns),
        ["playlist_id"],
        "left",
    )


def count_channel_names(channels_df: DataFrame) -> DataFrame:
    """Count rows per playlist, date and channel name as ``channel_rows``."""
    return count_by_group(
        channels_df, [*PLAYLIST_DAY_KEY, "channel_name"], name="channel_rows"
    )


def attach_channel_weights(totals_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Attach ``channel_name`` to pre-aggregated video rows, with a ``weight`` for duplicate channel rows.

    Multiplying a total by its weight gives the same result as joining every video row to every matching
    channel row, without the join fan-out.
    """
    joined_df = totals_df.join(
        count_channel_names(channels_df), list(PLAYLIST_DAY_KEY), "left"
    )
    return joined_df.withColumn("weight", F.coalesce("channel_rows", F.lit(1))).drop(
        "channel_rows"
    )


def deduplicate_readings(videos_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping each counter's maximum and the earliest ``published_date``."""
    max_counters = (F.max(name).alias(name) for name in VIDEO_COUNTERS)
    return videos_df.groupBy(*keys).agg(
        *max_counters, F.min("published_date").alias("published_date")
    )


def get_latest_playlist_videos(videos_df: DataFrame) -> DataFrame:
    """Return one row per playlist and video, from each playlist's latest snapshot."""
    return deduplicate_readings(
        select_snapshots(videos_df, "latest"), PLAYLIST_VIDEO_KEY
    )
