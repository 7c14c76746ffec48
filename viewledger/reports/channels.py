"""Channel reports.

Inputs are not deduplicated: duplicate video rows are counted again and duplicate channel rows fan out in joins.
The fan-out is computed from row counts rather than materialized, so cost stays linear in the input size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.counters import scale_metric
from viewledger.functions.dates import in_trailing_dates, month_key, month_label
from viewledger.operators.groups import count_by_group, max_row_per_group, top_per_group
from viewledger.operators.joins import repeat_rows
from viewledger.operators.ordered import preview
from viewledger.operators.series import sort_series
from viewledger.operators.snapshots import (
    latest_per_key,
    get_latest_snapshot,
    filter_trailing_months,
)
from viewledger.operators.videos import (
    SnapshotMode,
    attach_latest_channel,
    attach_playlist,
    count_channel_names,
    select_snapshots,
    attach_channel_weights,
)
from viewledger.schemas import PLAYLIST_DAY_KEY, VIDEO_DAY_KEY
from viewledger.scratch import materialize_if_large


def latest_subscribers(channels: DataFrame) -> DataFrame:
    """Return the latest subscriber count per channel name. A renamed channel appears under each name."""
    return latest_per_key(channels, ["channel_name"]).select(
        "channel_name", "subscriber"
    )


def video_counts(dimension: DataFrame, channels: DataFrame) -> DataFrame:
    """Count videos per channel name and playlist in the latest snapshot.

    Each table is filtered to its own latest date. If the dates differ, the join matches no channel name.
    """
    playlist_counts = count_by_group(
        get_latest_snapshot(dimension), PLAYLIST_DAY_KEY, "video_id"
    )
    return (
        attach_channel_weights(playlist_counts, get_latest_snapshot(channels))
        .groupBy("channel_name", "playlist_id")
        .agg(F.sum(F.col("row_count") * F.col("weight")).alias("video_count"))
    )


def publishing_trend(
    dimension: DataFrame,
    channels: DataFrame,
    as_of: date,
    snapshot_mode: SnapshotMode = "all",
) -> DataFrame:
    """Count videos published per channel name and month, from eleven months before ``as_of`` through ``as_of``."""
    recent_videos = select_snapshots(
        dimension, snapshot_mode, in_trailing_dates(F.col("published_date"), as_of)
    )
    monthly_counts = count_by_group(
        recent_videos,
        [
            *PLAYLIST_DAY_KEY,
            month_key(F.col("published_date")).alias("published_month"),
        ],
    )
    trend = (
        attach_channel_weights(monthly_counts, channels)
        .groupBy("channel_name", "published_month")
        .agg(F.sum(F.col("row_count") * F.col("weight")).alias("video_counts"))
        .select("channel_name", "video_counts", "published_month")
    )
    return sort_series(with_month_label(trend), ["channel_name", "published_month"])


def most_viewed_videos(
    facts: DataFrame, dimension: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each playlist's most viewed videos in the latest snapshot, with its latest channel name.

    Ties are kept and null views rank last. Facts without a dimension row are ranked together under a null playlist.
    """
    fact_counts = count_by_group(
        get_latest_snapshot(facts), [*VIDEO_DAY_KEY, "views"], name="fact_rows"
    )
    max_view_facts = max_row_per_group(
        fact_counts, VIDEO_DAY_KEY, ["views", "fact_rows"]
    )
    dimension_counts = count_by_group(
        get_latest_snapshot(dimension),
        [*VIDEO_DAY_KEY, "playlist_id"],
        name="dimension_rows",
    )

    with_playlist = materialize_if_large(
        attach_playlist(
            max_view_facts, dimension_counts, ["playlist_id", "dimension_rows"]
        )
    )
    top_videos = top_per_group(with_playlist, ["playlist_id"], "views")
    with_channel = attach_latest_channel(
        top_videos, count_channel_names(channels), ["channel_name", "channel_rows"]
    )

    repeat_count = (
        F.col("fact_rows")
        * F.coalesce("dimension_rows", F.lit(1))
        * F.coalesce("channel_rows", F.lit(1))
    )
    return repeat_rows(with_channel, repeat_count).select(
        "channel_name", "views", "video_id"
    )


def monthly_views(monthly_totals: DataFrame, as_of: date) -> DataFrame:
    """Return total views in thousands for the twelve publication months ending with the month of ``as_of``."""
    recent_views = filter_trailing_months(
        monthly_totals, "published_month", as_of
    ).select(
        "channel_name",
        scale_metric(F.col("totalviews")).alias("totalviews"),
        "published_month",
    )
    return sort_series(
        with_month_label(recent_views), ["published_month", "channel_name"]
    )


def top_videos_overall(videos: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most viewed videos in the latest snapshot, deduplicated and in deterministic order."""
    # Bitwise NOT reverses the sort order of views, so min() selects the most viewed row.
    sort_key = F.struct(
        F.bitwise_not("views"), "playlist_id", F.isnull("title"), "title", "views"
    )
    deduplicated = (
        get_latest_snapshot(videos)
        .dropna(subset=["views"])
        .groupBy("video_id")
        .agg(F.min(sort_key).alias("best"))
        .select("video_id", "best.playlist_id", "best.title", "best.views")
    )
    return preview(deduplicated, [F.desc("views"), "video_id"], limit)


def with_month_label(rows: DataFrame) -> DataFrame:
    """Add ``publishedmonthyear``, the axis label for ``published_month``."""
    return rows.withColumn("publishedmonthyear", month_label(F.col("published_month")))
