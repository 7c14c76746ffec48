"""Streaming jobs that match a run's channel and video snapshots, regardless of arrival order.

A stream-stream outer join would require a watermark, which drops late rows and delays unmatched ones
until more data arrives. These jobs instead recompute the run dates affected by each batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_skewed
from viewledger.schemas import PLAYLIST_DAY_KEY
from viewledger.scratch import with_size_stats
from viewledger.streaming.sinks import build_date_recompute_writer, run_available_now


def join_videos_to_channels(
    videos: DataFrame,
    channels: DataFrame,
    table: str,
    checkpoint: str,
    within_hours: int = 24,
) -> None:
    """Left join each video row to its run's channel rows that landed ``within_hours`` of it, writing to ``table``.

    Unmatched rows are written immediately with ``matched`` set to false, and replaced if a match arrives later.
    """
    video_rows = videos.select(
        *PLAYLIST_DAY_KEY, "video_id", "views", F.col("landed_at").alias("video_at")
    )
    channel_rows = channels.select(
        *PLAYLIST_DAY_KEY,
        "channel_name",
        "subscriber",
        F.col("landed_at").alias("channel_at")
    )

    def join_arrivals(arrivals: DataFrame) -> DataFrame:
        is_within_window = F.abs(
            F.col("video_at") - F.col("channel_at")
        ) <= F.make_dt_interval(hours=F.lit(within_hours))
        arrived_videos = arrivals.where(F.col("video_at").isNotNull()).select(
            *video_rows.columns
        )
        arrived_channels = arrivals.where(F.col("channel_at").isNotNull()).select(
            *channel_rows.columns
        )
        joined = join_skewed(
            arrived_videos,
            with_size_stats(arrived_channels),
            PLAYLIST_DAY_KEY,
            "left",
            is_within_window,
            spread_by=["video_id", "views"],
        )
        return joined.withColumn("matched", F.col("channel_at").isNotNull()).drop(
            "video_at", "channel_at"
        )

    combined = video_rows.unionByName(channel_rows, allowMissingColumns=True)
    run_available_now(
        videos.sparkSession,
        {table: build_date_recompute_writer(combined, table, join_arrivals)},
        checkpoint,
    )


def track_unmet_deadlines(
    videos: DataFrame,
    channels: DataFrame,
    table: str,
    checkpoint: str,
    grace_hours: int = 6,
) -> None:
    """Maintain a table of playlist-days whose videos have not landed within ``grace_hours`` of their channel row.

    Query ``table`` with :func:`find_overdue_playlists` to exclude those still within the grace period.
    """
    video_arrivals = videos.select(
        *PLAYLIST_DAY_KEY, F.col("landed_at").alias("first_landed_at")
    )
    due_at = F.col("landed_at") + F.make_dt_interval(hours=F.lit(grace_hours))
    deadlines = channels.select(*PLAYLIST_DAY_KEY, due_at.alias("due_at"))

    def get_earliest_times(arrivals: DataFrame) -> DataFrame:
        return arrivals.groupBy(*PLAYLIST_DAY_KEY).agg(
            *(F.min(name).alias(name) for name in ("due_at", "first_landed_at"))
        )

    def find_unmet_deadlines(arrivals: DataFrame) -> DataFrame:
        is_on_time = F.col("first_landed_at") <= F.col("due_at")
        return get_earliest_times(arrivals).where(
            F.col("due_at").isNotNull() & ~is_on_time.eqNullSafe(True)
        )

    combined = deadlines.unionByName(video_arrivals, allowMissingColumns=True)
    run_available_now(
        videos.sparkSession,
        {
            table: build_date_recompute_writer(
                combined, table, find_unmet_deadlines, get_earliest_times
            )
        },
        checkpoint,
    )


def find_overdue_playlists(
    unmet_deadlines: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the unmet deadlines overdue as of ``now`` (UTC). Omit ``now`` to get them all once the streams have ended."""
    is_overdue = (
        F.lit(True)
        if now is None
        else F.col("due_at") < F.lit(now.isoformat()).cast("timestamp_ntz")
    )
    return unmet_deadlines.where(is_overdue).select(
        *PLAYLIST_DAY_KEY, "due_at", "first_landed_at"
    )
