"""Current-state tables for channels and videos, updated from snapshot rows that may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import month_key
from viewledger.operators.groups import max_row_per_group
from viewledger.schemas import MONTHLY_TOTALS, PLAYLIST_VIDEO_KEY, VIDEO_COUNTERS
from viewledger.sources.keyed import merge_into, ensure_table, upsert
from viewledger.streaming.sinks import run_available_now, build_upsert_writer

MILESTONES = (1_000, 10_000, 100_000, 1_000_000)


def track_current_channels(channels: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert the latest channel row for each playlist into ``table``. The merge is idempotent."""
    order_by = [
        "inserted_date",
        "landed_at",
        "subscriber",
        "views",
        "videos",
        "channel_name",
    ]
    updates = channels.select(
        "playlist_id",
        "channel_name",
        "subscriber",
        "views",
        "videos",
        "inserted_date",
        "landed_at",
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_max_by_key(batch_df, table, ["playlist_id"], order_by)

    ensure_table(channels.sparkSession, table, dict(updates.dtypes))
    run_available_now(
        channels.sparkSession,
        {table: updates.writeStream.foreachBatch(merge_batch)},
        checkpoint,
    )


def track_monthly_totals(videos: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain totals per playlist and publication month in ``table``, using each video's latest row.

    The latest rows are stored in ``<table>_contributions``. Totals are recomputed from them rather than
    incremented, so a replayed batch is not double-counted and a month with no remaining videos is removed.
    """
    contributions_table = f"{table}_contributions"
    order_by = ["inserted_date", "landed_at", *VIDEO_COUNTERS, "published_date"]
    updates = videos.select(*PLAYLIST_VIDEO_KEY, *order_by)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            _aggregate_monthly_totals(
                _upsert_max_by_key(
                    batch_df, contributions_table, PLAYLIST_VIDEO_KEY, order_by
                )
            ),
            table,
            ["playlist_id"],
        )

    ensure_table(
        videos.sparkSession, table, dict(_aggregate_monthly_totals(updates).dtypes)
    )
    run_available_now(
        videos.sparkSession,
        {table: updates.writeStream.foreachBatch(merge_batch)},
        checkpoint,
    )


def _upsert_max_by_key(
    batch_df: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the max row per key into a table partitioned by playlist, and return the affected partitions."""
    return merge_into(
        batch_df,
        table,
        ["playlist_id"],
        lambda existing: max_row_per_group(
            existing.unionByName(batch_df), keys, order_by
        ),
    )


def _aggregate_monthly_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(
        "playlist_id", month_key(F.col("published_date")).alias("published_month")
    ).agg(
        F.count("*").alias("video_count"),
        *(F.sum(name).alias(total) for name, total in MONTHLY_TOTALS.items()),
    )


def track_view_progress(
    videos: DataFrame,
    table: str,
    checkpoint: str,
    milestones: Sequence[int] = MILESTONES,
) -> None:
    """Maintain each video's first view count and its earliest snapshot at or above each milestone in ``table``.

    :func:`find_passed_milestones` needs nothing else, so the state per video has a fixed size, and late rows
    update it without special handling.
    """

    def get_earliest_snapshot(condition: Column) -> Column:
        """Return the earliest date matching ``condition`` and its max views. Dates are negated so one max finds both."""
        earliest = F.max(
            F.when(
                condition,
                F.struct((-F.unix_date("inserted_date")).alias("earliness"), "views"),
            )
        )
        return F.struct(
            F.date_from_unix_date(-earliest["earliness"]).alias("reached_on"),
            earliest["views"].alias("views"),
        )

    crossings = (
        get_earliest_snapshot(F.col("views") >= milestone).withField(
            "milestone", F.lit(milestone).cast("bigint")
        )
        for milestone in milestones
    )
    progress = (
        videos.where(F.col("views").isNotNull())
        .groupBy("video_id")
        .agg(
            get_earliest_snapshot(F.lit(True))["views"].alias("first_views"),
            F.array(*crossings).alias("crossings"),
        )
    )
    run_available_now(
        videos.sparkSession,
        {table: build_upsert_writer(progress, table, ["video_id"])},
        checkpoint,
    )


def find_passed_milestones(progress: DataFrame) -> DataFrame:
    """Return the milestones each video passed after its first snapshot, from the :func:`track_view_progress` table."""
    return (
        progress.select("video_id", "first_views", F.inline("crossings"))
        .where(
            F.col("reached_on").isNotNull()
            & (F.col("first_views") < F.col("milestone"))
        )
        .select("video_id", "milestone", "reached_on", "views")
    )
