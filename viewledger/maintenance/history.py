"""Corrections and retention for the raw video history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import week_start
from viewledger.operators.groups import distinct_values, max_row_per_group
from viewledger.operators.joins import upsert_rows
from viewledger.operators.sieves import might_be_in, might_be_duplicate
from viewledger.operators.snapshots import latest_per_key, collect_snapshot_dates
from viewledger.schemas import PLAYLIST_DAY_KEY, VIDEO_COUNTERS, VIDEOS
from viewledger.scratch import fits_broadcast, materialize, with_size_stats
from viewledger.session import cached
from viewledger.sources.catalog import read_table, replace_partitions
from viewledger.sources.raw_csv import select_rejected_records, select_valid_rows

HISTORY_COLUMNS = (*PLAYLIST_DAY_KEY, *VIDEOS.fields, "landed_at")


def merge_landed_files(
    records_df: DataFrame, history_table: str, rejects_table: str
) -> DataFrame:
    """Merge the records of new, late and corrected video files into a history table partitioned by date.

    A playlist and date with a sound record gets exactly its sound records. Only the dates concerned are
    rewritten, and their other playlists are carried over. Unsound records go to ``rejects_table``.
    Returns each merged playlist and date with its ``action``: ``inserted`` or ``replaced``.
    """
    with cached(records_df):
        replace_partitions(
            select_rejected_records(records_df), rejects_table, ["inserted_date"]
        )
        valid_df = select_valid_rows(records_df, HISTORY_COLUMNS)
        history_df = read_table(records_df.sparkSession, history_table)
        affected_df = history_df.where(
            F.col("inserted_date").isin(collect_snapshot_dates(valid_df))
        )

        existing_keys_df = distinct_values(affected_df, PLAYLIST_DAY_KEY).withColumn(
            "action", F.lit("replaced")
        )
        actions_df = distinct_values(valid_df, PLAYLIST_DAY_KEY).join(
            existing_keys_df, list(PLAYLIST_DAY_KEY), "left"
        )
        result_df = materialize(
            actions_df.fillna({"action": "inserted"}), "merge-actions"
        )

        replace_partitions(
            upsert_rows(affected_df, valid_df, PLAYLIST_DAY_KEY),
            history_table,
            ["inserted_date"],
        )
    return result_df


def replace_reruns(videos: DataFrame) -> DataFrame:
    """Deduplicate to one row per playlist, date and video.

    A rerun supersedes earlier files for the same playlist and date, and remaining ties go to the row with the highest
    values. For large inputs, rows with a unique key and no rerun bypass the shuffle.
    """
    if fits_broadcast(videos):
        return _deduplicate_videos(videos)
    landed_df = videos.dropna(subset=["landed_at"]).select(*HISTORY_COLUMNS)
    rerun_flags_df = landed_df.groupBy(*PLAYLIST_DAY_KEY).agg(
        (F.min("landed_at") < F.max("landed_at")).alias("was_rerun")
    )
    maybe_rerun = might_be_in(
        with_size_stats(rerun_flags_df.where("was_rerun")), PLAYLIST_DAY_KEY
    )
    needs_dedup = maybe_rerun | might_be_duplicate(
        landed_df, [*PLAYLIST_DAY_KEY, "video_id"]
    )
    return _deduplicate_videos(landed_df.where(needs_dedup)).unionByName(
        landed_df.where(~needs_dedup)
    )


def _deduplicate_videos(videos: DataFrame) -> DataFrame:
    latest_load_df = latest_per_key(videos, PLAYLIST_DAY_KEY, "landed_at")
    order_by = [*VIDEO_COUNTERS, "title", "published_date", "landed_at"]
    return max_row_per_group(
        latest_load_df, [*PLAYLIST_DAY_KEY, "video_id"], order_by
    ).select(*HISTORY_COLUMNS)


def downsample_snapshots(
    videos: DataFrame, as_of: date, daily_retention_days: int = 14
) -> DataFrame:
    """Keep all snapshots from the last ``daily_retention_days``, and each playlist's latest per week before that."""
    is_recent = F.col("inserted_date") > as_of - timedelta(days=daily_retention_days)
    older_df = videos.where(~is_recent).withColumn(
        "week", week_start(F.col("inserted_date"))
    )
    return videos.where(is_recent).unionByName(
        latest_per_key(older_df, ["playlist_id", "week"]).drop("week")
    )


def summarize_snapshots(videos: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``total_views`` per playlist and date."""
    return videos.groupBy(*PLAYLIST_DAY_KEY).agg(
        F.count("*").alias("row_count"), F.sum("views").alias("total_views")
    )
