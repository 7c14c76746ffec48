"""Predefined queries that run a maintenance job in scratch storage and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF, FIRST_BATCH_THROUGH
from viewledger.maintenance import current, enriched, history, paths, titles
from viewledger.plans.enrich import load_enriched
from viewledger.schemas import PLAYLIST_DAY_KEY, VIDEOS
from viewledger.sources import catalog
from viewledger.sources.raw_csv import read_records
from viewledger.sources.tables import load_table, load_videos, register_history_tables


def upsert_current_videos(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Build the current videos table from rows landed by ``first_batch_through``, then upsert the rest."""
    videos_df = load_videos(spark, data_dir)
    table = catalog.new_scratch_table_name(spark, "current_videos")
    in_first_batch = F.col("landed_at").cast("date") <= first_batch_through
    current.upsert_current_videos(videos_df.where(in_first_batch), table)
    current.upsert_current_videos(videos_df.where(~in_first_batch), table)
    return catalog.read_table(spark, table)


def video_title_history(
    spark: SparkSession, data_dir: str, first_batch_through: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Build the title history from snapshots up to ``first_batch_through``, then merge in the later ones."""
    videos_df = load_videos(spark, data_dir)
    table = catalog.new_scratch_table_name(spark, "title_history")
    in_first_batch = F.col("inserted_date") <= first_batch_through
    titles.merge_title_history(videos_df.where(in_first_batch), table)
    titles.merge_title_history(videos_df.where(~in_first_batch), table)
    return catalog.read_table(spark, table).drop("last_seen")


def replace_rerun_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history deduplicated by playlist, date and video. A rerun replaces that day's earlier file."""
    videos_df = load_videos(spark, data_dir)
    deduplicated_df = history.replace_reruns(videos_df)
    with catalog.large_files(videos_df, ["inserted_date"]) as rebalance:
        return catalog.write_scratch_table(
            deduplicated_df, VIDEOS.name, ["inserted_date"], rebalance
        )


def thin_old_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Downsample snapshots older than two weeks to weekly, write the history and return the snapshot sizes."""
    downsampled_df = history.downsample_snapshots(load_videos(spark, data_dir), as_of)
    return history.summarize_snapshots(
        catalog.write_scratch_table(downsampled_df, VIDEOS.name, ["inserted_date"])
    )


def repair_snapshot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected partition path for each landed file."""
    return paths.repair_snapshot_paths(load_table(spark, data_dir, "snapshot_files"))


def purge_dropped_channels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, grace_days: int = 3
) -> DataFrame:
    """Load the history, purge channels that are no longer fetched, and report removed and retained rows per date."""
    database = catalog.create_scratch_database(spark, "enriched")
    load_enriched(spark, register_history_tables(spark, data_dir), database, as_of)
    removals_df = enriched.purge_dropped_channels(spark, database, as_of, grace_days)
    retained_df = enriched.summarize_daily_tables(spark, database).toDF(
        "table_name", "inserted_date", "rows_kept", "views_kept"
    )
    return removals_df.join(
        retained_df, ["table_name", "inserted_date"], "left"
    ).fillna({"rows_kept": 0})
