"""Predefined queries that read raw responses, notifications and files, or write a table and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.ordered import batch_ids, with_row_number
from viewledger.schemas import CHANNELS, PLAYLIST_DAY_KEY, VIDEOS, Dataset
from viewledger.scratch import new_scratch_path
from viewledger.sources import catalog, notifications, raw_csv, responses
from viewledger.sources.tables import (
    load_channels,
    load_table,
    load_videos,
    register_history_tables,
    sql_over_views,
)


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the channel responses to one typed row per item, with nulls for invalid fields."""
    return responses.flatten_channels(load_table(spark, data_dir, "channel_responses"))


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the video responses to one typed row per item, with nulls for invalid fields."""
    return responses.flatten_videos(load_table(spark, data_dir, "video_responses"))


def batch_channel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tracked channel ids into request batches of 50 for the fetcher."""
    tracked_channels = load_table(spark, data_dir, "tracked_channels").dropna(
        subset=["channel_id"]
    )
    return batch_ids(
        with_row_number(tracked_channels, [], "entry_id"), [], "channel_id"
    )


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload record to its dataset and crawler."""
    routed = notifications.route_arrivals(
        load_table(spark, data_dir, "file_notifications")
    )
    return routed.select(
        "notification_id", "record_no", "object_key", "dataset", "crawler"
    )


def write_channel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the channel history as date-partitioned CSV snapshots and read them back."""
    return _round_trip(load_channels(spark, data_dir), CHANNELS)


def read_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the channel history as an external table and read it by name."""
    return catalog.read_table(
        spark, f"{register_history_tables(spark, data_dir)}.{CHANNELS.name}"
    )


def write_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the channel history as a Parquet catalog table partitioned by date, and scan that by name."""
    channels = load_channels(spark, data_dir).select(*CHANNELS.columns)
    return catalog.write_scratch_table(channels, CHANNELS.name, ["inserted_date"])


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count video rows and sum views per run date in SQL. The ``video_history`` temp view stays registered."""
    return sql_over_views(
        spark,
        "SELECT inserted_date, count(*) AS row_count, sum(views) AS total_views FROM video_history GROUP BY ALL",
        video_history=load_videos(spark, data_dir),
    )


def _round_trip(df: DataFrame, dataset: Dataset) -> DataFrame:
    root = new_scratch_path(df.sparkSession, "raw")
    raw_csv.write_snapshots(df, root, dataset)
    return raw_csv.read_snapshots(df.sparkSession, root, dataset)
