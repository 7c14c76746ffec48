"""Predefined queries that demonstrate the column functions on the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions import counters, dates, keys, payloads
from viewledger.operators.groups import count_by_group, distinct_values
from viewledger.schemas import PLAYLIST_DAY_KEY, VIDEOS
from viewledger.sources.responses import ITEM_KEY, VIDEO_ITEM, explode_items
from viewledger.sources.tables import load_table, load_videos


def counter_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw video counter string from the API with its frequency and parsed value."""
    items_df = explode_items(load_table(spark, data_dir, "video_responses"), VIDEO_ITEM)
    raw_counters_df = items_df.select(
        F.explode(F.array("item.statistics.*")).alias("spelling")
    ).dropna()
    return count_by_group(raw_counters_df, ["spelling"]).withColumn(
        "number", counters.to_count(F.col("spelling"))
    )


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication timestamp from the API with its derived publication date."""
    items_df = explode_items(load_table(spark, data_dir, "video_responses"), VIDEO_ITEM)
    timestamps_df = items_df.select(
        *ITEM_KEY, F.col("item.snippet.publishedAt").alias("published_at")
    ).dropna()
    return timestamps_df.withColumn(
        "published_date", dates.to_published_date(F.col("published_at"))
    )


def response_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video response's ETag, error code and first video id, for request tracing."""
    paths = {
        "etag": "etag",
        "error_code": "error.code",
        "first_video_id": "items[0].id",
    }
    fields = (
        payloads.json_field(F.col("body"), path).alias(name)
        for name, path in paths.items()
    )
    return load_table(spark, data_dir, "video_responses").select("response_id", *fields)


def expected_upload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected object key for each stored playlist-day snapshot."""
    snapshots_df = distinct_values(load_videos(spark, data_dir), PLAYLIST_DAY_KEY)
    return snapshots_df.withColumn(
        "object_key", keys.snapshot_path(VIDEOS, VIDEOS.name)
    )
