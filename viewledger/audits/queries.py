"""Predefined audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.audits import fetch, history
from viewledger.sources.catalog import read_table, new_scratch_table_name
from viewledger.sources.responses import ITEM_KEY, Responses
from viewledger.sources.tables import load_channels, load_table, load_videos


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine response bodies and items that cannot be ingested, and return the reasons."""
    table = new_scratch_table_name(spark, "quarantine")
    fetch.quarantine_responses(Responses.load(spark, data_dir), table)
    return read_table(spark, table).select("source", *ITEM_KEY, "reason")


def audit_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether pagination is complete for each playlist and date."""
    return fetch.audit_playlist_pages(load_table(spark, data_dir, "playlist_responses"))


def unreturned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed videos that are missing from a snapshot because the API did not return their details."""
    listings, details = (
        load_table(spark, data_dir, name)
        for name in ("playlist_responses", "video_responses")
    )
    return fetch.find_missing_videos(listings, details)


def tracked_channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracked channels the API returned in each run, with their playlists."""
    tracked, responses = (
        load_table(spark, data_dir, name)
        for name in ("tracked_channels", "channel_responses")
    )
    return fetch.tracked_channel_coverage(tracked, responses)


def fetch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the API requests in each run and how many yielded no items."""
    return fetch.api_quota_usage(Responses.load(spark, data_dir))


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video partitions with a file notification but no stored rows, or vice versa."""
    return history.pending_partitions(
        load_table(spark, data_dir, "file_notifications"), load_videos(spark, data_dir)
    )


def rows_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving video rows per partition that a nightly load with a strict watermark skips."""
    return history.find_late_arriving_partitions(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of runs where a playlist's channel or video snapshot is missing."""
    return history.find_snapshot_gaps(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def reconcile_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each channel's reported totals with the videos fetched on the same day."""
    return history.reconcile_channel_totals(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key violations and missing values in each video snapshot."""
    return history.snapshot_quality_profile(load_videos(spark, data_dir))
