"""Audits of the stored history: missing, late-arriving, inconsistent and malformed snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.arrays import find_missing_ranges, find_positions
from viewledger.functions.keys import extract_partition_columns, unescape_key
from viewledger.operators.groups import count_by_group
from viewledger.operators.joins import join_sparse
from viewledger.operators.snapshots import filter_after, snapshot_dates_subquery
from viewledger.operators.videos import deduplicate_readings
from viewledger.plans.enrich import DEFAULT_MARK
from viewledger.schemas import (
    CHANNELS,
    DATASETS,
    PLAYLIST_DAY_KEY,
    VIDEO_COUNTERS,
    VIDEO_DAY_KEY,
    VIDEOS,
)
from viewledger.scratch import with_size_stats, small_scan_settings
from viewledger.sources.notifications import route_arrivals


def pending_partitions(notifications: DataFrame, videos: DataFrame) -> DataFrame:
    """Find playlist-day partitions with a file notification but no rows (``pending``), or vice versa (``unannounced``)."""
    uploads = route_arrivals(notifications).withColumns(
        extract_partition_columns(unescape_key(F.col("object_key")), VIDEOS)
    )
    notification_counts = count_by_group(
        uploads.dropna(subset=["inserted_date"]), PLAYLIST_DAY_KEY, name="announcements"
    )
    status = F.when(F.col("row_count").isNull(), "pending").when(
        F.col("announcements").isNull(), "unannounced"
    )
    return (
        notification_counts.join(
            count_by_group(videos, PLAYLIST_DAY_KEY), list(PLAYLIST_DAY_KEY), "full"
        )
        .select(*PLAYLIST_DAY_KEY, status.alias("status"), "announcements", "row_count")
        .where(F.col("status").isNotNull())
        .fillna(0)
    )


def find_late_arriving_partitions(
    videos: DataFrame, channels: DataFrame, default_watermark: date = DEFAULT_MARK
) -> DataFrame:
    """Find playlist-day partitions with rows that landed after the nightly load's watermark had reached their date.

    Use the earliest returned date as ``reload_from`` to backfill them all.
    """
    landing_day = F.col("landed_at").cast("date").alias("landing_day")
    landing_counts = count_by_group(videos, [*PLAYLIST_DAY_KEY, landing_day])

    def get_latest_run_dates(df: DataFrame) -> DataFrame:
        """Return a single row with an array of the latest run date for each landing day."""
        daily = df.groupBy(landing_day).agg(F.max("inserted_date").alias("newest"))
        return daily.agg(
            F.collect_list(F.struct("landing_day", "newest")).alias("progress")
        )

    def get_watermark(progress_column: str) -> Column:
        earlier_days = F.filter(
            progress_column, lambda day: day["landing_day"] < F.col("landing_day")
        )
        return F.greatest(F.array_max(earlier_days["newest"]), F.lit(default_watermark))

    watermarks = (
        get_latest_run_dates(videos)
        .withColumn("channel_progress", get_latest_run_dates(channels).scalar())
        .withColumn("landing_day", F.explode("progress.landing_day"))
        .select(
            "landing_day",
            F.least(get_watermark("progress"), get_watermark("channel_progress")).alias(
                "mark"
            ),
        )
    )
    is_late = F.col("inserted_date") <= F.col("mark")
    return (
        # There is one watermark per calendar day, so the broadcast size does not depend on table row counts.
        filter_after(landing_counts, default_watermark)
        .join(F.broadcast(watermarks), "landing_day")
        .groupBy(*PLAYLIST_DAY_KEY)
        .agg(
            F.sum(F.when(is_late, F.col("row_count"))).alias("missed_rows"),
            F.sum("row_count").alias("total_rows"),
            F.max(F.when(is_late, F.datediff("landing_day", "inserted_date"))).alias(
                "days_late"
            ),
        )
        .where(F.col("missed_rows").isNotNull())
    )


def find_snapshot_gaps(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Find ranges of runs where a playlist is missing from a dataset, between its first and last run in either one.

    Dates on which nothing ran do not count as missed runs.
    """
    channel_keys, video_keys = (
        df.select(*PLAYLIST_DAY_KEY, F.lit(dataset.name).alias("dataset"))
        for df, dataset in ((channels, CHANNELS), (videos, VIDEOS))
    )
    snapshot_keys = channel_keys.unionByName(video_keys)
    dates_per_dataset = (
        F.collect_set(F.when(F.col("dataset") == name, F.col("inserted_date"))).alias(
            name
        )
        for name in DATASETS
    )
    runs = (
        snapshot_keys.distinct()
        .groupBy("playlist_id")
        .agg(*dates_per_dataset)
        .withColumn("calendar", snapshot_dates_subquery(snapshot_keys))
        .withColumns(
            {name: find_positions(F.col(name), F.col("calendar")) for name in DATASETS}
        )
        .withColumns(
            {
                "first": F.array_min(F.concat(*DATASETS)),
                "last": F.array_max(F.concat(*DATASETS)),
            }
        )
        .unpivot(
            ["playlist_id", "calendar", "first", "last"],
            list(DATASETS),
            "dataset",
            "present",
        )
    )
    return runs.select(
        "*",
        F.inline(find_missing_ranges(F.col("present"), F.col("first"), F.col("last"))),
    ).select(
        "dataset",
        "playlist_id",
        F.element_at("calendar", F.col("start")).alias("gap_start"),
        F.element_at("calendar", F.col("end")).alias("gap_end"),
        (F.col("end") - F.col("start") + 1).cast("bigint").alias("missed_runs"),
    )


def reconcile_channel_totals(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Reconcile each playlist-day's reported video and view totals with the deduplicated fetched videos."""
    reported_totals = channels.groupBy(*PLAYLIST_DAY_KEY).agg(
        F.max("videos").alias("reported_videos"), F.max("views").alias("reported_views")
    )
    counted_totals = (
        deduplicate_readings(videos, [*PLAYLIST_DAY_KEY, "video_id"])
        .groupBy(*PLAYLIST_DAY_KEY)
        .agg(
            F.count("*").alias("counted_videos"), F.sum("views").alias("counted_views")
        )
    )
    differences = {
        f"{name}_diff": F.col(f"reported_{name}") - F.col(f"counted_{name}")
        for name in ("videos", "views")
    }
    return (
        reported_totals.join(counted_totals, list(PLAYLIST_DAY_KEY), "full")
        .fillna(0, ["counted_videos", "counted_views"])
        .withColumns(differences)
    )


def snapshot_quality_profile(videos: DataFrame) -> DataFrame:
    """Count duplicate, conflicting and cross-playlist video ids, null counters and invalid dates per run date."""
    checks = {
        **{
            f"null_{name}": F.col(name).isNull()
            for name in ("views", "likes", "comments")
        },
        "bad_dates": F.col("published_date").isNull()
        | (F.col("published_date") > F.col("inserted_date")),
    }
    totals = (
        videos.groupBy(*PLAYLIST_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
        )
        .groupBy("inserted_date")
        .agg(
            F.count("*").alias("playlists"),
            *(F.sum(name).alias(name) for name in ("row_count", *checks)),
        )
    )
    return (
        totals.join(_count_duplicates_by_date(videos), "inserted_date", "left")
        .fillna(0)
        .select(
            "inserted_date",
            "row_count",
            (F.col("row_count") - F.col("extra_rows")).alias("videos"),
            "playlists",
            "repeated_videos",
            "conflicting_videos",
            "shared_videos",
            *checks,
        )
    )


def _count_duplicates_by_date(videos: DataFrame) -> DataFrame:
    """Count duplicates per run date, finding duplicate keys first so that only their rows are compared in full."""
    with small_scan_settings(videos.sparkSession):
        duplicate_keys = with_size_stats(
            count_by_group(videos, VIDEO_DAY_KEY).where(F.col("row_count") > 1)
        )
    content = F.struct("title", "published_date", *VIDEO_COUNTERS)
    return (
        join_sparse(videos, duplicate_keys, VIDEO_DAY_KEY, "left_semi")
        .groupBy(*VIDEO_DAY_KEY)
        .agg(
            (F.count("*") - 1).alias("extra_rows"),
            (F.min(content) != F.max(content)).alias("conflicting"),
            (F.min("playlist_id") != F.max("playlist_id")).alias("shared"),
        )
        .groupBy("inserted_date")
        .agg(
            F.sum("extra_rows").alias("extra_rows"),
            F.count("*").alias("repeated_videos"),
            F.count_if("conflicting").alias("conflicting_videos"),
            F.count_if("shared").alias("shared_videos"),
        )
    )
