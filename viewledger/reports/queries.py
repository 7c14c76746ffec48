"""Predefined reports and chart series, computed directly from the raw history and the staff list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF, CHARTED_CHANNELS
from viewledger.functions.dates import in_trailing_months
from viewledger.operators.groups import above_group_average, with_share_of_total
from viewledger.operators.ordered import rank_within_group
from viewledger.operators.snapshots import latest_per_key
from viewledger.operators.videos import (
    filter_channels_by_name,
    select_snapshots,
    filter_by_playlists,
    build_video_daily_facts,
    build_video_dimension,
)
from viewledger.reports import channels, charts
from viewledger.scratch import materialize_if_large, new_scratch_path
from viewledger.sources.staff import read_staff_list, write_staff_list
from viewledger.sources.tables import load_channels, load_table, load_videos


def latest_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest subscriber count per channel name."""
    return channels.latest_subscribers(load_channels(spark, data_dir))


def video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per channel in the latest snapshot."""
    return channels.video_counts(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def publishing_trend_all(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count video rows per channel and publication month over the trailing year, across all snapshots."""
    return channels.publishing_trend(
        load_videos(spark, data_dir), load_channels(spark, data_dir), as_of, "all"
    )


def publishing_trend_latest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count videos per channel and publication month over the trailing year, from each playlist's latest snapshot."""
    return channels.publishing_trend(
        load_videos(spark, data_dir), load_channels(spark, data_dir), as_of, "latest"
    )


def most_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's most viewed videos in the latest snapshot."""
    videos = load_videos(spark, data_dir)
    facts = build_video_daily_facts(videos)
    dimension = build_video_dimension(videos)
    return channels.most_viewed_videos(facts, dimension, load_channels(spark, data_dir))


def top_videos_overall(
    spark: SparkSession, data_dir: str, limit: int = 10_000
) -> DataFrame:
    """Return the top videos across all channels in the latest snapshot, ordered by views descending."""
    return channels.top_videos_overall(load_videos(spark, data_dir), limit)


def subscriber_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's percentage of all subscribers, for the subscriber pie chart."""
    return with_share_of_total(latest_subscribers(spark, data_dir), "subscriber")


def video_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's percentage of all videos in the latest snapshot, for the video pie chart."""
    return with_share_of_total(video_counts(spark, data_dir), "video_count")


def publishing_trend_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    channel_names: Sequence[str] = CHARTED_CHANNELS,
) -> DataFrame:
    """Return video counts for twelve publication months, pivoted by channel for the trend line chart."""
    return charts.trend_lines(
        load_videos(spark, data_dir),
        load_channels(spark, data_dir),
        channel_names,
        as_of,
    )


def salary_rank_in_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within each department, using the staff CSV registered as the ``staff`` temp view."""
    path = new_scratch_path(spark, "staff")
    null_marker = r"\N"
    write_staff_list(load_table(spark, data_dir, "employees"), path, null_marker)
    read_staff_list(spark, path, null_marker).createOrReplaceTempView("staff")
    return rank_within_group(
        materialize_if_large(spark.table("staff")), ["dept"], "salary", "salary_rank"
    )


def above_dept_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn more than their department's average salary, along with that average."""
    return above_group_average(
        load_table(spark, data_dir, "employees"), ["dept"], "salary", "average_salary"
    )


def _in_trailing_year(as_of: date) -> Column:
    return in_trailing_months(F.col("published_date"), as_of)
