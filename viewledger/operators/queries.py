"""Predefined queries that each apply one operator to the snapshot history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF, FIRST_BATCH_THROUGH
from viewledger.functions.dates import month_key, month_label
from viewledger.operators import groups, snapshots, videos
from viewledger.schemas import CHANNELS, PLAYLIST_DAY_KEY, VIDEO_DAY_KEY, VIDEOS
from viewledger.sources.tables import load_channels, load_table, load_videos

_VIDEO_VIEW_COLUMNS = (*PLAYLIST_DAY_KEY, "video_id", "views")


def stamped_fetch_list(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the tracked channels with ``as_of`` as their snapshot date."""
    return snapshots.with_snapshot_date(
        load_table(spark, data_dir, "tracked_channels"), as_of
    )


def video_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive columns of every video row."""
    return videos.build_video_dimension(load_videos(spark, data_dir))


def videos_after_mark(
    spark: SparkSession, data_dir: str, mark: date = FIRST_BATCH_THROUGH
) -> DataFrame:
    """Return the video rows that an incremental load reads for the given high-water mark."""
    return snapshots.filter_after(load_videos(spark, data_dir), mark).select(
        *VIDEOS.columns
    )


def newest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video rows of the latest snapshot."""
    return snapshots.get_latest_snapshot(load_videos(spark, data_dir)).select(
        *VIDEOS.columns
    )


def newest_video_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot date that has video rows."""
    return snapshots.max_snapshot_date(load_videos(spark, data_dir))


def newest_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel rows from each playlist's latest snapshot."""
    return snapshots.latest_per_key(
        load_channels(spark, data_dir), ["playlist_id"]
    ).select(*CHANNELS.columns)


def videos_of_trailing_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the video rows published from the day eleven months before ``as_of`` through ``as_of``."""
    recent_df = snapshots.filter_trailing_dates(
        load_videos(spark, data_dir), "published_date", as_of
    )
    return recent_df.select(*_VIDEO_VIEW_COLUMNS, "published_date")


def videos_of_trailing_months(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the video rows published in the twelve calendar months ending with the month of ``as_of``."""
    month = month_key(F.col("published_date")).alias("published_month")
    videos_df = load_videos(spark, data_dir).select(*_VIDEO_VIEW_COLUMNS, month)
    return snapshots.filter_trailing_months(videos_df, "published_month", as_of)


def videos_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every video row with its channel name, once per matching channel row in the same snapshot."""
    return videos.attach_channel(
        load_videos(spark, data_dir).select(*_VIDEO_VIEW_COLUMNS),
        load_channels(spark, data_dir),
    )


def videos_with_newest_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every video row, regardless of date, with its channel name from the latest snapshot."""
    videos_df = load_videos(spark, data_dir).select(*_VIDEO_VIEW_COLUMNS)
    return videos.attach_latest_channel(
        videos_df, _load_daily_channel_names(spark, data_dir)
    )


def readings_with_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum views per video and date, once per matching dimension row."""
    history_df = load_videos(spark, data_dir)
    daily_views_df = videos.deduplicate_readings(history_df, VIDEO_DAY_KEY).select(
        *VIDEO_DAY_KEY, "views"
    )
    return videos.attach_playlist(
        daily_views_df, videos.build_video_dimension(history_df)
    )


def rows_per_publication_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count video rows per playlist and publication month. Null publication dates form their own group."""
    month = month_key(F.col("published_date")).alias("published_month")
    return groups.count_by_group(load_videos(spark, data_dir), ["playlist_id", month])


def publication_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct publication months with their axis labels."""
    dated_df = load_videos(spark, data_dir).dropna(subset=["published_date"])
    months_df = groups.distinct_values(
        dated_df, [month_key(F.col("published_date")).alias("published_month")]
    )
    return months_df.withColumn(
        "publishedmonthyear", month_label(F.col("published_month"))
    )


def dept_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary per department."""
    averages_df = groups.group_average(
        load_table(spark, data_dir, "employees"), ["dept"], "salary", "average_salary"
    )
    return averages_df.select("dept", "average_salary")


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed video rows per playlist and date, including ties."""
    return groups.top_per_group(
        load_videos(spark, data_dir), PLAYLIST_DAY_KEY, "views"
    ).select(*_VIDEO_VIEW_COLUMNS)


def _load_daily_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.max_row_per_group(
        load_channels(spark, data_dir), PLAYLIST_DAY_KEY, ["landed_at", "channel_name"]
    )
