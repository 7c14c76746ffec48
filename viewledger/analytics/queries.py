"""Predefined analytics queries over the snapshot history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import channels, growth, portfolio, sketches, titles
from viewledger.defaults import AS_OF
from viewledger.sources.tables import load_channels, load_videos


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's counter deltas between consecutive snapshots."""
    return growth.video_daily_growth(load_videos(spark, data_dir))


def trending_videos(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each playlist's top ten videos by views gained in the last seven days."""
    return growth.trending_videos(load_videos(spark, data_dir), as_of)


def rolling_playlist_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing seven-day and month-to-date views gained per playlist."""
    return growth.rolling_playlist_views(load_videos(spark, data_dir))


def fill_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's views as a daily time series, interpolating over missed runs and null counters."""
    return growth.interpolate_daily_views(load_videos(spark, data_dir))


def view_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a video's views decreased or spiked relative to its recent growth."""
    return growth.view_anomalies(load_videos(spark, data_dir))


def views_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily view gains by video age in weeks."""
    return growth.views_by_video_age(load_videos(spark, data_dir))


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel rankings with gains and rank changes."""
    return channels.channel_daily_growth(load_channels(spark, data_dir))


def channel_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel renames, which split a channel in reports grouped by name."""
    return channels.channel_renames(load_channels(spark, data_dir))


def attach_channel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each video row to its channel's last known name and subscriber count."""
    videos = load_videos(spark, data_dir).select(
        "playlist_id", "video_id", "inserted_date", "views"
    )
    return channels.join_channel_as_of(videos, load_channels(spark, data_dir))


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group playlists that are connected by shared names or shared videos."""
    return channels.channel_identity_groups(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel with its size, median views and engagement rates."""
    return portfolio.channel_scorecard(
        load_videos(spark, data_dir), load_channels(spark, data_dir)
    )


def monthly_likes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute likes per playlist for the last twelve publication months, with year-over-year change."""
    return portfolio.monthly_likes(load_videos(spark, data_dir), as_of)


def publication_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up videos and views by playlist, publication year and month, with subtotals and a grand total."""
    return portfolio.publication_subtotals(load_videos(spark, data_dir))


def videos_above_playlist_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with views above their playlist's mean in each snapshot."""
    return portfolio.videos_above_playlist_average(load_videos(spark, data_dir))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each playlist's views are in its top videos."""
    return portfolio.view_concentration(load_videos(spark, data_dir))


def publishing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each playlist's publishing cadence."""
    return portfolio.publishing_cadence(load_videos(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos added to, removed from and returned to each playlist."""
    return portfolio.snapshot_changes(load_videos(spark, data_dir))


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage counts and views by hashtag."""
    return titles.hashtag_performance(load_videos(spark, data_dir))


def retitle_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views per day in the week before and the week after each title change."""
    return titles.retitle_effect(load_videos(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that duplicate the title of an earlier video in their playlist and may split its views."""
    return titles.duplicate_uploads(load_videos(spark, data_dir))


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct video counts, per playlist and overall."""
    return sketches.approx_distinct_videos(load_videos(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of views in each snapshot."""
    return sketches.approx_view_quantiles(load_videos(spark, data_dir))
