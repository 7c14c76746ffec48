"""Predefined queries that fit a model to the history in a data directory and return its predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import AS_OF
from viewledger.models import forecasts, likes, segments, topics
from viewledger.sources.tables import load_channels, load_videos


def subscriber_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each channel's subscribers 30 days ahead from its recent trend."""
    return forecasts.forecast_subscribers(load_channels(spark, data_dir), as_of)


def predict_week_views(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the week ending on ``as_of``, returning each video's predicted and actual view gain."""
    videos_df = load_videos(spark, data_dir)
    cutoff = as_of - timedelta(days=7)
    return forecasts.with_actual_gain(
        forecasts.predict_week_views(videos_df, cutoff), videos_df, cutoff
    )


def estimate_hidden_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate likes for videos in the latest snapshot, including those with hidden like counts."""
    return likes.estimate_hidden_likes(load_videos(spark, data_dir))


def playlist_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster playlists into four segments by reach and engagement."""
    return segments.playlist_segments(load_videos(spark, data_dir))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's videos and views by title topic."""
    return topics.title_topics(load_videos(spark, data_dir))
