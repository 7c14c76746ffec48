"""Data series for the line and bar charts. Rendering is left to the reporting tool."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from viewledger.functions.dates import trailing_month_keys
from viewledger.operators.series import pivot_series, series_for_key, sort_series
from viewledger.operators.snapshots import filter_trailing_dates
from viewledger.operators.videos import filter_channels_by_name, filter_by_playlists
from viewledger.reports.channels import publishing_trend, with_month_label


def trend_lines(
    dimension: DataFrame, channels: DataFrame, channel_names: Sequence[str], as_of: date
) -> DataFrame:
    """Build the :func:`trend_matrix` for the given channels, filtering to their playlists before aggregating."""
    selected_channels = filter_channels_by_name(channels, channel_names)
    recent_videos = filter_by_playlists(
        filter_trailing_dates(dimension, "published_date", as_of), selected_channels
    )
    return trend_matrix(
        publishing_trend(recent_videos, selected_channels, as_of), channel_names, as_of
    )


def trend_matrix(
    trend: DataFrame, channel_names: Sequence[str], as_of: date
) -> DataFrame:
    """Pivot the publishing trend into twelve monthly rows with one column per channel, filling gaps with zero.

    Column names are the channel names in snake case.
    """
    channel_by_column = {
        re.sub(r"\W+", "_", name.lower()): name for name in channel_names
    }
    if not channel_by_column or len(channel_by_column) < len(channel_names):
        raise ValueError(
            f"channel names must give different column names: {list(channel_names)}"
        )
    months = trailing_month_keys(as_of)
    matrix = with_month_label(
        pivot_series(
            trend,
            "published_month",
            months,
            "channel_name",
            channel_by_column,
            "video_counts",
        )
    )
    return sort_series(
        matrix.select("published_month", "publishedmonthyear", *channel_by_column),
        ["published_month"],
    )


def views_series(views: DataFrame, channel_name: str) -> DataFrame:
    """Return one channel's rows from the monthly views report, ordered by month."""
    return series_for_key(
        views,
        "channel_name",
        channel_name,
        "published_month",
        ["publishedmonthyear", "totalviews"],
    )
