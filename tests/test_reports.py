"""Tests for the reports, using a small dataset with hand-calculated expected results."""

from datetime import date

import pytest

from tests.comparison import collect_sorted_rows
from tests.rows import channel, create_channels_df, video, videos
from viewledger.reports import channels as reports
from viewledger.reports import charts

EARLIER = date(2024, 9, 9)
AS_OF = date(2024, 9, 10)


@pytest.fixture(scope="module")
def named(spark):
    return create_channels_df(
        spark,
        channel("Alpha", "PA", EARLIER, 100),
        channel("Beta", "PB", EARLIER, 50),
        channel("Gamma", "PC", EARLIER, 10),
        channel("Alpha", "PA", AS_OF, 125),
        channel("Beta", "PB", AS_OF, 65),
    )


@pytest.fixture(scope="module")
def history(spark):
    return videos(
        spark,
        video("a1", "PA", EARLIER, 100, published=date(2024, 9, 1)),
        video("a2", "PA", EARLIER, 900, published=date(2023, 10, 9)),
        video("b1", "PB", EARLIER, 500, published=date(2024, 8, 15)),
        video("a1", "PA", AS_OF, 1000, published=date(2024, 9, 1)),
        video("a2", "PA", AS_OF, 1000, published=date(2023, 10, 9)),
        video("a3", "PA", AS_OF, 7, published=date(2023, 10, 10)),
        video("a4", "PA", AS_OF, 40, published=date(2023, 9, 30)),
        video("b1", "PB", AS_OF, None, published=date(2024, 8, 15)),
        video("c1", "PC", AS_OF, 70, published=date(2024, 9, 10)),
    )


def test_latest_subscribers_includes_channel_missing_from_latest_snapshot(named):
    assert collect_sorted_rows(reports.latest_subscribers(named)) == [
        ("Alpha", 125),
        ("Beta", 65),
        ("Gamma", 10),
    ]


def test_video_counts_have_null_channel_names_when_latest_dates_differ(history, named):
    assert collect_sorted_rows(reports.video_counts(history, named)) == [
        (None, "PC", 1),
        ("Alpha", "PA", 4),
        ("Beta", "PB", 1),
    ]
    stale_channels_df = named.where(named.inserted_date == EARLIER)
    assert (
        collect_sorted_rows(
            reports.video_counts(history, stale_channels_df), "channel_name"
        )
        == [(None,)] * 3
    )


@pytest.mark.parametrize(("snapshots", "seen_twice"), [("all", 2), ("latest", 1)])
def test_publishing_trend_is_sorted_with_partial_first_month(
    history, named, snapshots, seen_twice
):
    assert reports.publishing_trend(history, named, AS_OF, snapshots).collect() == [
        (None, 1, 202409, "Sep 2024"),
        ("Alpha", 1, 202310, "Oct 2023"),
        ("Alpha", seen_twice, 202409, "Sep 2024"),
        ("Beta", seen_twice, 202408, "Aug 2024"),
    ]


def test_most_viewed_keeps_ties_and_null_views(history, named):
    expected = [
        (None, 70, "c1"),
        ("Alpha", 1000, "a1"),
        ("Alpha", 1000, "a2"),
        ("Beta", None, "b1"),
    ]
    assert (
        collect_sorted_rows(reports.most_viewed_videos(history, history, named))
        == expected
    )


def test_facts_without_dimension_row_are_ranked_as_one_group(history, named):
    dim_df = history.where(history.video_id.isin("a1", "a2"))
    assert collect_sorted_rows(
        reports.most_viewed_videos(history, dim_df, named), "video_id"
    ) == [("a1",), ("a2",), ("c1",)]


def test_trend_matrix_includes_every_month_in_order(history, named):
    trend_df = reports.publishing_trend(history, named, AS_OF)
    matrix_df = charts.trend_matrix(trend_df, ["Alpha", "Beta", "No Such"], AS_OF)
    assert matrix_df.select("alpha", "beta", "no_such").collect() == [
        (1, 0, 0),
        *[(0, 0, 0)] * 9,
        (0, 2, 0),
        (2, 0, 0),
    ]
    with pytest.raises(ValueError, match="different column names"):
        charts.trend_matrix(trend_df, ["Alpha", "alpha"], AS_OF)


def test_top_videos_overall_breaks_ties_by_id(history):
    top_df = reports.top_videos_overall(history, 3)
    assert top_df.select("position", "video_id").collect() == [
        (1, "a1"),
        (2, "a2"),
        (3, "c1"),
    ]
