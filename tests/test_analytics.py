"""Test boundary cases of the analytics queries on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from tests.awkward import write_tables
from tests.comparison import collect_sorted_rows
from tests.rows import channel, jan, noon, video
from viewledger.analytics import queries as analytics
from viewledger.models.queries import subscriber_forecast
from viewledger.operators.queries import videos_with_channel


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, videos=(), channels=()):
        return collect_sorted_rows(
            query(
                spark,
                write_tables(tmp_path, video_details=videos, channel_data=channels),
            )
        )

    return run_query


def make_video_series(video_id: str, views_by_day: dict, **options) -> list[tuple]:
    return [
        video(video_id, "P", jan(day), views, **options)
        for day, views in views_by_day.items()
    ]


def make_snapshot_rows(*views, playlist: str = "P") -> list[tuple]:
    return [video(f"v{n}", playlist, jan(9), count) for n, count in enumerate(views)]


def test_daily_growth_handles_date_gaps_and_negative_deltas(answer):
    rows = [
        *make_video_series("a", {1: 10, 5: 8, 6: None}),
        video("a", "Q", jan(1), 20),
    ]
    assert answer(analytics.video_daily_growth, rows) == [
        ("a", jan(1), None, 20, None, None, None, None),
        ("a", jan(5), jan(1), 8, -12, 0, 0, -3.0),
        ("a", jan(6), jan(5), None, None, 0, 0, None),
    ]


def test_trending_defaults_to_zero_baseline_only_for_new_videos(answer):
    rows = [
        *make_video_series("known", {24: 5, 31: 12}),
        *make_video_series("flat", {24: 5, 31: 5}),
        *make_video_series("new", {31: 7}, published=jan(24)),
        *make_video_series("older", {31: 99}, published=jan(23)),
        *make_video_series("slow", {24: 0, 31: 1}),
    ]
    trending = answer(analytics.trending_videos, rows)
    assert trending == [
        ("P", "known", 12, 7, 1),
        ("P", "new", 7, 7, 1),
        ("P", "slow", 1, 1, 2),
    ]


def test_rolling_views_use_calendar_windows(answer):
    rows = [
        *make_video_series("a", {10: 0, 18: 100, 25: 110, 31: 111}),
        video("a", "P", date(2025, 2, 1), 113),
    ]
    assert [row[2:] for row in answer(analytics.rolling_playlist_views, rows)] == [
        (0, 0, 0),
        (0, 0, 0),
        (10, 10, 10),
        (1, 11, 11),
        (2, 3, 2),
    ]


def test_interpolates_gaps_of_up_to_two_weeks(answer):
    interpolated = answer(
        analytics.fill_daily_views,
        make_video_series("a", {1: 0, 2: None, 15: 7, 30: 9}),
    )
    assert interpolated == [
        *(("a", jan(1 + n), n / 2, 0 < n < 14) for n in range(15)),
        ("a", jan(30), 9.0, False),
    ]


def test_spike_requires_three_prior_deltas_and_over_five_times_their_median(answer):
    baseline = {1: 0, 2: 20, 3: 40, 4: 60}
    rows = [
        *make_video_series("spike", {**baseline, 5: 161}),
        *make_video_series("edge", {**baseline, 5: 160}),
    ]
    rows += [
        *make_video_series("young", {1: 0, 2: 1, 3: 2, 4: 999}),
        *make_video_series("drop", {1: 5, 2: 4, 4: 0}),
    ]
    anomalies = answer(analytics.view_anomalies, rows)
    assert anomalies == [
        ("drop", jan(2), "drop", -1, None),
        ("spike", jan(5), "spike", 101, 20),
    ]


def test_video_age_is_whole_weeks_since_publication(answer):
    rows = make_video_series(
        "a", {1: 0, 2: 50, 3: 51, 8: 60, 9: 64, 10: 73}, published=jan(3)
    )
    rows += make_video_series("undated", {1: 0, 2: 9}, published=None)
    assert answer(analytics.views_by_video_age, rows) == [
        (0, 2, 1, 2.5, 2.5),
        (1, 1, 1, 9.0, 9.0),
    ]


def test_engagement_rates_use_only_videos_with_both_counters(answer):
    rows = [
        video("a", "P", jan(2), 10, likes=5, comments=2),
        video("b", "P", jan(2), 30, likes=None),
    ]
    rows += [video("c", "P", jan(2), None, likes=9), video("gone", "P", jan(1), 999)]
    assert answer(
        analytics.channel_scorecard, rows, [channel("B", "Q", jan(1), 4)]
    ) == [
        ("P", None, None, 3, 40, 20.0, 0.5, 0.05),
        ("Q", "B", 4, 0, None, None, None, None),
    ]


def test_monthly_likes_include_empty_months(answer):
    published = {
        "a": (jan(31), 6),
        "b": (date(2024, 1, 31), 4),
        "c": (date(2024, 2, 1), None),
    }
    rows = [
        video(video_id, "P", jan(9), published=day, likes=likes)
        for video_id, (day, likes) in published.items()
    ]
    months = answer(analytics.monthly_likes, rows)
    assert len(months) == 12
    assert months[:2] == [("P", 202402, 1, 0, 0, None), ("P", 202403, 0, 0, 0, None)]
    assert months[-1] == ("P", 202501, 1, 6, 4, 50.0)


def test_distinguishes_null_publication_dates_from_subtotals(answer):
    assert answer(
        analytics.publication_subtotals,
        [*make_snapshot_rows(3), video("b", "P", jan(9), None, published=None)],
    ) == [
        ("month", "P", None, None, 1, None),
        ("month", "P", 2025, 202501, 1, 3),
        ("playlist", "P", None, None, 2, 3),
        ("total", None, None, None, 2, 3),
        ("year", "P", None, None, 1, None),
        ("year", "P", 2025, None, 1, 3),
    ]


def test_above_average_excludes_videos_equal_to_mean(answer):
    above_average = answer(
        analytics.videos_above_playlist_average,
        make_snapshot_rows(9, 9, 6, 5, 1, 0, None),
    )
    assert [row[2:] for row in above_average] == [
        ("v0", 9, 5.0, 1),
        ("v1", 9, 5.0, 1),
        ("v2", 6, 5.0, 2),
    ]


def test_concentration_at_exactly_eighty_percent(answer):
    rows = [
        *make_snapshot_rows(8, 1, 1, 0, -5, None),
        *make_snapshot_rows(*[2] * 11, playlist="even"),
        *make_snapshot_rows(0, playlist="none"),
    ]
    assert answer(analytics.view_concentration, rows) == [
        ("P", 4, 0.8, 1, 0.6),
        ("even", 11, 2 / 11, 9, 0.0),
    ]


def test_cadence_breaks_ties_by_earliest_weekday(answer):
    rows = [
        video(str(day), "P", jan(snapshot_day), published=jan(day))
        for day in (5, 6, 7, 11)
        for snapshot_day in (20, 21)
    ]
    assert answer(analytics.publishing_cadence, rows) == [("P", 4, 4, jan(11), 3, 3, 1)]


def test_reappearing_video_is_marked_returned_not_added(answer):
    rows = [
        *make_video_series("a", {1: 1, 3: 1, 4: 1}),
        *make_video_series("b", {1: 1, 4: 1}),
        *make_video_series("c", {4: 1}),
        video("x", "Q", jan(2)),
    ]
    assert answer(analytics.snapshot_changes, rows) == [
        ("P", jan(3), "b", jan(1), "removed"),
        ("P", jan(4), "b", jan(3), "returned"),
        ("P", jan(4), "c", jan(3), "added"),
    ]


def test_counts_each_hashtag_once_per_video(answer):
    rows = [
        video("a", "P", jan(2), 4, title="#Тег#b_1 #тег!"),
        video("b", "Q", jan(2), None, title="x#B_1 #"),
    ]
    rows += [
        video("a", "P", jan(2), 3, title="#lesser"),
        video("c", "P", jan(1), title="#old"),
    ]
    assert answer(analytics.hashtag_performance, rows) == [
        ("b_1", 2, 2, 4, 4.0),
        ("тег", 1, 1, 4, 4.0),
    ]


def test_retitle_effect_excludes_delta_spanning_title_change(answer):
    rows = [
        *make_video_series("a", {1: 0, 2: 100, 9: 114}, title="old"),
        *make_video_series("a", {10: 900, 17: 942, 18: 9999}, title="new"),
    ]
    assert answer(analytics.retitle_effect, rows) == [
        ("a", jan(10), "old", "new", 2.0, 6.0, 3.0)
    ]


def test_duplicate_uploads_report_views_of_both_videos(answer):
    rows = [
        *make_video_series("first", {8: 70, 9: 80}, title="Big News"),
        video("elsewhere", "Q", jan(9), title="Big News"),
    ]
    rows += make_video_series("again", {9: 20}, title=" big  NEWS", published=jan(4))
    assert answer(analytics.duplicate_uploads, rows) == [
        ("P", "again", " big  NEWS", "first", 3, 20, 80)
    ]


def test_channel_rank_uses_latest_rerun(answer):
    rows = [
        channel("A", "P", jan(1), 5),
        channel("A", "P", jan(3), 99),
        channel("B", "Q", jan(1), 7),
    ]
    rows += [
        channel("A", "P", jan(3), 9, landed=noon(jan(4))),
        channel("B", "Q", jan(3), None),
    ]
    assert answer(analytics.channel_daily_growth, channels=rows) == [
        ("P", jan(1), 5, 2, None, None, None, None),
        ("P", jan(3), 9, 1, jan(1), 4, 0, 1),
        ("Q", jan(1), 7, 1, None, None, None, None),
        ("Q", jan(3), None, None, jan(1), None, 0, None),
    ]


def test_channel_name_reuse_considers_only_earlier_dates(answer):
    rows = [
        channel(name, "P", jan(day))
        for day, name in enumerate(["A", None, "a", "A"], 1)
    ]
    rows += [channel("a", "Q", jan(3)), channel("A", "R", jan(3))]
    assert answer(analytics.channel_renames, channels=rows) == [
        ("P", jan(3), "A", "a", False, False),
        ("P", jan(4), "a", "A", True, True),
    ]


def test_forecast_requires_three_points_in_four_weeks(answer):
    rows = [
        channel("A", "P", jan(day), count)
        for day, count in {3: 9999, 4: 8, 10: 20, 11: 22}.items()
    ]
    rows += [channel("B", "Q", jan(day)) for day in (3, 4, 5)]
    assert answer(subscriber_forecast, channels=rows) == [
        ("P", 3, pytest.approx(62), pytest.approx(122))
    ]


def test_duplicate_channel_rows_cause_join_fanout(answer):
    joined = answer(
        videos_with_channel,
        make_video_series("a", {1: 5, 2: 6}),
        [channel("A", "P", jan(1))] * 2,
    )
    assert joined == [("P", jan(1), "a", 5, "A")] * 2 + [("P", jan(2), "a", 6, None)]
