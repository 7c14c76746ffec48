"""Test the audits and file checks on small synthetic inputs with hand-computed results."""

import json
from datetime import date

import pytest

from tests.awkward import write_tables
from tests.comparison import collect_sorted_rows
from tests.rows import channel, jan, noon, video
from viewledger.audits import queries as audits
from viewledger.maintenance.queries import repair_snapshot_paths


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def response(response_id: int, items: list | str, day: int = 1, **fields) -> tuple:
    body = items if isinstance(items, str) else json.dumps({"items": items, **fields})
    return (response_id, jan(day), noon(jan(day)), body)


def page(
    response_id: int,
    playlist: str,
    page_no: int,
    page_token: str | None,
    video_ids: list | str,
    **fields,
) -> tuple:
    items = (
        video_ids
        if isinstance(video_ids, str)
        else [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    )
    return (*response(response_id, items, **fields), playlist, page_no, page_token)


def make_video_item(
    video_id: str,
    published_at: str = "2024-02-29T00:00:00Z",
    views: str | None = "1e+16",
) -> dict:
    return {
        "id": video_id,
        "snippet": {"title": "", "publishedAt": published_at},
        "statistics": {"viewCount": views},
    }


def test_quarantine_reports_first_validation_error_per_item(answer):
    items = [
        make_video_item("a"),
        make_video_item("", "soon"),
        make_video_item("a", "2023-02-29", "NaN"),
        make_video_item("a", views="12.5"),
    ]
    assert answer(
        audits.quarantine_responses,
        channel_responses=[response(1, []), response(2, '{"items":[]}}')],
        playlist_responses=[page(1, "P", 1, None, ["a", ""])],
        video_responses=[response(1, [*items, make_video_item("a", views=None)])],
    ) == [
        ("channel_responses", 2, 0, "bad_body"),
        ("playlist_responses", 1, 2, "missing_field"),
        ("video_responses", 1, 2, "missing_field"),
        ("video_responses", 1, 3, "bad_date"),
        ("video_responses", 1, 4, "bad_counter"),
    ]


def test_pagination_is_complete_only_without_unmatched_page_tokens(answer):
    pages = [
        page(1, "whole", 1, None, [], nextPageToken="old"),
        page(2, "whole", 1, None, [], nextPageToken="t"),
        page(3, "whole", 2, "t", []),
        page(4, "whole", 2, "t", "<html>"),
        page(5, "broken", 1, None, [], nextPageToken="t"),
        page(6, "broken", 2, "T", []),
        page(7, "unread", 1, None, "{"),
    ]
    assert answer(audits.audit_playlist_pages, playlist_responses=pages) == [
        ("broken", jan(1), 2, 0, 1, True, True, False),
        ("unread", jan(1), 0, 1, 0, False, False, False),
        ("whole", jan(1), 2, 1, 0, True, True, True),
    ]


def test_listed_video_is_missing_unless_returned_on_same_day(answer):
    assert answer(
        audits.unreturned_videos,
        playlist_responses=[page(1, "P", 1, None, ["a", "b", "c", "c", None])],
        video_responses=[
            response(1, [{"id": "a"}, {"id": "C"}]),
            response(2, [{"id": "b"}], day=2),
        ],
    ) == [("P", jan(1), "b", True), ("P", jan(1), "c", False)]


def test_coverage_uses_last_non_empty_playlist_id(answer):
    items = [
        {"id": "c", "contentDetails": {"relatedPlaylists": {"uploads": playlist}}}
        for playlist in ("Z", "A", "")
    ]
    assert answer(
        audits.tracked_channel_coverage,
        tracked_channels=[(1, "c"), (2, "c"), (3, None)],
        channel_responses=[response(1, items), response(2, [{"id": "C"}], day=2)],
    ) == [("c", jan(1), 3, "A"), ("c", jan(2), 0, None)]


def test_quota_usage_counts_empty_and_malformed_responses_separately(answer):
    responses = [
        response(1, [{}]),
        response(2, [{}] * 4),
        response(3, []),
        response(4, "{"),
    ]
    usage = answer(
        audits.fetch_usage,
        channel_responses=[],
        playlist_responses=[],
        video_responses=responses,
    )
    assert usage == [
        ("video_responses", jan(1), 4, 1, 1, 2.5, noon(jan(1)), noon(jan(1)))
    ]


def test_reports_partitions_missing_from_table_or_notifications(answer):
    partitions = [
        ("007", "01-01"),
        ("007", "01-01"),
        ("both", "01-01"),
        ("never", "02-30"),
    ]
    keys = [
        f"video_details/playlist_id%3D{playlist}/inserted_date=2025-{day}/a.csv"
        for playlist, day in partitions
    ]
    body = json.dumps({"Records": [{"s3": {"object": {"key": key}}} for key in keys]})
    assert answer(
        audits.pending_partitions,
        file_notifications=[(1, noon(jan(1)), body)],
        video_details=[video("a", "both", jan(1)), *[video("a", "7", jan(1))] * 3],
    ) == [("007", jan(1), "pending", 2, 0), ("7", jan(1), "unannounced", 0, 3)]


def test_late_arriving_row_is_missed_once_both_tables_advance_past_its_date(answer):
    rows = [
        video("a", "P", jan(day), landed=noon(jan(landed)))
        for day, landed in ((1, 1), (1, 4), (2, 2), (2, 3))
    ]
    channels = [
        channel("A", "P", jan(1)),
        channel("A", "P", jan(2), landed=noon(jan(3))),
    ]
    assert answer(
        audits.rows_missed_by_mark, video_details=rows, channel_data=channels
    ) == [("P", jan(1), 1, 2, 3)]


def test_snapshot_gaps_count_run_dates_not_calendar_days(answer):
    assert answer(
        audits.snapshot_gaps,
        channel_data=[
            *(channel("A", "P", jan(day)) for day in (1, 2, 5, 9)),
            channel("B", "Q", jan(5)),
        ],
        video_details=[video("a", "P", jan(1)), video("a", "P", jan(9))],
    ) == [
        ("video_details", "P", jan(2), jan(5), 2),
        ("video_details", "Q", jan(5), jan(5), 1),
    ]


def test_totals_count_each_video_once(answer):
    assert answer(
        audits.reconcile_channel_totals,
        channel_data=[
            ("A", 1, views, count, "P", jan(1), noon(jan(1)))
            for views, count in ((10, None), (4, 3))
        ],
        video_details=[
            video("a", "P", jan(1), 5),
            video("a", "P", jan(1), 6),
            video("b", "Q", jan(1), None),
        ],
    ) == [("P", jan(1), 3, 10, 1, 6, 2, 4), ("Q", jan(1), None, None, 1, 0, None, None)]


def test_quality_profile_distinguishes_duplicates_from_conflicts(answer):
    rows = [
        *[video("equal", "P", jan(1), None)] * 2,
        video("differs", "P", jan(1), likes=None),
        video("differs", "Q", jan(1)),
        video("premiere", "P", jan(1), published=jan(2)),
    ]
    assert answer(audits.snapshot_quality_profile, video_details=rows) == [
        (jan(1), 5, 3, 2, 2, 1, 1, 2, 1, 0, 1)
    ]


def test_repairs_only_playlist_directories_without_partition_key(answer):
    partition_dirs = ("007", "a=b", "playlist_id=007")
    bare_path, wrong_key_path, valid_path = (
        f"video_details/{name}/inserted_date=2024-02-29/a.csv"
        for name in partition_dirs
    )
    uploads = [
        (n, key, None, "")
        for n, key in enumerate([bare_path, bare_path, wrong_key_path, valid_path])
    ]
    assert answer(repair_snapshot_paths, snapshot_files=uploads) == [
        (bare_path, 2, "bare", "video_details", "007", date(2024, 2, 29), valid_path),
        (wrong_key_path, 1, "foreign", "video_details", None, None, None),
        (
            valid_path,
            1,
            "proper",
            "video_details",
            "007",
            date(2024, 2, 29),
            valid_path,
        ),
    ]
