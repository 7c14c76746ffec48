"""Tests for parsing malformed and edge-case input. All test data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tests.awkward import write_tables
from tests.comparison import collect_sorted_rows
from tests.rows import create_df
from viewledger.reports.queries import salary_rank_in_dept
from viewledger.sources.bodies import parse_bodies
from viewledger.sources.notifications import route_arrivals


def test_parse_bodies_requires_single_complete_json_value(spark):
    invalid_suffixes = [
        "}",
        "}<html>502</html>",
        ',"x":1',
        "]}",
        ",{}",
        '],"x":[1',
        ',{"seal":0}]}',
        " x",
    ]
    for valid_body in ('{"items":[{"id":"a"}]}', '{"items":[{"id":"a"},7],"seal":[]}'):
        invalid_bodies = [
            *(valid_body + suffix for suffix in invalid_suffixes),
            f'1],"values":[{{}},{valid_body}',
            f"[{valid_body}]",
            "",
            None,
        ]
        bodies_df = create_df(
            spark,
            [(body,) for body in [valid_body, f" {valid_body}\r\n", *invalid_bodies]],
            "body string",
        )
        parsed_df = parse_bodies(bodies_df, "items", "struct<id: string>").where(
            "payload.items IS NOT NULL"
        )
        assert collect_sorted_rows(
            parsed_df.selectExpr("body", "payload.items[0].id")
        ) == [(f" {valid_body}\r\n", "a"), (valid_body, "a")]


def test_parses_event_times_without_seconds_and_integral_float_sizes(spark):
    events = [
        ("2025-01-16T15:24Z", 12.0),
        ("2025-01-16T15:24+01:30", 7),
        ("2025-01-16T15:24:18.5Z", 1.5),
        ("15Z", None),
    ]
    body = json.dumps(
        {
            "Records": [
                {"eventTime": event_time, "s3": {"object": {"size": size}}}
                for event_time, size in events
            ]
        }
    )
    notifications_df = create_df(
        spark,
        [(1, None, body)],
        "notification_id bigint, received_at timestamp_ntz, body string",
    )
    assert collect_sorted_rows(
        route_arrivals(notifications_df), "record_no", "event_time", "size"
    ) == [
        (1, datetime(2025, 1, 16, 15, 24), 12),
        (2, datetime(2025, 1, 16, 13, 54), 7),
        (3, datetime(2025, 1, 16, 15, 24, 18, 500_000), None),
        (4, None, None),
    ]


def test_preserves_department_names_resembling_null_marker(spark, tmp_path):
    employees = [
        (n, dept, Decimal(n))
        for n, dept in enumerate([None, "", r"\N", r"\N\N", r"\Nx"])
    ]
    ranked_df = salary_rank_in_dept(spark, write_tables(tmp_path, employees=employees))
    assert collect_sorted_rows(ranked_df) == [(*employee, 1) for employee in employees]
