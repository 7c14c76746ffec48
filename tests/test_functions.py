"""Edge-case tests for column functions."""

import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.rows import create_df
from viewledger.functions import arrays, counters, dates, keys, payloads, text
from viewledger.schemas import VIDEOS
from viewledger.session import session_settings


def assert_maps(spark, column_fn, cases, kind="string"):
    """Assert that ``column_fn`` returns the expected value for each ``(input, expected)`` case."""
    input_df = create_df(spark, [(value,) for value, _ in cases], f"value {kind}")
    results = [
        result for (result,) in input_df.select(column_fn(F.col("value"))).collect()
    ]
    assert results == [expected for _, expected in cases]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_count_accepts_only_64_bit_integers(spark, ansi):
    valid_cases = {
        **{
            "12": 12,
            "12.0": 12,
            " 12.00 ": 12,
            "007": 7,
            "-0": 0,
            "1e+16": 10**16,
            "1.5E1": 15,
            "1200e-2": 12,
        },
        **{str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))},
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "12.5",
        "1,204",
        "NaN",
        "Infinity",
        "12\n",
        "١٢",
        "1e-400",
        "1e400",
        str(2**63),
    ]
    invalid_inputs.append("12." + "0" * 50 + "1")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            counters.to_count,
            [*valid_cases.items(), *((value, None) for value in invalid_inputs)],
        )


def test_to_count_matches_exact_arithmetic(spark):
    rng = random.Random(0)

    def generate_digits() -> str:
        return "".join(rng.choices("0001599", k=rng.randint(1, 12)))

    cases = []
    for _ in range(2000):
        literal = f"{rng.choice(['', '-'])}{generate_digits()}.{generate_digits()}e{rng.randint(-12, 20)}"
        number = Fraction(literal)
        cases.append(
            (
                literal,
                (
                    int(number)
                    if number.denominator == 1 and -(2**63) <= number < 2**63
                    else None
                ),
            )
        )
    assert_maps(spark, counters.to_count, cases)


def test_strict_to_count_raises_on_invalid_input_but_allows_null(spark):
    def to_count_strict(value):
        return counters.to_count(value, strict=True)

    assert_maps(spark, to_count_strict, [("3", 3), (None, None)])
    with pytest.raises(SparkRuntimeException, match="not a whole number: abc"):
        assert_maps(spark, to_count_strict, [("abc", None)])


def test_resolve_choice_returns_first_valid_field(spark):
    choice_df = create_df(
        spark,
        [
            ((5, 6.0, "7"),),
            ((None, 6.0, "7"),),
            ((None, 6.5, "7"),),
            ((None, 2.0**63, "n/a"),),
            (None,),
        ],
        "value struct<long: bigint, double: double, string: string>",
    )
    kind = choice_df.schema["value"].dataType
    resolved_columns = [
        counters.resolve_choice(choice_df.value, kind, mode)
        for mode in ("coalesce", "long")
    ]
    assert choice_df.select(*resolved_columns).collect() == [
        (5, 5),
        (6, None),
        (7, None),
        (None, None),
        (None, None),
    ]


def test_published_date_is_parsed_without_timezone_conversion(spark):
    cases = [
        ("2024-09-01T00:30:00Z", date(2024, 9, 1)),
        ("2024-08-31T23:30:00-08:00", date(2024, 8, 31)),
        *(
            (value, None)
            for value in (
                "2025-02-29T00:00:00Z",
                "2025-1-1",
                "2025",
                "0000-01-01",
                "",
                None,
            )
        ),
    ]
    assert_maps(spark, dates.to_published_date, cases)


def test_utc_time_ignores_session_timezone(spark):
    cases = [
        ("2025-03-09T02:30:00Z", datetime(2025, 3, 9, 2, 30)),
        ("2024-11-03T06:30:00Z", datetime(2024, 11, 3, 6, 30)),
        ("2025-01-01T08:00:00.25+08:00", datetime(2025, 1, 1, 0, 0, 0, 250_000)),
        ("2025-01-01T08:00:00", None),
    ]
    assert_maps(spark, dates.to_utc_time, cases)


def test_month_and_week_helpers(spark):
    assert_maps(
        spark,
        lambda day: dates.month_label(dates.month_key(day)),
        [(date(2024, 9, 30), "Sep 2024")],
        "date",
    )
    assert_maps(
        spark,
        lambda day: dates.months_before(day, 11),
        [(date(2025, 1, 31), date(2024, 2, 29))],
        "date",
    )
    assert_maps(
        spark, dates.week_start, [(date(2025, 1, 5), date(2024, 12, 30))], "date"
    )
    assert dates.trailing_month_keys(date(2025, 2, 1), 3) == [
        202411,
        202412,
        202501,
        202502,
    ]


def test_extracts_partition_columns_only_from_valid_dataset_keys(spark):
    valid_key = "video_details/playlist_id=007/inserted_date=2025-01-31/a.csv"
    invalid_keys = [
        f"tmp/{valid_key}",
        f"{valid_key}.tmp",
        valid_key.replace("01-31", "02-31"),
        valid_key.replace("playlist_id=", ""),
    ]
    cases = [(valid_key, date(2025, 1, 31)), *((key, None) for key in invalid_keys)]
    assert_maps(
        spark,
        lambda key: keys.extract_partition_columns(key, VIDEOS)["inserted_date"],
        cases,
    )
    assert_maps(spark, keys.percent_decode, [("a%2Fb+c", "a/b+c"), ("5%", "5%")])


def test_hashtags_support_unicode(spark):
    cases = [
        ("#a#B x #A, # #İ_2!", ["a", "b", "i̇_2"]),
        ("#தமிழ் #新闻。", ["தமிழ்", "新闻"]),
        ("none", []),
        (None, None),
    ]
    assert_maps(spark, text.hashtags, cases)


def test_array_helpers(spark):
    assert_maps(
        spark,
        arrays.array_median,
        [([], None), ([4], 4.0), ([9, 1, 2], 2.0), ([4, 1], 2.5)],
        "array<bigint>",
    )
    position_cases = [([], []), ([40, 10, 20], [1, 2, 4]), ([30], [3])]
    assert_maps(
        spark,
        lambda values: arrays.find_positions(values, F.lit([10, 20, 30, 40])),
        position_cases,
        "array<int>",
    )
    missing_range_cases = [
        ([], [(1, 6)]),
        ([1, 2, 5], [(3, 4), (6, 6)]),
        ([1, 2, 3, 4, 5, 6], []),
    ]
    assert_maps(
        spark,
        lambda values: arrays.find_missing_ranges(values, F.lit(1), F.lit(6)),
        missing_range_cases,
        "array<int>",
    )


def test_json_field_is_optional_unless_required(spark):
    cases = [
        ('{"a": [{"b": "x"}]}', "x"),
        ('{"a": []}', None),
        ('{"a": [{"b": "x"}', None),
    ]
    assert_maps(spark, lambda body: payloads.json_field(body, "a[0].b"), cases)
    with pytest.raises(SparkRuntimeException, match="missing field"):
        assert_maps(
            spark,
            lambda body: payloads.json_field(body, "a[0].b", required=True),
            cases,
        )
