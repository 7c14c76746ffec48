"""Tests that incremental, repeated and interrupted enriched loads all produce the same tables."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import collect_sorted_rows
from tests.rows import channel, create_channels_df, jan, video, videos
from viewledger.plans import enrich
from viewledger.plans.enrich import PartitionLayout, LoadResult, load_enriched
from viewledger.sources.catalog import read_table, create_scratch_database

CHANNEL_ROWS = [channel("A/1 ", "007", jan(day)) for day in (1, 2, 3)]
VIDEO_ROWS = [
    video("trial", "007", date(2020, 1, 1)),
    *(video("a", "007", jan(day), 10 * day) for day in (1, 2, 3, 3)),
    video("b", "stopped", jan(1), 7, published=None),
]
EXPECTED_MONTHLY_ROWS = [("007", "A/1 ", 202501, 60), ("stopped", None, None, 7)]


class SimulatedFailure(Exception):
    pass


def fail_after_write(last_written: str):
    def on_written(table: str) -> None:
        if table == last_written:
            raise SimulatedFailure

    return on_written


def create_raw_database(
    spark, channel_rows=CHANNEL_ROWS, video_rows=VIDEO_ROWS, through=jan(31)
) -> str:
    database = create_scratch_database(spark, "raw")
    tables = {
        "channel_data": create_channels_df(spark, *channel_rows),
        "video_details": videos(spark, *video_rows),
    }
    for name, df in tables.items():
        df.where(df.inserted_date <= through).write.saveAsTable(f"{database}.{name}")
    return database


def collect_enriched_tables(spark, database) -> dict:
    return {
        name: collect_sorted_rows(
            read_table(spark, f"{database}.{name}"), *enrich.TABLE_SCHEMAS[name]
        )
        for name in enrich.TABLE_SCHEMAS
    }


def files(spark, database) -> set:
    return {
        path
        for name in enrich.TABLE_SCHEMAS
        for path in read_table(spark, f"{database}.{name}").inputFiles()
    }


def collect_monthly_rows(spark, database) -> list:
    monthly_df = read_table(spark, f"{database}.{enrich.MONTHLY_TABLE}")
    return collect_sorted_rows(
        monthly_df, "playlist_id", "channel_name", "published_month", "totalviews"
    )


@pytest.fixture(scope="module")
def raw(spark):
    return create_raw_database(spark)


@pytest.fixture(scope="module")
def first_day(spark):
    return create_raw_database(spark, through=jan(1))


@pytest.fixture(scope="module")
def loaded_at_once(spark, raw):
    database = create_scratch_database(spark, "at_once")
    assert load_enriched(spark, raw, database, jan(3)) == LoadResult(
        enrich.DEFAULT_MARK, loaded=True
    )
    assert collect_monthly_rows(spark, database) == EXPECTED_MONTHLY_ROWS
    return collect_enriched_tables(spark, database)


def test_incremental_load_matches_full_load_without_rewriting_loaded_dates(
    spark, database, raw, first_day, loaded_at_once
):
    load_enriched(spark, first_day, database, jan(1))
    initial_files = {
        path for path in files(spark, database) if "inserted_date=" in path
    }
    load_enriched(spark, create_raw_database(spark, through=jan(2)), database, jan(2))

    assert load_enriched(spark, raw, database, jan(3)) == LoadResult(
        jan(2), loaded=True
    )
    assert collect_enriched_tables(spark, database) == loaded_at_once
    assert initial_files < files(spark, database)


def test_rerun_writes_nothing_and_logs_skip(spark, database, first_day, caplog):
    load_enriched(spark, first_day, database, jan(1))
    initial_files = files(spark, database)
    with caplog.at_level("INFO", "viewledger"):
        assert load_enriched(spark, first_day, database, jan(1)) == LoadResult(
            jan(1), loaded=False
        )
    assert files(spark, database) == initial_files
    assert "Nothing to load" in caplog.text


@pytest.mark.parametrize("last_written", enrich.TABLE_SCHEMAS)
def test_retry_after_partial_failure_matches_uninterrupted_load(
    spark, database, first_day, loaded_at_once, last_written
):
    load_enriched(spark, first_day, database, jan(1))
    # This late-arriving row is not newer than the watermark, so an uninterrupted load skips it.
    raw = create_raw_database(
        spark,
        video_rows=[*VIDEO_ROWS, video("late", "stopped", jan(1), 693, published=None)],
    )
    with pytest.raises(SimulatedFailure):
        load_enriched(
            spark, raw, database, jan(3), on_written=fail_after_write(last_written)
        )
    load_enriched(spark, raw, database, jan(3))
    assert collect_enriched_tables(spark, database) == loaded_at_once


def test_reload_past_lagging_watermark_preserves_earlier_partitions(spark, database):
    load_enriched(spark, create_raw_database(spark, CHANNEL_ROWS[:1]), database, jan(3))
    daily_files = {path for path in files(spark, database) if "inserted_date=" in path}
    jan_4_raw_db = create_raw_database(
        spark, [channel("A", "007", jan(4))], [video("a", "007", jan(4), 40)]
    )

    assert load_enriched(
        spark, jan_4_raw_db, database, jan(4), reload_from=jan(4)
    ).mark == jan(3)

    assert daily_files < files(spark, database)
    assert collect_monthly_rows(spark, database) == [
        ("007", "A", 202501, 40),
        EXPECTED_MONTHLY_ROWS[1],
    ]


def test_lagging_table_sets_watermark_and_is_written_last(
    spark, database, raw, loaded_at_once
):
    load_enriched(
        spark,
        create_raw_database(spark, video_rows=[VIDEO_ROWS[1], VIDEO_ROWS[-1]]),
        database,
        jan(3),
    )
    written_tables = []
    assert load_enriched(
        spark, raw, database, jan(3), on_written=written_tables.append
    ).mark == jan(1)
    assert written_tables[-1] == enrich.DIMENSION_TABLE
    assert collect_enriched_tables(spark, database) == loaded_at_once


@pytest.mark.parametrize(
    "layout",
    [
        PartitionLayout(),
        PartitionLayout(dimension_by_playlist=True, monthly_by_channel=True),
    ],
)
def test_reload_adds_late_rows_and_drops_rows_deleted_from_source(
    spark, database, raw, loaded_at_once, layout
):
    on_time_rows = VIDEO_ROWS[:2] + VIDEO_ROWS[3:]
    deleted_rows = [video("b", "stopped", jan(3), 99), video("c", "mistake", jan(4))]
    load_enriched(
        spark,
        create_raw_database(spark, video_rows=on_time_rows + deleted_rows),
        database,
        jan(3),
        layout=layout,
    )
    assert not load_enriched(spark, raw, database, jan(3), layout=layout).loaded

    load_enriched(spark, raw, database, jan(3), reload_from=jan(2), layout=layout)
    assert collect_enriched_tables(spark, database) == loaded_at_once


def test_incremental_load_does_not_require_raw_history(spark, database, first_day):
    load_enriched(spark, first_day, database, jan(1))
    load_enriched(
        spark,
        create_raw_database(spark, CHANNEL_ROWS[2:], VIDEO_ROWS[3:5]),
        database,
        jan(3),
    )
    assert collect_monthly_rows(spark, database) == EXPECTED_MONTHLY_ROWS


def test_invalid_target_schema_raises_instead_of_resetting_watermark(
    spark, database, raw
):
    spark.range(1).write.saveAsTable(f"{database}.{enrich.CHANNEL_TABLE}")
    with pytest.raises(AnalysisException):
        load_enriched(spark, raw, database, jan(3))


def test_uses_default_watermark_when_one_table_is_empty(
    spark, database, raw, loaded_at_once
):
    load_enriched(spark, create_raw_database(spark, channel_rows=[]), database, jan(3))
    assert load_enriched(spark, raw, database, jan(3)).mark == enrich.DEFAULT_MARK
    assert collect_enriched_tables(spark, database) == loaded_at_once
