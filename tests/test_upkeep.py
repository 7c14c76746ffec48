"""Tests for reconciling and purging the enriched tables, and for crawling files with schema evolution."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.rows import channel, jan, write_video_csv, video
from tests.test_enrich import (
    SimulatedFailure,
    collect_enriched_tables,
    files,
    create_raw_database,
    fail_after_write,
)
from viewledger.maintenance.enriched import purge_dropped_channels, reconcile_enriched
from viewledger.plans.crawl import crawl
from viewledger.plans.enrich import (
    CHANNEL_TABLE,
    DIMENSION_TABLE,
    FACT_TABLE,
    MONTHLY_TABLE,
    PartitionLayout,
    load_enriched,
)
from viewledger.schemas import VIDEOS
from viewledger.sources.catalog import read_table, create_scratch_database

CHANNEL_ROWS = [
    channel("A", "kept", jan(1)),
    channel("A", "kept", jan(3), 1),
    channel("B", "gone", jan(2), 7),
]
VIDEO_ROWS = [
    video("shared", "kept", jan(1), 1500),
    video("shared", "gone", jan(1), 1501),
    video("shared", "gone", jan(2), 2, published=None),
    video("own", "gone", jan(1), 3),
]


def test_reconcile_repairs_only_mismatched_dates_and_is_idempotent(spark, database):
    raw_db = create_raw_database(spark, CHANNEL_ROWS, VIDEO_ROWS)
    expected_db = create_scratch_database(spark, "sound")
    load_enriched(spark, raw_db, expected_db, jan(3))
    bad_rows = [
        video("shared", "kept", jan(1), None),
        *VIDEO_ROWS[1:],
        video("stray", "kept", jan(9)),
    ]
    load_enriched(
        spark,
        create_raw_database(spark, [*CHANNEL_ROWS[:2], CHANNEL_ROWS[1]], bad_rows),
        database,
        jan(3),
    )
    unaffected_files = {
        path
        for path in files(spark, database)
        if "video_details" in path and "2025-01-02" in path
    }

    assert collect_sorted_rows(
        reconcile_enriched(spark, raw_db, database).where("repaired").drop("repaired")
    ) == [
        (CHANNEL_TABLE, jan(2), 1, 0),
        (CHANNEL_TABLE, jan(3), 0, 1),
        (DIMENSION_TABLE, jan(9), 0, 1),
        (FACT_TABLE, jan(1), 1, 1),
        (FACT_TABLE, jan(9), 0, 1),
    ]
    assert collect_enriched_tables(spark, database) == collect_enriched_tables(
        spark, expected_db
    )
    files_after_repair = files(spark, database)
    assert unaffected_files and unaffected_files < files_after_repair
    assert reconcile_enriched(spark, raw_db, database).where("repaired").isEmpty()
    assert files(spark, database) == files_after_repair


def test_purge_preserves_shared_facts_and_is_resumable_and_idempotent(spark, database):
    load_enriched(
        spark,
        create_raw_database(spark, CHANNEL_ROWS, VIDEO_ROWS),
        database,
        jan(3),
        layout=PartitionLayout(True, True),
    )
    for table in (FACT_TABLE, DIMENSION_TABLE, CHANNEL_TABLE):
        with pytest.raises(SimulatedFailure):
            purge_dropped_channels(
                spark, database, jan(5), 3, on_written=fail_after_write(table)
            )
    purge_dropped_channels(spark, database, jan(5), 3)

    assert collect_sorted_rows(
        read_table(spark, f"{database}.{FACT_TABLE}"), "views"
    ) == [(1500,), (1501,)]
    for table, count in ((CHANNEL_TABLE, 2), (DIMENSION_TABLE, 1), (MONTHLY_TABLE, 1)):
        assert (
            collect_sorted_rows(read_table(spark, f"{database}.{table}"), "playlist_id")
            == [("kept",)] * count
        )
    files_after_purge = files(spark, database)
    assert set(
        collect_sorted_rows(
            purge_dropped_channels(spark, database, jan(5), 3), "rows_removed"
        )
    ) == {(0,)}
    assert files(spark, database) == files_after_purge


def test_crawl_detects_new_columns_and_reads_only_changed_dates(
    spark, tmp_path, database
):
    table = f"{database}.video_details"
    key = "video_details/playlist_id=007/inserted_date=2025-01-0{}/a.csv"
    write_video_csv(tmp_path, key.format(1), "old,t,,1,1,1,1")
    assert crawl(spark, str(tmp_path), VIDEOS, database) == [jan(1)]
    assert sorted(spark.table(table).columns) == sorted(VIDEOS.columns)

    write_video_csv(tmp_path, key.format(2))
    records = [
        "Rating,VIEWS,Video_Id,Seen On,Shares,Note",
        '4.5,12.0,new,2025-01-02,3.0,"a,\nb"',
        "1,n/a,x,,,",
        "cut",
    ]
    (tmp_path / key.format(2)).write_bytes("\r\n".join(records).encode())
    assert crawl(spark, str(tmp_path), VIDEOS, database) == [jan(2)]

    spark.sql(f"DROP TABLE {table}")
    assert crawl(spark, str(tmp_path), VIDEOS, database) == []
    assert collect_sorted_rows(
        read_table(spark, table),
        "video_id",
        "views",
        "likes",
        "rating",
        "seen_on",
        "shares",
        "note",
    ) == [
        ("new", 12, None, 4.5, jan(2), 3, "a,\nb"),
        ("old", 1, 1, None, None, None, None),
    ]
    assert dict(spark.table(table).dtypes)["shares"] == "bigint"
    assert collect_sorted_rows(read_table(spark, f"{table}_rejects"), "reason") == [
        ("bad_counter",),
        ("wrong_field_count",),
    ]
