"""Tests that jobs limit shuffle volume and memory use when the history is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import channel, create_channels_df, jan, noon, video, videos
from tests.workload import (
    total_shuffle_bytes,
    max_rows_per_scan_task,
    total_shuffle_rows,
    stages_run,
)
from viewledger.analytics import growth
from viewledger.analytics.portfolio import videos_above_playlist_average
from viewledger.analytics.titles import duplicate_uploads
from viewledger.audits.history import snapshot_quality_profile
from viewledger.maintenance import enriched
from viewledger.maintenance.current import upsert_current_videos
from viewledger.maintenance.history import replace_reruns
from viewledger.maintenance.titles import merge_title_history
from viewledger.operators.joins import join_null_safe, join_sparse, upsert_rows
from viewledger.plans import enrich
from viewledger.sources import catalog
from viewledger.sources.tables import register_history_tables

NUM_ROWS = 12_000
TITLE_BYTES = 512


@pytest.fixture
def large(spark):
    """Return a session that prevents automatic broadcast joins and splits files only when their size requires it."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def history(large, tmp_path):
    """Return four daily snapshots of synthetic videos in ten playlists, with titles that compress poorly."""
    date_expr = "date_add(DATE '2025-01-01', int(id % 4))"
    df = large.range(0, NUM_ROWS, 1, 1).selectExpr(
        "string(id div 4) AS video_id",
        "concat_ws('', transform(sequence(1, 4), n -> sha2(concat(id, ' ', n), 512))) AS title",
        "DATE '2025-01-01' AS published_date",
        *(f"id AS {name}" for name in ("views", "likes", "favorite", "comments")),
        "string(id div 4 % 10) AS playlist_id",
        f"{date_expr} AS inserted_date",
        f"CAST({date_expr} AS timestamp_ntz) AS landed_at",
    )
    df.write.option("parquet.block.size", 1 << 17).parquet(
        str(tmp_path / "video_details.parquet")
    )
    return large.read.parquet(str(tmp_path / "video_details.parquet"))


def test_large_write_skips_sort_and_restores_session_conf(large, history, database):
    original_conf = large.conf.getAll
    with stages_run(large) as stages:
        catalog.append_rows(
            history, f"{database}.videos", ["inserted_date"], rebalance=False
        )
    assert stages and not any(stage.peakExecutionMemory() for stage in stages)
    assert large.conf.getAll == original_conf
    stored_df = catalog.read_table(large, f"{database}.videos")
    assert tuple(stored_df.agg(F.count("*"), F.count_distinct("views")).first()) == (
        NUM_ROWS,
        NUM_ROWS,
    )


def test_replace_reruns_shuffles_only_reruns_and_duplicates(large, history):
    midnight = noon(jan(2)).replace(hour=0)
    rerun = video("0", "0", jan(1), 7)
    duplicate = video("1", "1", jan(2), 10**6, landed=midnight)
    with stages_run(large) as stages:
        cleaned_pdf = replace_reruns(
            history.unionByName(videos(large, rerun, duplicate))
        ).toPandas()
    assert len(cleaned_pdf) == NUM_ROWS - NUM_ROWS // 40 + 1
    assert sorted(cleaned_pdf[cleaned_pdf.title == "t"].views) == [7, 10**6]
    assert total_shuffle_bytes(stages) < NUM_ROWS * TITLE_BYTES / 3


def test_quality_profile_shuffles_only_titles_of_duplicate_videos(large, history):
    with stages_run(large) as stages:
        profile_df = snapshot_quality_profile(
            history.unionByName(videos(large, video("0", "other", jan(1))))
        )
        actual = collect_sorted_rows(
            profile_df,
            "inserted_date",
            "videos",
            "repeated_videos",
            "conflicting_videos",
            "shared_videos",
        )
    assert actual == [
        (jan(day), NUM_ROWS // 4, *[int(day == 1)] * 3) for day in range(1, 5)
    ]
    assert total_shuffle_bytes(stages) < NUM_ROWS * TITLE_BYTES / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_null_safe_join_on_null_and_duplicate_keys(large, how):
    df = large.range(600).selectExpr("nullif(id % 200, 7) AS key", "id")
    lookup_df = large.range(30).selectExpr("nullif(id % 20, 7) AS key", "id AS found")
    assert collect_sorted_rows(
        join_sparse(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(join_null_safe(df, lookup_df, ["key"], how))


@pytest.fixture
def raw(large, history, tmp_path):
    create_channels_df(large, channel("Name", "0", jan(4))).write.parquet(
        str(tmp_path / "channel_data.parquet")
    )
    extra_df = videos(
        large,
        video("0", "dropped", jan(1), None, likes=5),
        video("lone", "dropped", jan(1)),
    )
    extra_df.write.parquet(str(tmp_path / "video_details.parquet"), mode="append")
    return register_history_tables(large, str(tmp_path))


def test_reconcile_detects_swapped_values_without_shuffling_matching_dates(
    large, raw, database
):
    enrich.load_enriched(large, raw, database, jan(4))
    fact_table = f"{database}.{enrich.FACT_TABLE}"
    swapped_columns = {
        "views": F.coalesce("views", "likes"),
        "likes": F.when(F.isnotnull("views"), F.col("likes")),
    }
    catalog.replace_partitions(
        large.table(fact_table).withColumns(swapped_columns),
        fact_table,
        ["inserted_date"],
    )
    with stages_run(large) as stages:
        report_df = enriched.reconcile_enriched(large, raw, database)
    assert report_df.count() == 9
    assert collect_sorted_rows(report_df.where("repaired")) == [
        (enrich.FACT_TABLE, jan(1), 1, 1, True)
    ]
    assert total_shuffle_bytes(stages) < NUM_ROWS * TITLE_BYTES / 3


def test_purge_does_not_shuffle_retained_titles(large, raw, database):
    enrich.load_enriched(large, raw, database, jan(4))
    with stages_run(large) as stages:
        report_df = enriched.purge_dropped_channels(large, database, jan(4))
    expected = [(enrich.DIMENSION_TABLE, jan(1), 2), (enrich.FACT_TABLE, jan(1), 1)]
    assert collect_sorted_rows(report_df.where("rows_removed > 0")) == expected
    assert (
        catalog.read_table(large, f"{database}.{enrich.FACT_TABLE}").count()
        == NUM_ROWS + 1
    )
    assert total_shuffle_bytes(stages) < NUM_ROWS * TITLE_BYTES / 4


def test_titles_are_shuffled_once_for_versioning_and_once_for_partitioning(
    large, history, database
):
    with stages_run(large) as stages:
        merge_title_history(
            history.unionByName(videos(large, video("0", "0", jan(2)))),
            f"{database}.titles",
        )
    versions_df = catalog.read_table(large, f"{database}.titles")
    assert versions_df.count() == NUM_ROWS
    assert collect_sorted_rows(
        versions_df.where("title = 't'"), "video_id", "version_no", "valid_to"
    ) == [("0", 2, jan(3))]
    assert total_shuffle_bytes(stages) < 3 * NUM_ROWS * TITLE_BYTES


def test_upsert_does_not_shuffle_unchanged_rows(large, history):
    with stages_run(large) as stages:
        merged_df = upsert_rows(
            history,
            videos(large, video("new", "0", jan(1))),
            ["playlist_id", "inserted_date"],
        )
        assert merged_df.count() == NUM_ROWS - NUM_ROWS // 40 + 1
    assert total_shuffle_rows(stages) < NUM_ROWS / 3


@pytest.fixture
def tiny_scans(monkeypatch):
    """Scale down the byte limit per scan task to suit the test dataset."""
    monkeypatch.setattr("viewledger.scratch._SCAN_BYTES", 1 << 20, raising=False)


def test_duplicate_uploads_limits_rows_per_scan_task(large, history, tiny_scans):
    with stages_run(large) as stages:
        assert duplicate_uploads(history).collect() == []
    assert max_rows_per_scan_task(stages) <= NUM_ROWS / 2


def test_upsert_current_videos_limits_rows_per_scan_task(
    large, history, tiny_scans, database
):
    with stages_run(large) as stages:
        upsert_current_videos(history, f"{database}.current")
    assert (
        catalog.read_table(large, f"{database}.current").where("views % 4 = 3").count()
        == NUM_ROWS // 4
    )
    assert max_rows_per_scan_task(stages) <= NUM_ROWS / 2


def test_video_daily_growth_limits_rows_per_scan_task(large, history, tiny_scans):
    with stages_run(large) as stages:
        assert (
            growth.video_daily_growth(history).where("views_gained = 1").count()
            == NUM_ROWS * 3 // 4
        )
    assert max_rows_per_scan_task(stages) <= NUM_ROWS / 2


def test_load_enriched_writes_video_rows_without_sorting(large, raw, database):
    with stages_run(large) as stages:
        enrich.load_enriched(large, raw, database, jan(4))
    assert [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() >= NUM_ROWS
    ] == [0, 0]


def test_videos_above_playlist_average_limits_rows_per_scan_task(
    large, history, tiny_scans
):
    with stages_run(large) as stages:
        assert (
            videos_above_playlist_average(history).where("views_rank = 150").count()
            == 40
        )
    assert max_rows_per_scan_task(stages) <= NUM_ROWS / 2


def test_rolling_playlist_views_limits_rows_per_scan_task(large, history, tiny_scans):
    with stages_run(large) as stages:
        assert (
            growth.rolling_playlist_views(history)
            .where(F.col("views_gained") == NUM_ROWS // 40)
            .count()
            == 30
        )
    assert max_rows_per_scan_task(stages) <= NUM_ROWS / 2


def test_load_enriched_writes_few_files_from_many_input_splits_without_shuffle(
    large, raw, database
):
    large.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    assert catalog.should_rebalance(
        large.table(f"{raw}.video_details"), ["inserted_date"]
    )
    original_conf = large.conf.getAll
    with stages_run(large) as stages:
        enrich.load_enriched(large, raw, database, jan(4))
    assert total_shuffle_rows(stages) < NUM_ROWS
    assert large.conf.getAll == original_conf
    for table in (enrich.DIMENSION_TABLE, enrich.FACT_TABLE):
        stored_df = catalog.read_table(large, f"{database}.{table}")
        assert (
            stored_df.count() == NUM_ROWS + 2 and len(stored_df.inputFiles()) <= 4 * 16
        )


def test_rebalances_when_partitions_exceed_concurrent_writer_limit(large, history):
    large.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    with catalog.large_files(
        history.withColumn("part", F.col("views") % 100), ["part"]
    ) as rebalance:
        assert rebalance


def test_upsert_by_day_matches_full_upsert_and_joins_only_affected_dates(
    large, history
):
    keys = ["playlist_id", "inserted_date"]
    kwargs = {"landed": noon(jan(1))}
    base_df = history.unionByName(
        videos(large, video("a", "0", None, **kwargs), video("b", "1", None, **kwargs))
    )
    updates_df = videos(
        large, video("new", "0", jan(1)), video("new", "0", None, **kwargs)
    )
    for df in (updates_df, updates_df.limit(0)):
        by_day_df = upsert_rows(base_df, df, keys, day="inserted_date")
        assert collect_sorted_rows(by_day_df, "video_id", *keys) == collect_sorted_rows(
            upsert_rows(base_df, df, keys), "video_id", *keys
        )

    next_day_df = videos(large, video("new", "0", jan(5)))
    with stages_run(large) as stages:
        assert (
            upsert_rows(history, next_day_df, keys, day="inserted_date").count()
            == NUM_ROWS + 1
        )
    assert sum(stage.inputRecords() for stage in stages) < 1.1 * NUM_ROWS
