"""Tests that maintenance jobs are idempotent and independent of how the input is batched."""

from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import jan, write_video_csv, noon, video, videos
from viewledger.maintenance.current import upsert_current_videos
from viewledger.maintenance.history import (
    merge_landed_files,
    replace_reruns,
    downsample_snapshots,
)
from viewledger.maintenance.titles import merge_title_history
from viewledger.schemas import VIDEOS
from viewledger.sources.catalog import append_rows, read_table
from viewledger.sources.raw_csv import read_records
from viewledger.sources.tables import load_videos


def test_merge_landed_files_replaces_only_playlist_days_with_valid_records(
    spark, tmp_path, database
):
    table = f"{database}.history"
    rejects_table = f"{database}.rejects"
    existing_df = videos(
        spark,
        *(video("old", playlist, jan(1)) for playlist in ("fixed", "ruined", "other")),
    )
    append_rows(existing_df, table, ["inserted_date"])
    for playlist, record in {
        "fixed": "new,t,,1,1,1,1",
        "late": "new,t,,1,1,1,1",
        "ruined": "made-up junk",
    }.items():
        write_video_csv(
            tmp_path,
            f"video_details/playlist_id={playlist}/inserted_date=2025-01-01/a.csv",
            record,
        )

    actions_df = merge_landed_files(
        read_records(spark, str(tmp_path), VIDEOS), table, rejects_table
    )

    assert collect_sorted_rows(actions_df, "playlist_id", "action") == [
        ("fixed", "replaced"),
        ("late", "inserted"),
    ]
    merged_df = read_table(spark, table)
    expected = {"fixed": "new", "late": "new", "ruined": "old", "other": "old"}
    assert collect_sorted_rows(merged_df, "playlist_id", "video_id") == sorted(
        expected.items()
    )
    first_run_rows = collect_sorted_rows(merged_df)
    merge_landed_files(read_records(spark, str(tmp_path), VIDEOS), table, rejects_table)
    assert collect_sorted_rows(read_table(spark, table)) == first_run_rows
    assert collect_sorted_rows(read_table(spark, rejects_table), "evidence") == [
        ("made-up junk",)
    ]


def test_upsert_current_videos_is_independent_of_batching_and_order(
    spark, awkward_dir, database
):
    history_df = load_videos(spark, awkward_dir)
    is_recent = F.col("inserted_date") > jan(20)
    upsert_current_videos(history_df, f"{database}.at_once")
    for batch_df in (
        history_df.where(is_recent),
        history_df.where(~is_recent),
        history_df.where(is_recent),
    ):
        upsert_current_videos(batch_df, f"{database}.in_batches")
    assert collect_sorted_rows(
        spark.table(f"{database}.in_batches")
    ) == collect_sorted_rows(spark.table(f"{database}.at_once"))


def test_title_history_extends_and_closes_versions_idempotently(spark, database):
    titles_by_day = {1: None, 2: None, 3: "a", 5: "a", 6: "b", 7: "a"}
    table = f"{database}.titles"
    for days in ([1], [2, 3], [5, 6, 7], [5, 6, 7]):
        merge_title_history(
            videos(
                spark,
                *(video("v", "P", jan(day), title=titles_by_day[day]) for day in days),
            ),
            table,
        )
    assert collect_sorted_rows(
        spark.table(table), "version_no", "title", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, None, jan(1), jan(3), 2),
        (2, "a", jan(3), jan(6), 2),
        (3, "b", jan(6), jan(7), 1),
        (4, "a", jan(7), None, 1),
    ]


def test_title_history_merges_late_and_corrected_titles(spark, database):
    table = f"{database}.titles"
    initial_rows = [
        video(video_id, "P", jan(day), title="a")
        for video_id in "vw"
        for day in (1, 3, 4)
    ]
    merge_title_history(videos(spark, *initial_rows), table)
    late_rows = [
        video("v", "P", jan(2), title="late"),
        video("v", "P", jan(4), title="corrected", landed=noon(jan(6))),
    ]
    merge_title_history(
        videos(spark, *late_rows, video("w", "P", jan(5), title="a")), table
    )
    assert collect_sorted_rows(
        spark.table(table), "video_id", "version_no", "title", "valid_to", "snapshots"
    ) == [
        ("v", 1, "a", jan(2), 1),
        ("v", 2, "late", jan(3), 1),
        ("v", 3, "a", jan(4), 1),
        ("v", 4, "corrected", None, 1),
        ("w", 1, "a", None, 4),
    ]


def test_replace_reruns_and_downsample_snapshots_are_idempotent(spark, awkward_dir):
    history_df = load_videos(spark, awkward_dir)
    for job in (replace_reruns, lambda df: downsample_snapshots(df, jan(31))):
        first_run_df = job(history_df)
        assert first_run_df.count() < history_df.count()
        assert collect_sorted_rows(job(first_run_df)) == collect_sorted_rows(
            first_run_df
        )
