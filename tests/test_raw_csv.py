"""Tests for the raw CSV layer. The malformed files and records are synthetic."""

import random

from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import jan, write_video_csv, video, videos
from viewledger.schemas import VIDEOS
from viewledger.sources import raw_csv
from viewledger.sources.catalog import read_table

FOLDER = "video_details/playlist_id=007/inserted_date=2025-01-01"
INVALID_KEYS = [
    f"{FOLDER}/a.csv.tmp",
    f"{FOLDER}/deeper/a.csv",
    "video_details/007/inserted_date=2025-01-01/a.csv",
    "video_details/Playlist_id=8/inserted_date=2025-01-01/a.csv",
    "video_details/playlist_id=007/inserted_date=2025-02-30/a.csv",
    f"video_details/old/{FOLDER}/a.csv",
    "video_details/a.csv",
]


def test_round_trip_preserves_arbitrary_titles_and_playlist_ids(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "a",
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "é",
        "🎬",
        "\0",
    ]
    playlists = ["007", "a/b", "a b+c", "50%", "%41", "x=y:z", "[*]"]
    titles = ("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(1500))
    rows = (
        video(f"#{n}", rng.choice(playlists), jan(1), 2**53 + 1, title=text)
        for n, text in enumerate(titles)
    )
    df = videos(spark, *rows)
    root = str(tmp_path / "odd root 100%")
    raw_csv.write_snapshots(df, root, VIDEOS)
    assert collect_sorted_rows(
        raw_csv.read_snapshots(spark, root, VIDEOS)
    ) == collect_sorted_rows(df, *VIDEOS.columns)


def test_initial_write_skips_commit_and_matches_rerun_output(spark, tmp_path):
    titles = {"007": ' a,"b"\r\n ', "a/b: 5%": "", "#{[é]}^'*?\\=\t": None, "": "🎬\\"}
    df = videos(
        spark,
        *(
            video("#v", playlist, jan(1), title=title)
            for playlist, title in titles.items()
        ),
    )

    def write_and_read_files() -> list[tuple]:
        raw_csv.write_snapshots(df, str(tmp_path), VIDEOS)
        return sorted(
            (path.parent, path.read_bytes()) for path in tmp_path.rglob("*.csv")
        )

    initial_files = write_and_read_files()
    assert (
        sum(path.is_file() for path in tmp_path.rglob("*"))
        == len(initial_files)
        == len(titles)
    )
    assert write_and_read_files() == initial_files


def test_rerun_overwrites_entire_date_and_preserves_other_dates(spark, tmp_path):
    initial_df = videos(
        spark,
        video("a", "P", jan(1)),
        video("a", "P", jan(2)),
        video("b", "dropped", jan(2)),
    )
    raw_csv.write_snapshots(initial_df, str(tmp_path), VIDEOS)
    other_date_files = sorted(tmp_path.glob("*/*/inserted_date=2025-01-01/*"))

    raw_csv.write_snapshots(
        videos(spark, video("c", "P", jan(2))), str(tmp_path), VIDEOS
    )

    stored_df = raw_csv.read_records(spark, str(tmp_path), VIDEOS)
    assert collect_sorted_rows(stored_df, "video_id", "inserted_date") == [
        ("a", jan(1)),
        ("c", jan(2)),
    ]
    assert sorted(tmp_path.glob("*/*/inserted_date=2025-01-01/*")) == other_date_files


def test_next_write_does_not_commit_temp_files_from_aborted_write(spark, tmp_path):
    stale_task_dir = FOLDER.replace(
        "video_details/", "video_details/_temporary/0/task_202501010000_0001_m_000000/"
    )
    write_video_csv(tmp_path, f"{stale_task_dir}/part-0.csv", "a,t,,1,1,1,1")
    raw_csv.write_snapshots(
        videos(spark, video("a", "007", jan(1))), str(tmp_path), VIDEOS
    )
    assert collect_sorted_rows(
        raw_csv.read_snapshots(spark, str(tmp_path), VIDEOS), "video_id"
    ) == [("a",)]


def test_invalid_records_are_rejected_with_file_and_reason(spark, tmp_path):
    records = [
        "ok,t,,1,2.0,,",
        "short,t",
        "long,t,,1,1,1,1,",
        ",t,,1,1,1,1",
        "d,t,soon,1,1,1,1",
        "c,t,,1,1,1,3.4K",
    ]
    write_video_csv(tmp_path, f"{FOLDER}/a.csv", *records)
    records_df = raw_csv.read_records(spark, str(tmp_path), VIDEOS)

    assert collect_sorted_rows(raw_csv.select_valid_rows(records_df, ["video_id"])) == [
        ("ok",)
    ]
    rejected = raw_csv.select_rejected_records(records_df).collect()
    assert [row.reason for row in rejected] == ["wrong_field_count"] * 2 + [
        "missing_id",
        "bad_date",
        "bad_counter",
    ]
    assert all(row.file.endswith(f"{FOLDER}/a.csv") for row in rejected)
    assert rejected[0].evidence == "short,t" and "3.4K" in rejected[-1].evidence


def test_file_and_catalog_reads_ignore_same_invalid_paths(spark, tmp_path, database):
    write_video_csv(tmp_path, f"{FOLDER}/a.csv", "wanted,t,,1,1,1,1")
    for key in INVALID_KEYS:
        write_video_csv(tmp_path, key, "stray,t,,1,1,1,1")
    raw_csv.register_table(spark, str(tmp_path), VIDEOS, database)

    table_df = raw_csv.table_records(
        read_table(spark, f"{database}.video_details"), VIDEOS
    )
    for df in (raw_csv.read_records(spark, str(tmp_path), VIDEOS), table_df):
        assert collect_sorted_rows(df, "video_id", "playlist_id", "inserted_date") == [
            ("wanted", "007", jan(1))
        ]


def test_date_filter_prunes_other_partitions(spark, tmp_path):
    other_date_key = f"{FOLDER.replace('01-01', '01-02')}/a.csv"
    write_video_csv(tmp_path, f"{FOLDER}/a.csv", "wanted,t,,1,1,1,1")
    # This file exceeds the CSV reader's column limit, so the job fails if it is scanned.
    write_video_csv(tmp_path, other_date_key, "," * 30_000)
    df = raw_csv.read_snapshots(spark, str(tmp_path), VIDEOS).where(
        F.col("inserted_date") == jan(1)
    )
    assert collect_sorted_rows(df, "video_id") == [("wanted",)]


def test_writes_and_registers_one_date_without_listing_other_partitions(
    spark, tmp_path, database
):
    root = tmp_path / "odd root 100%"
    table = f"{database}.video_details"
    raw_csv.register_table(spark, str(root), VIDEOS, database)
    for day in range(1, 30):
        write_video_csv(
            root,
            f"video_details/playlist_id=007/inserted_date={jan(day)}/a.csv",
            "old,t,,1,1,1,1",
        )
    today_df = videos(
        spark, video("new", "007", jan(30)), video("new", "a/b: 5%", jan(30))
    )
    raw_csv.write_snapshots(today_df, str(root), VIDEOS)

    raw_csv.register_table(spark, str(root), VIDEOS, database, [jan(30), jan(31)])

    assert (
        len(
            raw_csv.read_files(
                spark, str(root), VIDEOS, [jan(30), jan(31)]
            ).inputFiles()
        )
        == 2
    )
    assert collect_sorted_rows(read_table(spark, table), "video_id", "playlist_id") == [
        ("new", "007"),
        ("new", "a/b: 5%"),
    ]


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    for name in ("a", "_b", ".c"):
        write_video_csv(tmp_path, f"{FOLDER}/{name}.csv", f"{name},t,,1,1,1,1")
    records = collect_sorted_rows(
        raw_csv.read_records(spark, str(tmp_path), VIDEOS),
        "video_id",
        "playlist_id",
        "file",
    )
    assert records == [
        (name, "007", f"file:{tmp_path}/{FOLDER}/{name}.csv")
        for name in (".c", "_b", "a")
    ]
