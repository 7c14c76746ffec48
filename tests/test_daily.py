"""Tests for ingestion, the daily pipeline and the CLI, using synthetic API responses."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.rows import jan, write_response_tables
from viewledger import cli
from viewledger.sources.catalog import read_table
from viewledger.sources.raw_csv import read_snapshots

FETCHED_VIEWS = {
    jan(1): {"007": {"a": 1}},
    jan(2): {"007": {"a": 5, "b": 3}, "other": {"c": 2}, "empty": {}},
}
MOST_VIEWED = [("Channel 007", 5, "a"), ("Channel other", 2, "c")]


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    return write_response_tables(tmp_path_factory.mktemp("responses"), FETCHED_VIEWS)


def test_cli_lists_and_runs_queries(spark, tmp_path, tiny_dir, capsys):
    cli.main(["list"])
    assert "most_viewed_videos" in capsys.readouterr().out

    output_path = str(tmp_path / "matrix")
    cli.main(
        [
            "query",
            "publishing_trend_matrix",
            "--data",
            tiny_dir,
            "--as-of",
            "2024-12-31",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "published_month") == [
        (month,) for month in range(202401, 202413)
    ]
