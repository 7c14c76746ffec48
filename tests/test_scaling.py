"""Tests that query plans scale to large, skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import jan
from viewledger.analytics.channels import join_channel_as_of
from viewledger.operators import groups, ordered, snapshots
from viewledger.registry import discover_queries
from viewledger.reports.channels import most_viewed_videos
from viewledger.session import session_settings
from viewledger.sources.catalog import write_scratch_table

QUERIES = discover_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|analytics|audits", query.__module__)
]

# Simulate a large cluster by disabling broadcast joins and adaptive query execution.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
}
NUM_ROWS = 60_000


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def max_single_partition_shuffle_rows(plan) -> int:
    """Return the maximum number of rows written by any single-partition shuffle in an executed plan."""
    children = plan.children()
    child_counts = [
        max_single_partition_shuffle_rows(children.apply(index))
        for index in range(children.size())
    ]
    is_single_partition = (
        plan.nodeName() == "Exchange" and plan.outputPartitioning().numPartitions() == 1
    )
    return max(
        [
            (
                plan.metrics().apply("shuffleRecordsWritten").value()
                if is_single_partition
                else 0
            ),
            *child_counts,
        ]
    )


@pytest.fixture
def skewed(spark):
    """Return skewed video data in which a third of the rows share one playlist and view count."""
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "md5(string(id)) AS video_id",
        "if(id % 3 = 0, 'hot', string(id div 30)) AS playlist_id",
        "DATE '2025-01-01' AS inserted_date",
        "if(id % 3 = 0 AND id > 0, 5000, id % 2) AS views",
    )


def as_of_join(rows: DataFrame) -> DataFrame:
    channel_columns = {
        "landed_at": F.lit(0),
        "subscriber": F.lit(0),
        "channel_name": F.lit("name"),
    }
    return join_channel_as_of(rows, rows.withColumns(channel_columns))


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda rows: snapshots.latest_per_key(rows, ["playlist_id"]),
            id="latest_per_key",
        ),
        pytest.param(
            lambda rows: groups.top_per_group(rows, ["playlist_id"], "views"),
            id="top_one",
        ),
        pytest.param(
            lambda rows: groups.top_per_group(rows, ["playlist_id"], "views", 10),
            id="top_ten",
        ),
        pytest.param(
            lambda rows: groups.above_group_average(rows, ["playlist_id"], "views"),
            id="above_average",
        ),
        pytest.param(
            lambda rows: ordered.rank_within_group(rows, ["playlist_id"], "views"),
            id="rank",
        ),
        pytest.param(as_of_join, id="as_of"),
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, skewed, operator):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        pdf = operator(skewed).withColumn("task", F.spark_partition_id()).toPandas()
    rows_per_task = pdf[pdf.playlist_id == "hot"].task.value_counts()
    assert rows_per_task.sum() >= NUM_ROWS // 3 - 1
    assert rows_per_task.max() <= rows_per_task.sum() / 4


def test_hot_key_in_single_input_partition_is_distributed_by_other_columns(
    spark, skewed
):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        pdf = (
            as_of_join(skewed.repartition(2, "playlist_id"))
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert len(pdf) == NUM_ROWS
    assert pdf.task.value_counts().max() <= NUM_ROWS / 10


@pytest.mark.parametrize("gap", [1, 10**14])
def test_global_row_numbering_is_distributed_across_tasks(spark, gap):
    df = spark.range(NUM_ROWS).withColumn("entry", (F.col("id") - 1000) * gap)
    with session_settings(spark, LARGE_CLUSTER_CONF):
        numbered_df = ordered.with_row_number(df, [], "entry").withColumn(
            "task", F.spark_partition_id()
        )
        pdf = numbered_df.toPandas()
    assert (pdf.position == pdf.id + 1).all()
    assert pdf.task.value_counts().max() <= NUM_ROWS / 6
    assert (
        0
        < max_single_partition_shuffle_rows(
            numbered_df._jdf.queryExecution().executedPlan()
        )
        <= NUM_ROWS / 10
    )


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id = 0, 'winner', 'repeated') AS video_id",
        "if(id = 0, 2, 1) AS views",
        "'P' AS playlist_id",
        "'Name' AS channel_name",
        "DATE '2025-01-01' AS inserted_date",
    )
    assert (
        collect_sorted_rows(most_viewed_videos(df, df, df.limit(2)))
        == [("Name", 2, "winner")] * 2
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_and_use_equi_joins(spark, tiny_dir, name):
    plan = (
        QUERIES[name](spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


def test_date_filters_prune_partitions(spark):
    table_df = write_scratch_table(
        spark.range(9).withColumn(
            "inserted_date",
            F.date_add(F.lit(date(2025, 1, 1)), F.col("id").cast("int")),
        ),
        "dated",
        ["inserted_date"],
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*> 2025-01-07",
        get_final_plan(snapshots.filter_after(table_df, jan(7))),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= Subquery",
        get_final_plan(snapshots.get_latest_snapshot(table_df)),
    )


def test_latest_per_key_joins_only_last_seen_date_partitions(spark):
    df = spark.range(60).selectExpr(
        "id % 3 AS key", "date_add(DATE '2025-01-01', int(id div 3)) AS inserted_date"
    )
    table_df = write_scratch_table(
        df.where("key > 0 OR inserted_date <= '2025-01-05'"), "dated", ["inserted_date"]
    )
    with session_settings(spark, LARGE_CLUSTER_CONF):
        latest_df = snapshots.latest_per_key(table_df, ["key"])
        filters = re.findall(r"PartitionFilters: \[([^\]]*)", get_final_plan(latest_df))
    assert collect_sorted_rows(latest_df) == [(0, jan(5)), (1, jan(20)), (2, jan(20))]
    assert {" ".join(re.findall("2025-[0-9-]+", scan)) for scan in filters} == {
        "2025-01-05",
        "2025-01-20",
        "",
    }


@pytest.mark.parametrize("name", ["publishing_trend_matrix"])
def test_published_date_filter_is_pushed_down(spark, tiny_dir, name):
    with session_settings(
        spark, {**LARGE_CLUSTER_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert "GreaterThanOrEqual(published_date,2024-02-" in get_final_plan(
            QUERIES[name](spark, tiny_dir)
        )


@pytest.mark.parametrize("name", ["publishing_trend_matrix"])
def test_charts_filter_playlists_before_aggregating(spark, tiny_dir, name):
    def find_monthly_aggregates(plan) -> list[str]:
        children = plan.children()
        matches = [
            text
            for index in range(children.size())
            for text in find_monthly_aggregates(children.apply(index))
        ]
        text = plan.toString()
        return (
            [text, *matches]
            if re.match(r"Aggregate \[playlist_id.*published_month", text)
            else matches
        )

    with session_settings(spark, LARGE_CLUSTER_CONF):
        aggregates = find_monthly_aggregates(
            QUERIES[name](spark, tiny_dir)._jdf.queryExecution().optimizedPlan()
        )
    assert aggregates and all(
        "LeftSemi" in plan and "Orvanti Daily" in plan for plan in aggregates
    )


def test_filters_are_pushed_down_and_columns_are_pruned(spark, tiny_dir):
    plan = get_final_plan(QUERIES["trending_videos"](spark, tiny_dir))
    assert "PushedFilters: [In(inserted_date" in plan and "title" not in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["flatten_videos", "route_arrivals", "audit_playlist_pages"]
)
def test_payloads_are_scanned_once(spark, tiny_dir, name):
    assert get_final_plan(QUERIES[name](spark, tiny_dir)).count("FileScan") == 1
