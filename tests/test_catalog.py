"""Tests for catalog table writes: partition overwrites, schema evolution and upserts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted_rows
from tests.rows import create_df, jan
from viewledger.session import session_settings
from viewledger.sources import catalog, keyed

DATE_PARTITION_COLUMNS = ["inserted_date"]


@pytest.fixture
def table(database):
    return f"{database}.example"


def dated(spark, *rows):
    return create_df(
        spark,
        [(name, jan(day)) for name, day in rows],
        "name string, inserted_date date",
    )


def test_replaces_only_incoming_or_in_scope_partitions(spark, table):
    catalog.append_rows(
        dated(spark, ("a", 1), ("b", 2), ("c", 3)), table, DATE_PARTITION_COLUMNS
    )

    catalog.replace_partitions(dated(spark, ("B", 2)), table, DATE_PARTITION_COLUMNS)
    assert collect_sorted_rows(spark.table(table), "name") == [("B",), ("a",), ("c",)]
    assert catalog.get_latest_partition_date(spark, table) == jan(3)

    catalog.replace_partitions(
        dated(spark, ("B", 2)),
        table,
        DATE_PARTITION_COLUMNS,
        scope=F.col("inserted_date") > jan(1),
    )
    assert collect_sorted_rows(spark.table(table), "name") == [("B",), ("a",)]
    assert catalog.get_latest_partition_date(spark, table) == jan(2)


def test_full_overwrite_preserves_special_partition_values_and_drops_stale_partitions(
    spark, table
):
    schema = "total int, name string, month int"
    partition_by = ["name", "month"]
    initial_rows = [(1, " a/b: 5% = c ", 202501), (2, None, None), (3, "gone", 202401)]
    for rows in (initial_rows, initial_rows, initial_rows[:1]):
        catalog.replace_all_partitions(
            create_df(spark, rows, schema), table, partition_by
        )
        assert collect_sorted_rows(spark.table(table)) == sort_rows(rows)


def test_should_rebalance_only_when_partition_values_are_scattered(spark):
    df = spark.range(0, 400, 1, 20).selectExpr(
        "id div 20 AS clustered", "id % 20 AS scattered"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        assert not catalog.should_rebalance(df, ["clustered"])
        assert catalog.should_rebalance(df, ["scattered"])


def test_append_adds_new_column_without_rewriting_files(spark, table):
    catalog.append_rows(dated(spark, ("a", 1)), table, DATE_PARTITION_COLUMNS)
    initial_files = set(spark.table(table).inputFiles())

    catalog.append_rows(
        create_df(
            spark, [(jan(2), 5, "b")], "inserted_date date, videos int, NAME string"
        ),
        table,
        DATE_PARTITION_COLUMNS,
    )
    catalog.append_rows(dated(spark, ("c", 3)), table, DATE_PARTITION_COLUMNS)

    assert collect_sorted_rows(spark.table(table), "name", "videos") == [
        ("a", None),
        ("b", 5),
        ("c", None),
    ]
    assert initial_files < set(spark.table(table).inputFiles())


def test_replace_partitions_rejects_mismatched_partition_columns(spark, table):
    catalog.append_rows(dated(spark, ("a", 1)), table, ["name"])
    with pytest.raises(ValueError, match="partitioned by"):
        catalog.replace_partitions(
            dated(spark, ("a", 2)), table, DATE_PARTITION_COLUMNS
        )
    assert collect_sorted_rows(spark.table(table), "inserted_date") == [(jan(1),)]


def test_database_at_same_location_registers_tables_from_existing_files(
    spark, tmp_path, database
):
    first_db = f"{database}_first"
    second_db = f"{database}_second"
    for name in (first_db, second_db):
        catalog.create_database(spark, name, str(tmp_path / "it's here"))
    catalog.append_rows(
        dated(spark, ("a", 1)), f"{first_db}.daily", DATE_PARTITION_COLUMNS
    )
    keyed.ensure_table(spark, f"{first_db}.whole", dict(dated(spark).dtypes), parts=3)
    keyed.upsert(dated(spark, ("a", 1)), f"{first_db}.whole", ["name"])

    catalog.append_rows(
        dated(spark, ("b", 2)), f"{second_db}.daily", DATE_PARTITION_COLUMNS
    )
    keyed.upsert(dated(spark, ("b", 2)), f"{second_db}.whole", ["name"])

    for name in ("daily", "whole"):
        assert collect_sorted_rows(spark.table(f"{second_db}.{name}"), "name") == [
            ("a",),
            ("b",),
        ]
    assert sorted(path.name for path in (tmp_path / "it's here").iterdir()) == [
        "daily",
        "whole_parts",
    ]


def test_upsert_rejects_mismatched_column_types(spark, table):
    keyed.upsert(spark.range(1), table, ["id"])
    with pytest.raises(ValueError, match="other types"):
        keyed.upsert(create_df(spark, [("one",)], "id string"), table, ["id"])


def test_failed_upsert_leaves_table_unchanged(spark, table):
    keyed.upsert(dated(spark, ("a", 1), ("b", 1)), table, ["name"])
    failing_df = (
        dated(spark, ("a", 2))
        .repartition(1)
        .withColumn("name", F.raise_error("lost").cast("string"))
    )
    with pytest.raises(PySparkException, match="lost"):
        keyed.upsert(failing_df, table, ["name"])
    assert collect_sorted_rows(catalog.read_table(spark, table)) == [
        ("a", jan(1)),
        ("b", jan(1)),
    ]

    keyed.upsert(dated(spark, ("b", 2), ("c", 2)), table, ["name"])
    assert collect_sorted_rows(spark.table(table)) == [
        ("a", jan(1)),
        ("b", jan(2)),
        ("c", jan(2)),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    keyed.upsert(dated(spark, *((str(n), 1) for n in range(100))), table, ["name"])
    initial_files = set(catalog.read_table(spark, table).inputFiles())
    keyed.upsert(dated(spark, ("7", 2)), table, ["name"])
    assert (
        len(initial_files)
        > 1
        == len(initial_files - set(catalog.read_table(spark, table).inputFiles()))
    )
    assert collect_sorted_rows(spark.table(table).groupBy("inserted_date").count()) == [
        (jan(1), 99),
        (jan(2), 1),
    ]


def test_merge_failure_during_write_leaves_table_unchanged(spark, table):
    df = dated(spark, *((str(n), 1) for n in range(100)))
    keyed.upsert(df, table, ["name"])
    failing_expr = F.when(F.col("name") == "99", F.raise_error("lost")).otherwise(
        F.lit(jan(2))
    )
    with pytest.raises(PySparkException, match="lost"):
        keyed.merge_into(
            df,
            table,
            ["name"],
            lambda existing_df: existing_df.withColumn("inserted_date", failing_expr),
        )
    assert collect_sorted_rows(catalog.read_table(spark, table)) == collect_sorted_rows(
        df
    )


def test_clearing_many_partitions_needs_no_extra_jobs_and_survives_table_recreation(
    spark, database
):
    def count_jobs_to_clear(num_partitions: int) -> int:
        table = f"{database}.t{num_partitions}"
        df = dated(spark, *((f"a/{n}", 1) for n in range(num_partitions))).withColumn(
            "views", F.lit(1)
        )
        catalog.append_rows(df, table, ["name", *DATE_PARTITION_COLUMNS])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", table)
        catalog.replace_partitions(
            df.limit(0), table, ["name", *DATE_PARTITION_COLUMNS], scope=F.lit(True)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sql(f"DROP TABLE {table}")
        catalog.declare_table(
            spark, table, dict(df.dtypes), ["name", *DATE_PARTITION_COLUMNS]
        )
        assert catalog.read_table(spark, table).collect() == []
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(table))

    assert count_jobs_to_clear(20) <= count_jobs_to_clear(1)
