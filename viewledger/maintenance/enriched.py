"""Reconcile the enriched tables with the raw layer and purge dropped channels."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.groups import count_by_group
from viewledger.operators.joins import join_sparse
from viewledger.operators.snapshots import (
    is_after,
    is_on,
    filter_after,
    collect_snapshot_dates,
)
from viewledger.plans import enrich
from viewledger.plans.enrich import (
    CHANNEL_TABLE,
    DIMENSION_TABLE,
    FACT_TABLE,
    MONTHLY_TABLE,
)
from viewledger.plans.raw import RawLayer
from viewledger.plans.rollup import monthly_rollup
from viewledger.schemas import VIDEO_DAY_KEY
from viewledger.scratch import (
    UNCOMPRESSED_PARQUET_OPTIONS,
    fits_broadcast,
    materialize,
    small_scan_settings,
)
from viewledger.session import run_concurrently
from viewledger.sources import catalog

_DIGEST_COLUMNS = ("low", "high")


def reconcile_enriched(
    spark: SparkSession,
    raw_database: str,
    database: str,
    archive_database: str | None = None,
    after: date = enrich.DEFAULT_MARK,
) -> DataFrame:
    """Compare the daily tables with the raw layer for dates later than ``after`` and overwrite the dates that differ.

    Rows are compared as multisets, so duplicates count. Returns ``missing_rows``, ``surplus_rows`` and a
    ``repaired`` flag per ``table_name`` and ``inserted_date``. Matching dates are not rewritten. The monthly table
    derives from the same loads, so any mismatch rebuilds it first, while a retry could still detect the mismatch.
    """
    enrich.register_enriched_tables(spark, database)
    videos, channels = RawLayer(spark, raw_database, archive_database).read(
        is_after(after)
    )
    expected_tables = enrich.build_daily_tables(videos, channels)

    def diff_table(table: str) -> DataFrame:
        actual_df = filter_after(
            catalog.read_table(spark, f"{database}.{table}"), after
        )
        return materialize(
            _compare_tables(expected_tables[table], actual_df), "differences"
        )

    with small_scan_settings(spark):
        diffs = dict(
            zip(
                expected_tables,
                run_concurrently(spark, diff_table, list(expected_tables)),
            )
        )
    dates_to_repair = {
        table: dates
        for table, diff_df in diffs.items()
        if (dates := collect_snapshot_dates(diff_df.where("repaired")))
    }
    if dates_to_repair:
        _overwrite_dates(
            monthly_rollup(videos, channels, "latest"), f"{database}.{MONTHLY_TABLE}"
        )
    for table, dates in dates_to_repair.items():
        _overwrite_dates(
            expected_tables[table].where(is_on(dates)),
            f"{database}.{table}",
            is_on(dates),
        )
    return _union_table_results(diffs.items())


def purge_dropped_channels(
    spark: SparkSession,
    database: str,
    as_of: date,
    grace_days: int = 3,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Delete playlists from all four tables if they have no rows dated later than ``grace_days`` before ``as_of``.

    The fact table has no playlist column, so a fact row is deleted when no retained playlist has its video and date.
    Each step depends only on retained rows, so an interrupted purge is safe to rerun. Only dates with deletions are
    rewritten. Returns ``rows_removed`` per ``table_name`` and ``inserted_date`` for the daily tables.
    """

    def read_table(table: str) -> DataFrame:
        return catalog.read_table(spark, f"{database}.{table}")

    recent_dfs = [
        filter_after(read_table(name), as_of - timedelta(days=grace_days))
        for name in (CHANNEL_TABLE, DIMENSION_TABLE)
    ]
    active_playlists_df = materialize(
        recent_dfs[0]
        .select("playlist_id")
        .union(recent_dfs[1].select("playlist_id"))
        .distinct(),
        "fetched",
    )

    @cache
    def get_keys_to_delete(table: str) -> DataFrame:
        retained_keys_df = (
            get_retained_rows(DIMENSION_TABLE, F.lit(True)).select(*VIDEO_DAY_KEY)
            if table == FACT_TABLE
            else active_playlists_df
        )
        with small_scan_settings(spark):
            return materialize(
                _find_unmatched_keys(read_table(table), retained_keys_df),
                "leaving",
                **UNCOMPRESSED_PARQUET_OPTIONS,
            )

    def get_retained_rows(table: str, date_filter: Column) -> DataFrame:
        return join_sparse(
            read_table(table).where(date_filter),
            get_keys_to_delete(table),
            get_keys_to_delete(table).columns,
            "left_anti",
        )

    removed_counts, all_dates = {}, F.lit(True)
    for table in (FACT_TABLE, DIMENSION_TABLE, CHANNEL_TABLE):
        removed_counts[table] = materialize(
            _count_removed_rows(read_table(table), get_retained_rows(table, all_dates)),
            "removals",
        )
        if dates := collect_snapshot_dates(
            removed_counts[table].where(F.col("rows_removed") > 0)
        ):
            _overwrite_dates(
                get_retained_rows(table, is_on(dates)),
                f"{database}.{table}",
                is_on(dates),
            )
        if on_written:
            on_written(table)
    if not get_keys_to_delete(MONTHLY_TABLE).isEmpty():
        _overwrite_dates(
            get_retained_rows(MONTHLY_TABLE, all_dates), f"{database}.{MONTHLY_TABLE}"
        )
    return _union_table_results(removed_counts.items())


def summarize_daily_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return ``row_count`` and ``total_views`` per ``table_name`` and ``inserted_date`` for the daily tables."""

    def summarize_table(table: str) -> DataFrame:
        df = catalog.read_table(spark, f"{database}.{table}")
        views = F.col("views") if "views" in df.columns else F.lit(None).cast("bigint")
        return df.groupBy("inserted_date").agg(
            F.count("*").alias("row_count"), F.sum(views).alias("total_views")
        )

    return _union_table_results(
        (table, summarize_table(table))
        for table in (CHANNEL_TABLE, DIMENSION_TABLE, FACT_TABLE)
    )


def _compare_tables(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count differences per date. Large tables are compared by row hash, and only on dates whose checksums differ."""
    actual_df = actual_df.select(*expected_df.columns)
    if expected_df.dtypes != actual_df.dtypes or (
        fits_broadcast(expected_df) and fits_broadcast(actual_df)
    ):
        return _count_differences(expected_df, actual_df)
    expected_df = _hash_rows(expected_df)
    actual_df = _hash_rows(actual_df)
    matching_dates_df = materialize(
        _find_matching_dates(expected_df, actual_df), "dates"
    )
    is_mismatched = ~is_on(collect_snapshot_dates(matching_dates_df))
    zero_diff_df = matching_dates_df.select(
        "inserted_date", F.lit(0), F.lit(0), F.lit(False)
    )
    return _count_differences(
        expected_df.where(is_mismatched), actual_df.where(is_mismatched)
    ).union(zero_diff_df)


def _hash_rows(df: DataFrame) -> DataFrame:
    """Return each row's date and two 64-bit hashes. Null flags are hashed too, because ``xxhash64`` skips nulls."""
    hash_inputs = [*df.columns, *(F.isnull(name) for name in df.columns)]
    return df.select(
        "inserted_date",
        *(
            F.xxhash64(F.lit(name), *hash_inputs).alias(name)
            for name in _DIGEST_COLUMNS
        ),
    )


def _find_matching_dates(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the dates on which both sides have the same row count and the same sums of row hashes."""
    # Sum each hash in 16-bit chunks to avoid overflow.
    hash_chunks = [
        F.shiftright(digest, shift).bitwiseAND(0xFFFF)
        for digest in _DIGEST_COLUMNS
        for shift in range(0, 64, 16)
    ]
    is_match = reduce(
        and_, (F.sum(term * F.col("balance")) == 0 for term in (F.lit(1), *hash_chunks))
    )
    return (
        _union_with_sign(expected_df, actual_df)
        .groupBy("inserted_date")
        .agg(is_match.alias("agrees"))
        .where("agrees")
    )


def _union_with_sign(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    return expected_df.select("*", F.lit(1).alias("balance")).union(
        actual_df.select("*", F.lit(-1))
    )


def _count_differences(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count missing and surplus rows per date.

    Expected rows count as +1 and actual rows as -1, so identical rows are combined by map-side aggregation.
    """
    balance = F.col("balance")
    return (
        _union_with_sign(expected_df, actual_df)
        .groupBy(*expected_df.columns)
        .agg(F.sum(balance).alias("balance"))
        .groupBy("inserted_date")
        .agg(
            F.sum(F.greatest(balance, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-balance, F.lit(0))).alias("surplus_rows"),
            F.bool_or(balance != 0).alias("repaired"),
        )
    )


def _find_unmatched_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct keys in ``df`` but not in ``keys_df``, using a null-safe match on the latter's columns."""
    combined_df = keys_df.withColumn("is_kept", F.lit(True)).union(
        df.select(*keys_df.columns, F.lit(False))
    )
    return (
        combined_df.groupBy(*keys_df.columns)
        .agg(F.bool_or("is_kept").alias("is_kept"))
        .where("NOT is_kept")
        .drop("is_kept")
    )


def _count_removed_rows(df: DataFrame, retained_df: DataFrame) -> DataFrame:
    total_counts_df = count_by_group(df, ["inserted_date"])
    retained_counts_df = count_by_group(retained_df, ["inserted_date"], name="kept")
    rows_removed = F.col("row_count") - F.coalesce("kept", F.lit(0))
    return total_counts_df.join(retained_counts_df, "inserted_date", "left").select(
        "inserted_date", rows_removed.alias("rows_removed")
    )


def _overwrite_dates(
    df: DataFrame, table: str, date_filter: Column | None = None
) -> None:
    partition_by = catalog.get_partition_columns(df.sparkSession, table)
    if date_filter is None:
        catalog.replace_all_partitions(df, table, partition_by)
    else:
        with catalog.large_files(df, partition_by) as rebalance:
            catalog.replace_partitions(df, table, partition_by, date_filter, rebalance)


def _union_table_results(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(F.lit(table).alias("table_name"), "*") for table, df in results),
    )
