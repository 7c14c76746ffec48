"""Grouped aggregations and comparisons of rows against their group's aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from viewledger.functions.counters import to_wide_decimal
from viewledger.operators.joins import join_skewed
from viewledger.scratch import with_size_stats


def count_by_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    column: str = "*",
    name: str = "row_count",
) -> DataFrame:
    """Count the rows, or the non-null values of ``column``, in each group. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each group's maximum row, along with any additional ``aggregates``.

    Rows are compared column by column, with nulls lowest and strings ordered by code point. Partial aggregation
    means that a hot key shuffles only one row per task.
    """
    max_rows_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *aggregates
    )
    return max_rows_df.select(
        *(
            "_greatest.*" if name == "_greatest" else name
            for name in max_rows_df.columns
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int = 1, name: str = "rank"
) -> DataFrame:
    """Return the rows with the top ``k`` distinct values in each group, adding their dense rank as ``name``.

    Ties are kept and nulls rank last. Only distinct values are ranked, and each task emits at most
    ``k`` per group, so a group is never collected into a single task even if all its rows tie.
    """
    if k == 1:
        top_values_df = df.groupBy(*keys).agg(
            F.max(value_col).alias(value_col), F.lit(1).alias(name)
        )
    else:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(value_col)))
        top_values_df = (
            distinct_values(df, [*keys, value_col])
            .withColumn(name, rank)
            .where(F.col(name) <= k)
        )
    return join_skewed(df, with_size_stats(top_values_df), [*keys, value_col])


def group_average(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str = "average"
) -> DataFrame:
    """Return the mean of each group's non-null values, along with the exact ``value_sum`` and ``value_count``."""
    exact_value = (
        to_wide_decimal(F.col(value_col))
        if isinstance(df.schema[value_col].dataType, IntegralType)
        else F.col(value_col)
    )
    totals_df = df.groupBy(*keys).agg(
        F.sum(exact_value).alias("value_sum"), F.count(value_col).alias("value_count")
    )
    return totals_df.withColumn(
        name, F.try_divide(F.col("value_sum").cast("double"), "value_count")
    )


def above_group_average(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str = "average"
) -> DataFrame:
    """Return the rows strictly above their group's mean, along with that mean. Null keys and values are dropped.

    The comparison multiplies instead of dividing, so rounding errors cannot include a value equal to the mean.
    """
    valid_df = df.dropna(subset=[*keys, value_col])
    return (
        join_skewed(
            valid_df,
            with_size_stats(group_average(valid_df, keys, value_col, name)),
            keys,
        )
        .where(
            F.col(value_col) * F.col("value_count").cast("decimal(18,0)")
            > F.col("value_sum")
        )
        .drop("value_sum", "value_count")
    )


def with_share_of_total(df: DataFrame, value_col: str) -> DataFrame:
    """Add each row's percentage of the ``value_col`` total as ``share_pct``, plus a ``share_label`` for pie charts.

    Labels are whole percentages, rounded half to even, and may not sum to 100. A zero total produces nulls.
    """
    total = df.agg(F.sum(value_col)).scalar()
    shares_df = df.withColumn(
        "share_pct", F.try_divide(F.col(value_col) * 100.0, total)
    )
    return shares_df.withColumn("share_label", F.rint("share_pct").cast("bigint"))
