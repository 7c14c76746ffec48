"""Ranks, medians, running totals and batches over groups that are too large for one task.

A window function sorts a whole group in a single task. These operators range-partition each group into blocks
instead. Only the block totals are accumulated per group; rows are sorted within each block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.text import join_ids
from viewledger.operators.groups import count_by_group, distinct_values
from viewledger.operators.joins import join_skewed
from viewledger.scratch import fits_broadcast, with_size_stats

BLOCK_WIDTH = 1024
_BANDS_PER_DOUBLING = 256

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weights: Mapping[str, Column],
    descending: bool = False,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add each weight's sum over the group's preceding rows (``<name>_before``) and all rows (``<name>_total``).

    ``order_by`` must be a numeric column that is unique within a group; nulls sort last. Each block covers a
    range of ``block_width``, which bounds the number of rows sorted together. Sparse values would each get
    their own block, so for large inputs the blocks are further grouped into logarithmic bands, at most about
    30,000 per group.
    """

    def to_block(value: Column) -> Column:
        return F.rint(value / block_width)

    def to_band(value: Column) -> Column:
        return F.rint(F.signum(value) * F.log2(1 + F.abs(value)) * _BANDS_PER_DOUBLING)

    weighted_df = df.withColumns(
        {f"{name}_before": weight for name, weight in weights.items()}
    )
    sort_order = F.desc_nulls_last if descending else F.asc_nulls_last
    levels = [to_block] if fits_broadcast(df) else [to_block, to_band]
    return _accumulate_by_block(
        weighted_df, keys, order_by, list(weights), sort_order, levels
    )


def _accumulate_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight_names: Sequence[str],
    sort_order: Callable[[str], Column],
    levels: Sequence[Callable[[Column], Column]],
) -> DataFrame:
    """Convert the per-row weights in ``<name>_before`` to running totals, recursing once per block level."""
    sum_columns = {f"{name}_before": f"{name}_total" for name in weight_names}
    if not levels:
        group_window = Window.partitionBy(*keys).orderBy(sort_order(order_by))
        preceding_window = group_window.rowsBetween(*_PRECEDING_ROWS)
        full_window = group_window.rowsBetween(*_ALL_ROWS)
        running_totals = {
            before: F.coalesce(F.sum(before).over(preceding_window), F.lit(0))
            for before in sum_columns
        }
        return df.withColumns(
            {
                **running_totals,
                **{
                    sum_columns[before]: F.sum(before).over(full_window)
                    for before in sum_columns
                },
            }
        )

    blocked_df = df.withColumn("_block", levels[0](F.col(order_by)))
    block_totals_df = blocked_df.groupBy(*keys, F.col("_block").alias("_place")).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    # Prepend a header row to each block that holds its offset: the totals of all preceding blocks.
    offsets_df = _accumulate_by_block(
        block_totals_df, keys, "_place", weight_names, sort_order, levels[1:]
    ).withColumnRenamed("_place", "_block")
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc("_header"), sort_order(order_by))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    running_totals = {
        before: F.sum(before).over(block_window) for before in sum_columns
    }
    return (
        blocked_df.withColumn("_header", F.lit(False))
        .unionByName(
            offsets_df.withColumn("_header", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                **running_totals,
                **{
                    total: F.first(total).over(block_window)
                    for total in sum_columns.values()
                },
            }
        )
        .where(~F.col("_header"))
        .drop("_block", "_header")
    )


def rank_within_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str = "rank",
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add the dense rank of a numeric ``column`` within each group, in descending order with nulls last."""
    distinct_df = distinct_values(df, [*keys, column])
    cumulative_df = with_running_totals(
        distinct_df,
        keys,
        column,
        {"values": F.lit(1)},
        descending=True,
        block_width=block_width,
    )
    ranks_df = cumulative_df.select(
        *keys, column, (F.col("values_before") + 1).cast("int").alias(name)
    )
    return join_skewed(df, with_size_stats(ranks_df), [*keys, column])


def median_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str = "median",
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Compute each group's exact median from a histogram of its non-null values. All-null groups are omitted."""
    histogram_df = count_by_group(df.where(F.col(column).isNotNull()), [*keys, column])
    cumulative_df = with_running_totals(
        histogram_df,
        keys,
        column,
        {"rows": F.col("row_count")},
        block_width=block_width,
    )
    rows_before = F.col("rows_before")
    rows_total = F.col("rows_total")
    contains_median = (2 * rows_before <= rows_total) & (
        2 * (rows_before + F.col("row_count")) >= rows_total
    )
    return (
        cumulative_df.where(contains_median)
        .groupBy(*keys)
        .agg(F.avg(F.col(column).cast("double")).alias(name))
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add ``position``, a gapless 1-based row number per group, ordered by the unique numeric ``order_by``."""
    cumulative_df = with_running_totals(df, keys, order_by, {"rows": F.lit(1)})
    return cumulative_df.select(
        *df.columns, (F.col("rows_before") + 1).alias("position")
    )


def batch_ids(
    numbered_df: DataFrame, keys: Sequence[str], column: str, size: int = 50
) -> DataFrame:
    """Split each group's ids, numbered by ``position``, into consecutive batches of ``size``.

    Returns a 1-based ``batch_no``, the comma-joined ids as ``<column>s``, and ``id_count``.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    batch_no = F.floor((F.col("position") - 1) / size) + 1
    sorted_ids = F.sort_array(F.collect_list(F.struct("position", column)))[column]
    return numbered_df.groupBy(*keys, batch_no.alias("batch_no")).agg(
        join_ids(sorted_ids).alias(f"{column}s"),
        F.count("*").cast("int").alias("id_count"),
    )


def preview(df: DataFrame, order_by: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a total order, with their ``position``. Only those rows are numbered."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
