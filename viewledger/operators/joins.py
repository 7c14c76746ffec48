"""Generic joins that handle data skew on the join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.sieves import might_be_in
from viewledger.scratch import fits_broadcast, with_size_stats

# Rows are counted per hash bucket rather than per key, which bounds the size of the skew statistics.
_BUCKETS = 4096
# A bucket is hot above the first fraction of all rows, and is then salted into splits sized by the second.
_HOT_BUCKET_FRACTION = 1 / 256
_ROW_FRACTION_PER_SALT = 1 / 1024

_COPIES_PER_CHUNK = 10_000


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, with an optional extra ``condition``.

    Null-safe keys make Spark shuffle both sides for the join itself, even an aggregate that is already
    partitioned by them. Adaptive query execution (AQE) can only split a join that has its own shuffles.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`join_null_safe` to a ``df`` whose join keys may be arbitrarily skewed.

    Unless one side is small enough to broadcast, hot keys are salted: their rows are distributed across many
    tasks, and only their ``lookup_df`` rows are replicated to each. AQE alone can miss a hot key, because it
    measures compressed bytes and duplicate rows compress to almost nothing.

    Rows from the same input partition share a salt, unless they differ in the ``spread_by`` columns.
    """
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return join_null_safe(df, lookup_df, keys, how, condition)

    bucket = F.pmod(
        F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys)),
        _BUCKETS,
    )
    num_salts = F.coalesce(
        F.try_element_at(_find_hot_buckets(df, bucket), bucket), F.lit(1)
    )
    # A retried task gets the same rows, possibly in a different order, so this salt is stable across retries.
    salt = F.spark_partition_id() + (
        F.hash(*spread_by).cast("bigint") if spread_by else 0
    )
    salted_df = df.withColumn("_salt", F.pmod(salt, num_salts))
    replicated_df = lookup_df.withColumn("_salt", num_salts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    return join_null_safe(
        salted_df, replicated_df, [*keys, "_salt"], how, condition
    ).drop("_salt")


def _find_hot_buckets(df: DataFrame, bucket: Column) -> Column:
    """Return a scalar subquery mapping each hot bucket to its salt count. At most 256 buckets can be hot."""
    bucket_counts_df = df.groupBy(bucket.alias("bucket")).count()
    hot_buckets = F.map_filter(
        F.map_from_entries(F.collect_list(F.struct("bucket", "count"))),
        lambda _, count: count > F.sum("count") * _HOT_BUCKET_FRACTION,
    )
    salt_counts = F.transform_values(
        hot_buckets,
        lambda _, count: F.ceil(count / F.sum("count") / _ROW_FRACTION_PER_SALT).cast(
            "int"
        ),
    )
    return bucket_counts_df.agg(salt_counts).scalar()


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_skewed` to a materialized ``lookup_df`` that few rows of ``df`` match.

    A Bloom filter keeps most non-matching rows out of the shuffle.
    """
    key_types_match = all(
        df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    )
    if not key_types_match or fits_broadcast(lookup_df) or fits_broadcast(df):
        return join_skewed(df, lookup_df, keys, how)
    might_match = might_be_in(lookup_df, keys)
    joined_df = join_skewed(df.where(might_match), lookup_df, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(df.where(~might_match), allowMissingColumns=True)


def upsert_rows(
    base_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    day: str | None = None,
) -> DataFrame:
    """Return all rows of ``updates_df``, plus the rows of ``base_df`` whose key is not in ``updates_df``.

    If ``day`` names a date column among the keys, only the dates present in ``updates_df`` are joined.
    """
    update_keys_df = with_size_stats(updates_df.select(*keys).distinct())
    if day is None:
        return join_sparse(base_df, update_keys_df, keys, "left_anti").unionByName(
            updates_df
        )
    update_dates = [
        value for (value,) in update_keys_df.select(day).dropna().distinct().collect()
    ]
    is_affected_date = F.col(day).isNull() | F.col(day).isin(update_dates)
    unmatched_df = join_sparse(
        base_df.where(is_affected_date), update_keys_df, keys, "left_anti"
    )
    return (
        base_df.where(~is_affected_date)
        .unionByName(unmatched_df)
        .unionByName(updates_df)
    )


def join_as_of(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each row to the latest ``history_df`` row with the same key on or before its ``day``.

    ``history_df`` must have one row per key and day. Attributes are forward-filled over each key's distinct
    days rather than its rows, then equi-joined back, so no row is duplicated or dropped.
    """
    grain = [*keys, day]
    attributes = [name for name in history_df.columns if name not in grain]
    versions_df = history_df.select(
        *grain, F.struct(*attributes).alias("_known"), F.lit(False).alias("_asked")
    )
    lookup_keys_df = df.select(*grain).distinct().withColumn("_asked", F.lit(True))
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = (
        versions_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn("_known", F.last("_known", ignorenulls=True).over(fill_window))
        .where("_asked")
        .select(*grain, "_known.*")
    )
    return join_skewed(
        df, with_size_stats(filled_df), grain, "left", spread_by=df.columns
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Emit each row ``num_copies`` times. Large counts are split into chunks that are exploded in parallel."""
    chunk_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(
        F.col("_copies") - F.col("_start"), F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    return (
        df.withColumn("_copies", num_copies)
        .withColumn("_start", F.explode(F.when(F.col("_copies") > 0, chunk_starts)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
        .select(*df.columns)
    )
