"""Filters and lookups over a history of dated snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from viewledger.functions.dates import in_trailing_dates, trailing_month_keys
from viewledger.operators.joins import join_skewed
from viewledger.scratch import fits_broadcast, with_size_stats


def with_snapshot_date(df: DataFrame, as_of: date) -> DataFrame:
    """Set every row's snapshot date (``inserted_date``) to ``as_of``."""
    return df.withColumn("inserted_date", F.lit(as_of))


def is_after(cutoff: date, column: str = "inserted_date") -> Column:
    """Return a predicate for dates strictly after ``cutoff``. It prunes both date and string partitions."""
    return F.col(column) > cutoff.isoformat()


def is_on(dates: Sequence[date], column: str = "inserted_date") -> Column:
    """Return a predicate matching any of ``dates``. It prunes both date and string partitions."""
    return F.col(column).isin([day.isoformat() for day in dates])


def filter_after(
    df: DataFrame, cutoff: date, column: str = "inserted_date"
) -> DataFrame:
    """Return the rows dated strictly after ``cutoff``."""
    return df.where(is_after(cutoff, column))


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates in order. The list has at most one entry per day, whatever the volume."""
    return sorted(day for (day,) in df.select("inserted_date").distinct().collect())


def snapshot_dates_subquery(df: DataFrame) -> Column:
    """Return the sorted array of distinct snapshot dates as a scalar subquery usable in any other DataFrame."""
    return (
        df.select("inserted_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("inserted_date")))
        .scalar()
    )


def max_snapshot_date(df: DataFrame, column: str = "inserted_date") -> DataFrame:
    """Return a single row with the table's ``newest_date``, which is null if the table is empty."""
    return df.agg(F.max(column).alias("newest_date"))


def get_high_water_mark(tables: Mapping[str, DataFrame], default: date) -> DataFrame:
    """Return each table's ``newest_date`` and the shared ``mark``: their minimum, or ``default`` if any is empty."""
    latest_dates_df = reduce(
        DataFrame.unionByName,
        (
            max_snapshot_date(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ),
    )
    high_water_mark = F.when(
        F.every(F.col("newest_date").isNotNull()), F.min("newest_date")
    ).otherwise(F.lit(default))
    summary_df = latest_dates_df.agg(
        F.collect_list(F.struct("table_name", "newest_date")).alias("tables"),
        high_water_mark.alias("mark"),
    )
    return summary_df.select(F.inline("tables"), "mark")


def get_latest_snapshot(df: DataFrame, column: str = "inserted_date") -> DataFrame:
    """The rows at the newest date of the whole table. Of a table partitioned by date, no others are read."""
    return df.where(F.col(column) == max_snapshot_date(df, column).scalar())


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "inserted_date",
    dated_by: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with their key's maximum ``column``, including keys missing from the latest snapshot.

    Keys are null-safe. The maxima are computed from ``dated_by`` (``df`` by default) and joined back, which
    keeps a hot key's rows distributed across many tasks. If the maxima are dates and too large to broadcast,
    rows with the overall latest date skip the join, and only the dates on which some key was last seen are shuffled.
    """
    max_per_key_df = with_size_stats(
        (df if dated_by is None else dated_by)
        .groupBy(*keys)
        .agg(F.max(column).alias("_newest"))
    )
    is_latest = F.col(column) == F.col("_newest")
    if fits_broadcast(max_per_key_df) or df.schema[column].dataType != DateType():
        return join_skewed(df, max_per_key_df, keys, "left_semi", is_latest)

    *earlier_dates, latest_date = sorted(
        day for (day,) in max_per_key_df.select("_newest").dropna().distinct().collect()
    ) or [None]
    stale_keys_df = with_size_stats(
        max_per_key_df.where(F.col("_newest").isin(earlier_dates))
    )
    last_seen_df = join_skewed(
        df.where(F.col(column).isin(earlier_dates)),
        stale_keys_df,
        keys,
        "left_semi",
        is_latest,
    )
    return df.where(F.col(column) == latest_date).unionByName(last_seen_df)


def filter_trailing_dates(
    df: DataFrame, column: str, as_of: date, months: int = 11
) -> DataFrame:
    """Return the rows dated from ``months`` before ``as_of`` through ``as_of``. The oldest month is partial."""
    return df.where(in_trailing_dates(F.col(column), as_of, months))


def filter_trailing_months(
    df: DataFrame, column: str, as_of: date, months: int = 11
) -> DataFrame:
    """Return the rows whose month key is that of ``as_of`` or one of the preceding ``months``, each in full."""
    month_keys = trailing_month_keys(as_of, months)
    return df.where(F.col(column).between(month_keys[0], month_keys[-1]))
