"""Hash-partitioned catalog tables that support merging by key, rewriting only the affected partitions.

Rows are stored in ``<table>_parts``, partitioned by key hash, and ``<table>`` is a view without the partition column.
The column name, such as ``part_of_64``, encodes the partition count, so the layout can be recovered from files alone.
New tables default to one partition per cluster core. A partition is replaced only once its new data is fully written.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.joins import upsert_rows
from viewledger.scratch import materialize
from viewledger.sources import catalog
from viewledger.sources.folders import Folder

_PART_COLUMN_PREFIX = "part_of_"


def ensure_table(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    parts: int | None = None,
) -> str:
    """Register the table if it is missing, validate its schema, and return the name of its partition column.

    An existing on-disk layout takes precedence over the partition count given by ``parts``.
    """
    backing_table = f"{table}_parts"
    if not spark.catalog.tableExists(table):
        dir_names = Folder(
            spark, catalog.get_table_location(spark, backing_table)
        ).names()
        discovered_columns = (
            name.partition("=")[0]
            for name in dir_names
            if name.startswith(_PART_COLUMN_PREFIX)
        )
        partition_column = next(
            discovered_columns,
            f"{_PART_COLUMN_PREFIX}{parts or spark.sparkContext.defaultParallelism}",
        )
        catalog.declare_table(
            spark,
            backing_table,
            {**columns, partition_column: "int"},
            [partition_column],
        )
        spark.sql(
            f"CREATE VIEW {catalog.quote_identifier(table)} AS SELECT * EXCEPT ({partition_column}) FROM {catalog.quote_identifier(backing_table)}"
        )
    *data_columns, (partition_column, _) = spark.table(backing_table).dtypes
    if dict(data_columns) != dict(columns):
        raise ValueError(
            f"{table} has other types or columns: {sorted(set(data_columns) ^ set(columns.items()))}"
        )
    return partition_column


def merge_into(
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the partitions that the ``keys`` of ``rows`` hash to by applying ``merge_fn`` to their existing rows.

    Every merge into a table must use the same ``keys``. Returns the updated contents of those partitions.
    """
    spark = rows.sparkSession
    backing_table = f"{table}_parts"
    partition_column = ensure_table(spark, table, dict(rows.dtypes))
    partition_id = F.pmod(
        F.xxhash64(*keys), int(partition_column.removeprefix(_PART_COLUMN_PREFIX))
    ).cast("int")
    partition_filter = F.col(partition_column).isin(
        [value for (value,) in rows.select(partition_id).distinct().collect()]
    )

    def read_affected_partitions() -> DataFrame:
        return (
            catalog.read_table(spark, backing_table)
            .where(partition_filter)
            .drop(partition_column)
        )

    catalog.replace_partitions(
        merge_fn(read_affected_partitions()).withColumn(partition_column, partition_id),
        backing_table,
        [partition_column],
    )
    return read_affected_partitions()


def upsert(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Upsert ``rows`` into a table, replacing all existing rows with matching ``keys``."""
    staged = materialize(rows, "changes")
    merge_into(
        staged, table, keys, lambda existing: upsert_rows(existing, staged, keys)
    )
