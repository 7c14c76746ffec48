"""Parquet tables in the session catalog, and idempotent partition writes.

Tables are named ``database.table`` and stored in a directory named after the table under the database location.
They are external, so a table missing from the catalog can be registered again from its files.

By default a write first *rebalances* its rows: a shuffle coalesces small partitions and splits skewed ones,
producing few, evenly sized files. Use :func:`should_rebalance` to check whether this is needed. A large write
that skips it keeps one file open per partition, so that its tasks avoid sorting and spilling.
Rows scanned from files can usually skip it when written inside the :func:`large_files` context.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.snapshots import collect_snapshot_dates
from viewledger.schemas import to_ddl
from viewledger.scratch import fits_broadcast, materialize, new_scratch_path
from viewledger.session import (
    many_folder_settings,
    session_settings,
    filter_unset_settings,
)
from viewledger.sources.folders import Folder

_FEW_FILES_THRESHOLD = 16
_LARGE_FILE_ROWS = 250_000
_MAX_OPEN_FILES = 64
_PARTITIONS_PER_STATEMENT = 500

_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Each open file buffers one row group. Beyond the open file limit, Spark falls back to sort-based writing.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    "parquet.block.size": str(4 << 20),
}


def quote_identifier(name: str) -> str:
    """Quote a database or table name for use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(value: object) -> str:
    """Format a location, option or partition value as an escaped SQL literal."""
    return (
        "NULL"
        if value is None
        else "'" + re.sub(r"['\\{]", r"\\\g<0>", str(value)) + "'"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(Folder(spark, location).location)}"
    )


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in scratch storage and return its name."""
    location = new_scratch_path(spark, label)
    name = location.rpartition("/")[2].replace("-", "_")
    create_database(spark, name, location)
    return name


def new_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Create a scratch database and return the qualified name for table ``name`` in it."""
    return f"{create_scratch_database(spark, name)}.{name}"


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's data directory under its database location."""
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{name}"


def declare_table(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    partition_by: Sequence[str] = (),
    *,
    location: str | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> bool:
    """Register a table and any on-disk partitions in the catalog. Return False if it is already registered."""
    if spark.catalog.tableExists(table):
        return False
    folder = Folder(spark, location or get_table_location(spark, table))
    clauses = [
        f"CREATE TABLE {quote_identifier(table)} ({to_ddl(columns)}) USING {file_format}"
    ]
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{quote_literal(key)} {quote_literal(value)}' for key, value in options.items())})"
        )
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    location_existed = folder.exists()
    folder.create()
    spark.sql(" ".join([*clauses, f"LOCATION {quote_literal(folder.location)}"]))
    if location_existed and partition_by:
        recover_partitions(spark, table)
    return True


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition directories missing from the catalog, without gathering file statistics."""
    with session_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.catalog.recoverPartitions(table)


def add_partitions(partitions: DataFrame, table: str) -> None:
    """Register missing partitions from a DataFrame of partition values and their ``location``."""
    partition_columns = [name for name in partitions.columns if name != "location"]
    clauses = (
        f"PARTITION ({', '.join(f'{name} = {quote_literal(row[name])}' for name in partition_columns)}) LOCATION {quote_literal(row.location)}"
        for row in partitions.toLocalIterator()
    )
    while batch := list(islice(clauses, _PARTITIONS_PER_STATEMENT)):
        partitions.sparkSession.sql(
            f"ALTER TABLE {quote_identifier(table)} ADD IF NOT EXISTS {' '.join(batch)}"
        )


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return each registered ``partition`` as a ``key=value`` path."""
    return spark.sql(f"SHOW PARTITIONS {quote_identifier(table)}")


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition columns from the catalog."""
    col_names = [
        row.col_name
        for row in spark.sql(f"DESCRIBE TABLE {quote_identifier(table)}").collect()
    ]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def get_latest_partition_date(
    spark: SparkSession, table: str, calendar: str | None = None
) -> date | None:
    """Return the latest ``inserted_date`` that has rows, using partition metadata to avoid a full scan.

    Returns None if the table is missing or empty; other errors propagate. For a table with many partitions
    per date, ``calendar`` names a table that is partitioned only by date and covers at least the same dates.
    """
    if not spark.catalog.tableExists(table):
        return None
    use_calendar = (
        calendar
        and spark.catalog.tableExists(calendar)
        and len(get_partition_columns(spark, table)) > 1
    )
    partition_date = F.regexp_extract(
        "partition", "(?:^|/)inserted_date=([^/]+)", 1
    ).cast("date")
    registered_dates = list_partitions(
        spark, calendar if use_calendar else table
    ).select(partition_date.alias("inserted_date"))
    table_rows = read_table(spark, table)
    for candidate in reversed(collect_snapshot_dates(registered_dates)):
        if not table_rows.where(F.col("inserted_date") == candidate).isEmpty():
            return candidate
    return None


def partition_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the session settings for partition writes. Run any writer threads inside this context."""
    # Table writes honor only the session setting. As a writer option it is ignored and all partitions are overwritten.
    overwrite_settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    return session_settings(
        spark,
        {
            **many_folder_settings(spark),
            **filter_unset_settings(spark, _COMPRESSION_SETTINGS),
            **overwrite_settings,
        },
    )


def placement(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per ``task`` (Spark partition ID) and combination of ``columns``."""
    return rows.groupBy(F.spark_partition_id().alias("task"), *columns).count()


def should_rebalance(
    rows: DataFrame, partition_by: Sequence[str], placed: DataFrame | None = None
) -> bool:
    """Return whether ``rows`` fit the broadcast threshold or would produce many small files without a shuffle.

    The check takes one pass over the partition columns, which for a plain scan is far cheaper than a shuffle.
    To skip that pass, supply ``placed``: a precomputed :func:`placement` grouped by at least those columns.
    """
    if fits_broadcast(rows):
        return True
    placed = placement(rows, partition_by) if placed is None else placed
    file_row_counts = placed.groupBy("task", *partition_by).agg(
        F.sum("count").alias("count")
    )
    has_few_files = F.count("*") <= _FEW_FILES_THRESHOLD * F.count_distinct(
        F.struct(*partition_by)
    )
    return not file_row_counts.agg(
        has_few_files | (F.avg("count") >= _LARGE_FILE_ROWS)
    ).first()[0]


@contextmanager
def large_files(
    rows: DataFrame, partition_by: Sequence[str], placed: DataFrame | None = None
) -> Iterator[bool]:
    """Tune the file scan of ``rows`` for large output files, and yield whether the write still needs a rebalance.

    If the default scan would produce many small files, use fewer, larger input partitions to avoid a shuffle.
    This needs one open file per table partition, so writes that exceed the open file limit must still rebalance.
    """
    spark, settings = rows.sparkSession, {}
    if placed is None and not fits_broadcast(rows):
        placed = materialize(placement(rows, partition_by), "placement")
    rebalance = should_rebalance(rows, partition_by, placed)
    if rebalance and not fits_broadcast(rows):
        num_rows, num_partitions = placed.agg(
            F.sum("count"), F.count_distinct(F.struct(*partition_by))
        ).first()
        if 0 < num_partitions <= _MAX_OPEN_FILES:
            num_cores = spark.sparkContext.defaultParallelism
            num_tasks = num_cores * math.ceil(
                num_rows / (num_partitions * _LARGE_FILE_ROWS * num_cores)
            )
            rebalance = False
            settings = {"spark.sql.files.maxPartitionNum": str(num_tasks)}
    with session_settings(spark, settings):
        yield rebalance


def append_rows(
    rows: DataFrame, table: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Append rows to a partitioned table, creating it if needed. Existing files are not modified."""
    _create_or_validate_table(rows, table, partition_by)
    _insert(rows, table, partition_by, False, rebalance)


def replace_partitions(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    scope: Column | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in ``rows``, creating the table if needed.

    Existing partitions that match the ``scope`` predicate but receive no rows are truncated, so that everything
    in scope is replaced. All other partitions are unchanged.
    """
    is_new = _create_or_validate_table(rows, table, partition_by)
    if (
        scope is None
        or is_new
        or (in_scope := read_table(rows.sparkSession, table).where(scope)).isEmpty()
    ):
        _insert(rows, table, partition_by, True, rebalance)
        return
    stale_partitions = (
        in_scope.select(*partition_by)
        .distinct()
        .subtract(rows.select(*partition_by).distinct())
    )
    partitions_to_truncate = materialize(stale_partitions, "vacated")
    _insert(rows, table, partition_by, True, rebalance)
    if not partitions_to_truncate.isEmpty():
        _truncate_partitions(partitions_to_truncate, table)


def replace_all_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite an entire partitioned table with ``rows``, which may be derived from the table itself.

    Stale partitions are truncated last, so a job that fails midway loses no rows that should be retained.
    """
    if (
        _create_or_validate_table(rows, table, partition_by)
        or read_table(rows.sparkSession, table).isEmpty()
    ):
        _insert(rows, table, partition_by, True, rebalance)
    else:
        replace_partitions(
            materialize(rows, "replacement"),
            table,
            partition_by,
            F.lit(True),
            rebalance,
        )


def write_scratch_table(
    rows: DataFrame, name: str, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrame:
    """Write ``rows`` to a partitioned table in a scratch database, and read the table back."""
    table = new_scratch_table_name(rows.sparkSession, name)
    replace_all_partitions(rows, table, partition_by, rebalance)
    return read_table(rows.sparkSession, table).select(*rows.columns)


def align_and_evolve_schema(rows: DataFrame, table: str) -> DataFrame:
    """Align rows to the table schema by name, adding new columns to the table and filling missing ones with null."""
    spark = rows.sparkSession
    existing_columns = {name.lower() for name in spark.table(table).columns}
    new_columns = {
        name: dtype
        for name, dtype in rows.dtypes
        if name.lower() not in existing_columns
    }
    if new_columns:
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} ADD COLUMNS ({to_ddl(new_columns)})"
        )
    source_columns = {name.lower() for name in rows.columns}
    target_schema = dict(spark.table(table).dtypes)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in target_schema.items()
        if name.lower() not in source_columns
    }
    return rows.withColumns(missing_columns).select(*target_schema)


def _create_or_validate_table(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> bool:
    """Create the table or validate its partition columns, since a mismatch would overwrite the wrong rows."""
    spark = rows.sparkSession
    is_new = declare_table(spark, table, dict(rows.dtypes), partition_by)
    if not is_new and (actual := get_partition_columns(spark, table)) != list(
        partition_by
    ):
        raise ValueError(
            f"{table} is partitioned by {actual}, not by {list(partition_by)}"
        )
    return is_new


def _truncate_partitions(partitions: DataFrame, table: str) -> None:
    """Truncate any number of partitions in a single job.

    Dynamic overwrite replaces only partitions that receive a row. Writing a single null as CSV produces a
    zero-byte file, which readers of any format skip.
    """
    spark = partitions.sparkSession
    location = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(table)} AS JSON").first()[
            0
        ]
    )["location"]
    placeholder_rows = partitions.withColumn("_nothing", F.lit(None).cast("string"))
    with partition_write_settings(spark):
        placeholder_rows.write.partitionBy(*partitions.columns).option(
            "partitionOverwriteMode", "dynamic"
        ).csv(location, mode="overwrite")
    spark.catalog.refreshTable(table)


def _insert(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str],
    overwrite: bool,
    rebalance: bool = True,
) -> None:
    aligned_rows = align_and_evolve_schema(rows, table)
    output_rows = (
        aligned_rows.hint("rebalance", *partition_by) if rebalance else aligned_rows
    )
    spark = rows.sparkSession
    writer_settings = (
        {}
        if rebalance or fits_broadcast(rows)
        else filter_unset_settings(spark, _CONCURRENT_WRITER_SETTINGS)
    )
    with partition_write_settings(spark), session_settings(spark, writer_settings):
        output_rows.write.insertInto(table, overwrite=overwrite)
