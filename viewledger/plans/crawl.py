"""Crawl landed files into a raw table, evolving its catalog schema as new columns appear in their headers.

A catalog table over CSV files resolves columns by position. This table is Parquet instead, loaded from the
files, which are left unchanged. Old and new files can then be read together regardless of column order.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.counters import to_count
from viewledger.functions.dates import to_iso_date
from viewledger.operators.snapshots import is_on, collect_snapshot_dates
from viewledger.plans.discovery import parse_records_with_header
from viewledger.schemas import Dataset
from viewledger.scratch import materialize
from viewledger.sources import catalog, raw_csv
from viewledger.sources.folders import Folder

MAX_NEW_COLUMNS = 1000
_PARTITION_COLUMNS = ["inserted_date"]
_FILE_COLUMNS = ("file", "length", "landed_at", "inserted_date")
_RESERVED_COLUMNS = {
    "file",
    "landed_at",
    "reason",
    "evidence",
    raw_csv.MALFORMED_COLUMN,
}
# A new column gets the first of these types that can parse all its values.
_TYPE_PARSERS = {
    "bigint": to_count,
    "double": lambda text: text.try_cast("double"),
    "date": to_iso_date,
    "string": lambda text: text,
}


def crawl(
    spark: SparkSession, root: str, dataset: Dataset, database: str
) -> list[date]:
    """Sync the dataset's table in ``database`` with its files, and return the dates that were processed.

    Fields are matched by their file's header, ignoring case and order; missing columns are null. A new column is
    added once it has a value, with its name lowercased and special characters replaced by ``_``. Later values
    that do not parse as its type are null. Invalid records are written to ``<table>_rejects``.

    Only dates with added, modified or deleted files are read. The file manifest, ``<table>_files``, is
    written last, so an interrupted crawl can safely be rerun.
    """
    table = f"{database}.{dataset.name}"
    files_df = raw_csv.read_files(spark, root, dataset)
    listing_df = materialize(files_df.select(*_FILE_COLUMNS), "files")
    partition_schema = {
        name: "date" if name == "inserted_date" else "string"
        for name in dataset.partition_by
    }
    if not spark.catalog.tableExists(table):
        catalog.declare_table(
            spark,
            table,
            {**dataset.fields, **_read_stored_schema(spark, table), **partition_schema},
            _PARTITION_COLUMNS,
        )
    catalog.declare_table(
        spark, f"{table}_files", dict(listing_df.dtypes), _PARTITION_COLUMNS
    )
    manifest_df = catalog.read_table(spark, f"{table}_files")
    changed_dates = collect_snapshot_dates(
        listing_df.subtract(manifest_df).union(manifest_df.subtract(listing_df))
    )
    if not changed_dates:
        return changed_dates

    changed_df = files_df.where(is_on(changed_dates)).withColumn(
        "content", F.col("content").cast("string")
    )
    parsed_df = materialize(
        _parse_named_fields(changed_df, ["file", "landed_at", *partition_schema]),
        "lines",
    )
    stored_schema = dict(spark.table(table).dtypes)
    added_columns = {
        name: dtype
        for name, dtype in stored_schema.items()
        if name not in dataset.columns
    }
    added_columns |= _infer_new_columns(parsed_df, {*stored_schema, *_RESERVED_COLUMNS})
    fields = {name: _get_field(name) for name in dataset.fields}
    fields |= {
        name: _TYPE_PARSERS[dtype](_get_field(name))
        for name, dtype in added_columns.items()
    }
    validated_df = raw_csv.validate_records(
        parsed_df.withColumns(fields), dataset, list(added_columns)
    )

    for name, df in (
        (
            table,
            raw_csv.select_valid_rows(validated_df, [*dataset.columns, *added_columns]),
        ),
        (f"{table}_rejects", raw_csv.select_rejected_records(validated_df)),
        (f"{table}_files", listing_df.where(is_on(changed_dates))),
    ):
        catalog.replace_partitions(
            df, name, _PARTITION_COLUMNS, scope=is_on(changed_dates)
        )
    return changed_dates


def _read_stored_schema(spark: SparkSession, table: str) -> dict[str, str]:
    """Read the schema of the Parquet files from earlier crawls, to restore a table missing from the catalog."""
    folder = Folder(spark, catalog.get_table_location(spark, table))
    if not folder.has("inserted_date=*/*.parquet"):
        return {}
    return dict(
        spark.read.options(mergeSchema=True, pathGlobFilter="*.parquet")
        .parquet(folder.location)
        .dtypes
    )


def _parse_named_fields(
    files_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Parse each record into ``value`` and ``column_name`` arrays.

    A record whose field count differs from its header's is flagged as malformed.
    """
    normalized_names = F.transform(
        "column_name",
        lambda name: F.btrim(F.regexp_replace(name, r"(?U)\W+", "_"), F.lit("_")),
    )
    matches_header = F.size("value") == F.size("column_name")
    malformed = F.when(~matches_header, F.col("record")).alias(raw_csv.MALFORMED_COLUMN)
    values = F.when(matches_header, F.col("value")).alias("value")
    return parse_records_with_header(files_df, passthrough_columns).select(
        *passthrough_columns, normalized_names.alias("column_name"), values, malformed
    )


def _get_field(name: str) -> Column:
    return F.nullif(
        F.get("value", F.array_position("column_name", name).cast("int") - 1), F.lit("")
    )


def _infer_new_columns(
    parsed_df: DataFrame, known_columns: Collection[str]
) -> dict[str, str]:
    cells_df = parsed_df.select(F.inline(F.arrays_zip("column_name", "value")))
    new_cells_df = cells_df.where(
        ~F.col("column_name").isin("", *known_columns) & (F.col("value") != "")
    )
    inferred_type = F.coalesce(
        *(
            F.when(F.every(parse(F.col("value")).isNotNull()), dtype)
            for dtype, parse in _TYPE_PARSERS.items()
        )
    )
    new_columns = (
        new_cells_df.groupBy("column_name")
        .agg(inferred_type)
        .orderBy("column_name")
        .take(MAX_NEW_COLUMNS + 1)
    )
    if len(new_columns) > MAX_NEW_COLUMNS:
        raise ValueError(
            f"more than {MAX_NEW_COLUMNS} new columns: do some files lack their header?"
        )
    return dict(new_columns)
