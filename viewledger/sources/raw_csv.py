"""The raw layer: dated CSV snapshots in ``key=value`` partition folders under one root.

The readers return *records*: the dataset's typed columns, the source ``file`` and its modification time
``landed_at``. Invalid records also have a rejection ``reason`` and their raw text in ``evidence``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.counters import to_count
from viewledger.functions.dates import to_iso_date, to_utc_timestamp_ntz
from viewledger.functions.keys import (
    key_pattern,
    extract_partition_columns,
    percent_decode,
)
from viewledger.operators.columns import with_columns_once
from viewledger.operators.snapshots import collect_snapshot_dates
from viewledger.schemas import Dataset, to_ddl
from viewledger.scratch import new_scratch_path
from viewledger.session import (
    many_folder_settings,
    session_settings,
    small_file_settings,
    tiny_file_settings,
)
from viewledger.sources.catalog import add_partitions, declare_table, recover_partitions
from viewledger.sources.folders import Folder
from viewledger.sources.mounted import append_lines

MALFORMED_COLUMN = "malformed_record"
REJECT_COLUMNS = ("file", "reason", "evidence", "inserted_date")

# Quotes are escaped by doubling and backslashes are literal. The line separator is fixed to LF because
# per-file detection would corrupt line breaks inside titles; a record's trailing CR is stripped later.
DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}
_READ_OPTIONS = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "columnPruning": "false",
    "columnNameOfCorruptRecord": MALFORMED_COLUMN,
}
_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "partitionOverwriteMode": "dynamic",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "1000000",
}
# Partition values are parsed from each file's path. Spark's partition discovery would fail on unexpected
# folders and infer the playlist id 007 as the number 7.
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

_PARSERS = {"date": to_iso_date, "bigint": to_count}
_PARSE_ERROR_REASONS = {"date": "bad_date", "bigint": "bad_counter"}


def read_records(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read records from all of the dataset's files, ignoring files outside its partition layout.

    Spark skips files whose names start with ``_`` or ``.``, so those are read from renamed copies.
    """
    folder = Folder(spark, f"{root}/{dataset.name}")
    reader = (
        spark.read.format("csv")
        .schema(to_ddl(_text_fields(dataset)))
        .options(**_READ_OPTIONS)
    )
    records = validate_records(
        _strip_carriage_returns(_scan_dataset(spark, reader, root, dataset), dataset),
        dataset,
    )
    hidden_files = folder.find(
        "/".join([*(f"{name}=*" for name in dataset.partition_by), "[._]*.csv"])
    )
    if not hidden_files:
        return records
    staging_root = new_scratch_path(spark, "raw")
    staging_folder = Folder(spark, f"{staging_root}/{dataset.name}")
    for path in hidden_files:
        folder.copy(path, staging_folder, "/-".join(path.rsplit("/", 1)))
    relative_path = F.regexp_replace(
        F.substring_index("file", "/", -1 - len(dataset.partition_by)),
        r"/-([^/]*)\z",
        "/$1",
    )
    source_path = F.concat(
        F.lit(folder.url.replace(":///", ":/", 1) + "/"), relative_path
    )
    return records.unionByName(
        read_records(spark, staging_root, dataset).withColumn("file", source_path)
    )


def read_files(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read each file's ``length`` and ``content``. If ``dates`` is given, only those partitions are listed."""
    return _scan_dataset(spark, spark.read.format("binaryFile"), root, dataset, dates)


def read_snapshots(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read typed rows from all of the dataset's files, dropping invalid records."""
    return select_valid_rows(read_records(spark, root, dataset), dataset.columns)


def stream_records(
    spark: SparkSession, root: str, dataset: Dataset, options: Mapping[str, str]
) -> DataFrame:
    """Stream records from the dataset's files as they land, passing ``options`` to the file source."""
    folder = Folder(spark, f"{root}/{dataset.name}")
    folder.create()
    reader = spark.readStream.schema(to_ddl(_text_fields(dataset))).options(
        **_READ_OPTIONS, **_LISTING_OPTIONS
    )
    with session_settings(spark, small_file_settings(spark)):
        raw_df = _place(reader.options(**options).csv(folder.location), root, dataset)
    return validate_records(_strip_carriage_returns(raw_df, dataset), dataset)


def register_table(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    database: str,
    dates: Sequence[date] | None = None,
) -> None:
    """Create an external table over the dataset's folder if it does not exist, and register new partitions.

    All columns are strings, so invalid values or folder names cannot make the table unreadable. If the table
    exists and ``dates`` is given, only those dates' partitions are listed and added.
    """
    table = f"{database}.{dataset.name}"
    location = f"{root}/{dataset.name}"
    columns = {**_text_fields(dataset), **dict.fromkeys(dataset.partition_by, "string")}
    is_new = declare_table(
        spark,
        table,
        columns,
        dataset.partition_by,
        location=location,
        file_format="csv",
        options=_READ_OPTIONS,
    )
    if is_new:
        return
    if dates is None:
        recover_partitions(spark, table)
    else:
        partition_location = percent_decode(
            F.regexp_replace("file", r"/[^/]*\z", "")
        ).alias("location")
        with session_settings(spark, tiny_file_settings(spark)):
            files = read_files(spark, root, dataset, dates)
            add_partitions(
                files.select(*dataset.partition_by, partition_location).distinct(),
                table,
            )


def table_records(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse and validate the records of a table created by :func:`register_table`."""
    raw_df = (
        df.where(F.col("_metadata.file_path").rlike(f"/{key_pattern(dataset)}"))
        .withColumns(
            {
                "inserted_date": to_iso_date(F.col("inserted_date")),
                **_file_metadata_columns(),
            }
        )
        .where(F.col("inserted_date").isNotNull())
    )
    return validate_records(_strip_carriage_returns(raw_df, dataset), dataset)


def validate_records(
    raw_df: DataFrame, dataset: Dataset, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse string fields to their types and flag each record's first error, keeping ``passthrough_columns``."""
    field_types = {
        name: dtype for name, dtype in dataset.fields.items() if dtype in _PARSERS
    }
    parsed = with_columns_once(
        raw_df,
        {
            f"_{name}": _PARSERS[dtype](F.col(name))
            for name, dtype in field_types.items()
        },
    )
    typed_columns = {name: F.col(f"_{name}") for name in field_types}

    reason = F.when(F.col(MALFORMED_COLUMN).isNotNull(), "wrong_field_count").when(
        F.col(dataset.identifier).isNull(), "missing_id"
    )
    for name, dtype in field_types.items():
        reason = reason.when(
            F.col(name).isNotNull() & typed_columns[name].isNull(),
            _PARSE_ERROR_REASONS[dtype],
        )
    evidence = F.coalesce(F.col(MALFORMED_COLUMN), F.to_json(F.struct(*dataset.fields)))
    validated = parsed.withColumns(
        {
            **typed_columns,
            "reason": reason,
            "evidence": F.when(reason.isNotNull(), evidence),
        }
    )
    return validated.select(
        *dataset.columns,
        *passthrough_columns,
        "file",
        "landed_at",
        "reason",
        "evidence",
    )


def select_valid_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the records that passed validation."""
    return records.where(F.col("reason").isNull()).select(*columns)


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with the columns needed to locate and fix them."""
    return records.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def write_snapshots(
    df: DataFrame, root: str, dataset: Dataset, run_dates: Sequence[date] | None = None
) -> None:
    """Write ``df`` as the dataset's snapshots for ``run_dates``, which defaults to the dates in ``df``.

    Previously written run dates are overwritten: any of their partitions that receives no new rows is left
    with a header-only file. Other dates are unchanged.
    """
    spark = df.sparkSession
    location = f"{root}/{dataset.name}"
    if not Folder(spark, location).exists():
        _write_csv(df, location, dataset, "append")
        return

    run_dates = collect_snapshot_dates(df) if run_dates is None else run_dates
    existing_partitions = read_files(spark, root, dataset, run_dates).select(
        *dataset.partition_by
    )
    # Appending takes half the time of an overwrite, but would also commit a killed job's leftover temporary files.
    if (
        existing_partitions.isEmpty()
        and not Folder(spark, f"{location}/_temporary").exists()
    ):
        _write_csv(df, location, dataset, "append")
        return

    stale_partitions = existing_partitions.subtract(
        df.select(*dataset.partition_by).distinct()
    )
    header_lines = stale_partitions.withColumns(
        dict(zip(dataset.fields, map(F.lit, dataset.header)))
    )
    _write_csv(header_lines, location, dataset, "overwrite", header=False)
    _write_csv(df, location, dataset, "overwrite")


def _write_csv(
    df: DataFrame, location: str, dataset: Dataset, mode: str, header: bool = True
) -> None:
    spark = df.sparkSession
    folder = Folder(df.sparkSession, location)
    renamed = df.select(*dataset.columns).toDF(*dataset.header, *dataset.partition_by)
    writer = renamed.hint("rebalance", *dataset.partition_by).write.partitionBy(
        *dataset.partition_by
    )
    with session_settings(spark, many_folder_settings(spark)):
        if (
            mode == "append"
            and "playlist_id" in dataset.partition_by
            and folder.url.startswith("file:")
        ):
            line = F.to_csv(F.struct(*dataset.header), _WRITE_OPTIONS).alias("line")
            lines = renamed.select(*dataset.partition_by, line)
            max_lines = int(_WRITE_OPTIONS["maxRecordsPerFile"])
            folder.create()
            append_lines(
                lines, folder, dataset.partition_by, ",".join(dataset.header), max_lines
            )
        else:
            writer.options(**_WRITE_OPTIONS).csv(location, mode=mode, header=header)


def _text_fields(dataset: Dataset) -> dict[str, str]:
    return dict.fromkeys([*dataset.fields, MALFORMED_COLUMN], "string")


def _scan_dataset(
    spark: SparkSession,
    reader: DataFrameReader,
    root: str,
    dataset: Dataset,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    folder = Folder(spark, f"{root}/{dataset.name}")
    parent_glob = "".join(f"{name}=*/" for name in dataset.partition_by[:-1])
    globs = (
        [""]
        if dates is None
        else [f"{parent_glob}inserted_date={day}" for day in dates]
    )
    with session_settings(spark, many_folder_settings(spark)):
        df = reader.options(**_LISTING_OPTIONS).load(
            [folder.pattern(glob) for glob in globs if folder.has(glob)]
        )
    return _place(df, root, dataset)


def _file_metadata_columns() -> dict[str, Column]:
    return {
        "file": F.col("_metadata.file_path"),
        "landed_at": to_utc_timestamp_ntz(F.col("_metadata.file_modification_time")),
    }


def _place(df: DataFrame, root: str, dataset: Dataset) -> DataFrame:
    """Add file metadata and path-derived partition columns. Filters on them prune files without opening them."""
    folder = Folder(df.sparkSession, f"{root}/{dataset.name}").url_path
    path = F.col("_metadata.file_path")
    key = F.substr(
        path, F.instr(path, f"{folder}/") + (len(folder) - len(dataset.name))
    )
    enriched = df.withColumns(
        {**extract_partition_columns(key, dataset), **_file_metadata_columns()}
    ).where(F.col("inserted_date").isNotNull())
    if "playlist_id" not in dataset.partition_by:
        return enriched
    # The id is percent-encoded twice: once as a folder name and again as part of a URL.
    return enriched.withColumn(
        "playlist_id", percent_decode(percent_decode(F.col("playlist_id")))
    )


def _strip_carriage_returns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Strip the CR left by CRLF line endings and drop lines that contain only a CR."""
    first_field, *middle_fields, last_field = dataset.fields
    is_blank_line = (
        F.col(first_field).eqNullSafe("\r")
        & F.coalesce(*middle_fields, last_field).isNull()
    )
    return raw_df.where(~is_blank_line).withColumn(
        last_field, F.nullif(F.regexp_replace(last_field, r"\r\z", ""), F.lit(""))
    )
