"""Schema discovery: infer the column types of landed CSV files.

No schema is assumed, so each file is parsed against its own header. Spark's CSV reader applies one
schema to all files, which is why the text is split with regular expressions here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import to_iso_date
from viewledger.functions.keys import extract_dataset
from viewledger.functions.text import fold_case
from viewledger.schemas import DATASETS

VALUE_TYPES = ("long", "double", "date", "string")

# A CSV field is quoted, with inner quotes doubled, or runs to the next comma or line end.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def infer_snapshot_schema(files_df: DataFrame) -> DataFrame:
    """Count values by type per dataset and column. ``files_df`` has ``object_key`` and ``content`` columns.

    ``inferred_type`` is the type shared by all non-empty values, ``choice`` for a mixed column, and ``string``
    for an empty one. Records whose field count differs from their header's are skipped.
    """
    dataset = extract_dataset(F.col("object_key"))
    dataset_files_df = files_df.where(
        F.col("object_key").endswith(".csv") & dataset.isin(*DATASETS)
    )
    records_df = parse_records_with_header(
        dataset_files_df.withColumn("dataset", dataset), ["dataset"]
    )
    cells = F.when(
        F.size("value") == F.size("column_name"), F.arrays_zip("column_name", "value")
    )
    type_counts_df = (
        records_df.select("dataset", F.inline(cells))
        .select(
            "dataset", "column_name", _infer_value_type(F.col("value")).alias("kind")
        )
        .groupBy("dataset", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == dtype).alias(f"{dtype}_count")
                for dtype in ("empty", *VALUE_TYPES)
            )
        )
    )
    observed_types = F.array_compact(
        F.array(*(F.when(F.col(f"{dtype}_count") > 0, dtype) for dtype in VALUE_TYPES))
    )
    inferred_type = F.when(F.size(observed_types) > 1, "choice").otherwise(
        F.coalesce(F.get(observed_types, 0), F.lit("string"))
    )
    return type_counts_df.withColumn("inferred_type", inferred_type)


def parse_records_with_header(
    files_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``content`` into one row per ``record``, with its ``value`` and header ``column_name`` arrays."""
    return (
        files_df.select(
            *passthrough_columns, split_records(F.col("content")).alias("records")
        )
        .select(
            *passthrough_columns,
            _split_fields(fold_case(F.get("records", 0))).alias("column_name"),
            "records",
        )
        .select(
            *passthrough_columns,
            "column_name",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .where(F.col("record_no") > 0)
        .withColumn("value", _split_fields(F.col("record")))
    )


def split_records(content: Column) -> Column:
    """Split CSV text into records, including the header. Line terminators and blank lines are dropped."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), "")


def _split_fields(record: Column) -> Column:
    fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        _unquote,
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(value == "", "empty")
        .when(
            value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), "long"
        )
        .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), "double")
        .when(to_iso_date(value).isNotNull(), "date")
        .otherwise("string")
    )
