"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows, optionally selecting ``columns``, and sort them with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match a DuckDB query over ``data_dir``, and return the row count."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        relation = connection.sql(sql)
        expected_types = list(zip(relation.columns, map(str, relation.types)))
        expected = _count_row_occurrences(relation.to_arrow_table())

    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_types
    actual = _count_row_occurrences(df.toArrow())
    # Rows without an exact match may still be equal within floating-point tolerance.
    unexpected = sort_rows((actual - expected).elements())
    missing = sort_rows((expected - actual).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"
    mismatches = [
        pair for pair in zip(unexpected, missing) if not all(map(_values_equal, *pair))
    ]
    assert not mismatches, f"actual and expected: {mismatches[:3]}"
    return expected.total()


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
