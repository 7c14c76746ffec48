"""Projection helpers for expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often they are referenced downstream.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter. This repeats
    the work and can make the generated method too large for the JVM to compile. Emitting the columns from a
    generator avoids both problems, while filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
