"""Lossless conversion of counters that arrive as strings, doubles or mixed types."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

_PLAIN_NUMBER = r"^-?[0-9]{1,18}(\.0)?\z"
_ANY_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,4})? *\z"


def to_count(text: Column, strict: bool = False) -> Column:
    """Parse a string such as ``12``, ``12.0`` or ``1e+16`` as a bigint.

    The value is never cast to a double, so it stays exact above 2^53. Nulls are preserved. Fractional,
    out-of-range and malformed values return null, or fail the job if ``strict``.
    """
    rounded = text.try_cast("decimal(19,0)").try_cast("bigint")
    is_lossless = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    count = F.when(
        text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint")
    ).when(text.rlike(_ANY_NUMBER) & is_lossless, rounded)
    if strict:
        return count.when(
            text.isNotNull(),
            F.raise_error(F.concat(F.lit("not a whole number: "), text)),
        )
    return count


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit("0"))


def resolve_choice(
    value: Column, kind: DataType, mode: Literal["coalesce", "long"] = "coalesce"
) -> Column:
    """Convert a counter of type ``kind`` to a bigint, or null if it is not a valid 64-bit integer.

    A crawler's schema inference represents a mixed-type column as a struct with one field per observed type.
    Mode ``coalesce`` uses the first convertible field; mode ``long`` reads only the ``long`` field.
    """
    if mode not in ("coalesce", "long"):
        raise ValueError(f"mode must be 'coalesce' or 'long', not {mode!r}")
    if isinstance(kind, StructType):
        fields = kind.fields if mode == "coalesce" else [kind["long"]]
        return F.coalesce(
            *(resolve_choice(value[field.name], field.dataType) for field in fields)
        )
    if isinstance(kind, IntegralType):
        return value.cast("bigint")
    if isinstance(kind, (DoubleType, FloatType)):
        in_range = (value >= -(2.0**63)) & (value < 2.0**63)
        return F.when(in_range & (value == F.rint(value)), value.try_cast("bigint"))
    return to_count(value.cast("string"))


def scale_metric(value: Column, divisor: int = 1000) -> Column:
    """Divide a counter by ``divisor`` without rounding."""
    return value.cast("double") / divisor


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` for exact products and sums that would overflow 64 bits."""
    return value.cast("decimal(38,0)")
