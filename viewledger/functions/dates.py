"""Strict date parsing and the ``yyyyMM`` month keys that reports are grouped by."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_INSTANT = rf"^{ISO_DATE}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def to_iso_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def to_published_date(instant: Column) -> Column:
    """Extract the date part of an ISO 8601 instant, ignoring its UTC offset."""
    return to_iso_date(F.substring(instant, 1, 10))


def to_utc_time(instant: Column) -> Column:
    """Parse an ISO 8601 instant (seconds optional) as a UTC ``timestamp_ntz``, returning null for other input."""
    with_seconds = F.regexp_replace(instant, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        instant.rlike(_ISO_INSTANT),
        to_utc_timestamp_ntz(with_seconds.try_cast("timestamp")),
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def month_key(day: Column) -> Column:
    """Return a date's month as a ``yyyyMM`` integer, e.g. 202409 for September 2024."""
    return F.year(day) * 100 + F.month(day)


def month_label(key: Column) -> Column:
    """Format a month key as an English label, e.g. ``Sep 2024`` for 202409."""
    return F.date_format(
        F.make_date((key / 100).cast("int"), key % 100, F.lit(1)), "MMM yyyy"
    )


def months_before(day: Column | date, months: int) -> Column:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    return F.add_months(F.lit(day), -months)


def trailing_month_keys(as_of: date, months: int = 11) -> list[int]:
    """Return the month keys for ``as_of`` and the preceding ``months`` months, oldest first."""
    end_index = as_of.year * 12 + as_of.month - 1
    return [
        index // 12 * 100 + index % 12 + 1
        for index in range(end_index - months, end_index + 1)
    ]


def in_trailing_dates(day: Column, as_of: date, months: int = 11) -> Column:
    """Check whether a date is between ``months`` months before ``as_of`` and ``as_of``, inclusive."""
    return day.between(months_before(as_of, months), F.lit(as_of))


def in_trailing_months(day: Column, as_of: date, months: int = 11) -> Column:
    """Check whether a date's month is in :func:`trailing_month_keys`, using a range for Parquet predicate pushdown."""
    return day.between(
        months_before(as_of.replace(day=1), months), F.last_day(F.lit(as_of))
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
