"""Column expressions for small arrays whose size is bounded by the number of calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, averaging the two middle values if the length is even."""
    sorted_values = F.sort_array(values)
    length = F.size(values)
    lower = F.get(sorted_values, F.shiftright(length - 1, 1))
    upper = F.get(sorted_values, F.shiftright(length, 1))
    return (lower.cast("double") + upper) / 2


def find_positions(values: Column, calendar: Column) -> Column:
    """Return the sorted, 1-based positions of distinct ``values`` in the sorted array ``calendar``.

    Uses one sort instead of a search per value. In the merged array, each value is adjacent to its matching
    calendar entry, and its position is offset by the number of preceding values.
    """
    merged = F.sort_array(F.concat(calendar, values))
    equals_next = F.zip_with(
        merged, F.slice(merged, 2, F.size(merged)), lambda left, right: left == right
    )
    match_positions = F.array_compact(
        F.transform(equals_next, lambda is_match, index: F.when(is_match, index + 1))
    )
    return F.transform(
        match_positions, lambda position, num_preceding: position - num_preceding
    )


def find_missing_ranges(present: Column, first: Column, last: Column) -> Column:
    """Return the maximal integer ranges from ``first`` to ``last`` missing from the sorted array ``present``.

    Each range is a struct of ``start`` and ``end``, both inclusive.
    """
    candidate_gaps = F.zip_with(
        F.concat(F.array(first - 1), present),
        F.concat(present, F.array(last + 1)),
        lambda before, after: F.struct(
            (before + 1).alias("start"), (after - 1).alias("end")
        ),
    )
    return F.filter(candidate_gaps, lambda gap: gap["start"] <= gap["end"])
