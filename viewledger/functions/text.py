"""Text handling for titles and id lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"
_WORD = r"\p{L}[\p{L}\p{M}\p{Nd}_]+"


def fold_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def hashtags(title: Column) -> Column:
    """Extract the distinct hashtags from a title, lowercased and without the leading ``#``."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(title, F.lit(_HASHTAG), 1), fold_case)
    )


def words(title: Column) -> Column:
    """Tokenize a title in any script into lowercase words, excluding numbers and single letters."""
    return F.regexp_extract_all(fold_case(title), F.lit(_WORD), 0)


def join_ids(ids: Column) -> Column:
    """Join an array of ids into the comma-separated format used in API requests."""
    return F.array_join(ids, ",")


def is_blank(text: Column) -> Column:
    """Check whether text is null or empty. Never returns null."""
    return text.isNull() | (text == "")
