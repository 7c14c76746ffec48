"""Deduplicate a corpus to one row per document, and join results back to it without shuffling all its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.scratch import fits_broadcast, materialize

# The Bloom filter uses 16 bits per id, stored in 64-bit words, and is capped at 8 MB.
_IDS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20


def select_clean_texts(df: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and ``text``. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return deduplicate_by_id(
        df.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the maximum text.

    The duplicate check reads only the id column.
    """
    df = df.where(F.col("doc_id").isNotNull())
    duplicate_ids_df = (
        df.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    deduped_df = (
        join_to_corpus(df, duplicate_ids_df, "inner")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return (
        join_to_corpus(df, duplicate_ids_df, "left_anti")
        .unionByName(deduped_df)
        .select(*quoted_columns(df))
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df``, backtick-quoted so that every name is treated literally."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def exclude_documents(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each document whose id is not in ``excluded_df``."""
    return join_to_corpus(
        deduplicate_by_id(df), excluded_df.select("doc_id"), "left_anti"
    ).select(*quoted_columns(df))


def join_to_corpus(df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` join on ``doc_id`` with results for a minority of the documents.

    The results are materialized to measure their size. Small results are broadcast. Otherwise, a size-capped Bloom
    filter lets most unmatched documents skip the shuffle. Results that would saturate the filter use a regular join.
    """
    results_df = materialize(results_df, "findings")
    if (
        fits_broadcast(results_df)
        or (count := results_df.count()) > 64 * _MAX_FILTER_WORDS
    ):
        return df.join(results_df, "doc_id", how)
    might_match = _bloom_filter_predicate(
        results_df, min(count // _IDS_PER_WORD + 1, _MAX_FILTER_WORDS)
    )
    joined_df = df.where(might_match).join(results_df, "doc_id", how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(df.where(~might_match), allowMissingColumns=True)
    )


def _bloom_filter_predicate(df: DataFrame, num_words: int) -> Column:
    """Build a predicate that is true for every ``doc_id`` in ``df``, with some false positives."""
    position = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * num_words))
    word = F.shiftright(position, 6)
    bit = (position % 64).cast("int")
    masks_df = df.select(
        word.alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"),
    )
    zeros_df = df.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).alias("bits")
    )
    hex_df = (
        masks_df.unionByName(zeros_df)
        .groupBy("word")
        .agg(F.lpad(F.hex(F.bit_or("bits")), 16, "0").alias("digits"))
    )
    bitmap_df = hex_df.agg(
        F.unhex(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("word", "digits")))["digits"], ""
            )
        )
    )
    word_value = F.conv(
        F.hex(F.substring(bitmap_df.scalar(), (8 * word + 1).cast("int"), 8)), 16, -10
    ).cast("long")
    return F.getbit(word_value, bit) == 1
