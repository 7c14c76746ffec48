"""Bloom filter predicates that select candidate rows for an expensive step, so the rest skip its shuffle.

A filter can return false positives but never false negatives, and gives the same result for all rows of a key.
Its bit array is capped at 8 MB. With very many keys it saturates and the false positive rate rises, which
affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.scratch import fits_broadcast, materialize, small_scan_settings

_KEYS_PER_WORD = 2
_MAX_WORDS = 1 << 20


def might_be_in(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a null-safe predicate for rows whose ``keys`` may be in ``lookup_df``. Key types must match."""
    return _build_bloom_filter(
        lookup_df.select(F.xxhash64(*keys).alias("digest")), F.xxhash64(*keys)
    )


def might_be_duplicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows of ``df`` that may have duplicate ``keys``. Only key hashes are shuffled."""
    if fits_broadcast(df):
        return F.lit(True)
    duplicates_df = (
        df.groupBy(F.xxhash64(*keys).alias("digest")).count().where(F.col("count") > 1)
    )
    with small_scan_settings(df.sparkSession):
        return _build_bloom_filter(
            materialize(duplicates_df.select("digest"), "repeats"), F.xxhash64(*keys)
        )


def _build_bloom_filter(digests_df: DataFrame, probe_digest: Column) -> Column:
    num_words = min(digests_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def get_word_index(digest: Column) -> Column:
        return F.pmod(F.shiftright(digest, 6), F.lit(num_words)).cast("int")

    def get_bit_mask(digest: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), digest.bitwiseAND(63).cast("int")
        )

    masks_df = digests_df.select(
        get_word_index(F.col("digest")).alias("word"),
        get_bit_mask(F.col("digest")).alias("bits"),
    )
    zero_words_df = digests_df.sparkSession.range(num_words).select("id", F.lit(0))
    words_df = (
        masks_df.union(zero_words_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bit_array_df = words_df.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")
    )
    return (
        F.get(
            materialize(bit_array_df, "sieve").scalar(), get_word_index(probe_digest)
        ).bitwiseAND(get_bit_mask(probe_digest))
        != 0
    )
