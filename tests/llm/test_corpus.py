"""Tests for corpus reading, joining findings to documents, and the word arrays shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import create_dirty_docs_df
from viewledger.llm.corpus import join_to_corpus, select_clean_texts, exclude_documents
from viewledger.llm.tasks import slice_batches
from viewledger.llm.words import Characters, hash_spans, hash_windows


def test_deduplicates_by_id_keeping_max_text(spark):
    assert collect_sorted_rows(
        select_clean_texts(create_dirty_docs_df(spark, {1: "ab", 2: None, 3: "c"}))
    ) == [(1, "ab"), (2, ""), (3, "c")]


def test_replaces_invalid_utf8(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    assert collect_sorted_rows(
        select_clean_texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"))
    ) == [(1, "a\ufffd")]


def test_exclude_documents_preserves_columns_in_order(spark):
    docs_df = create_dirty_docs_df(spark, {1: "ab", 2: None, 3: "c"})
    filtered_df = exclude_documents(
        docs_df, spark.sql("SELECT 3L AS doc_id, 0 AS score")
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [(1, "ab"), (2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_id_prefilter_does_not_change_join_results(as_if_large, how):
    docs_df = as_if_large.range(-3000, 3000).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    findings_df = as_if_large.range(-4000, 4000, 7).selectExpr(
        "id AS doc_id", "2 * id AS found"
    )
    assert collect_sorted_rows(
        join_to_corpus(docs_df, findings_df, how)
    ) == collect_sorted_rows(docs_df.join(findings_df, "doc_id", how))


def test_slice_batches_respects_limits_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["skipped", "aa", "bb", "c" * 9, "", "", "", "", "d"]}
    ).slice(1)
    slices = [
        part["text"].to_pylist()
        for part in slice_batches([batch, batch.slice(0, 0)], max_bytes=4, max_rows=3)
    ]
    assert slices == [["aa", "bb"], ["c" * 9], ["", "", ""], ["", "d"]]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é🎬 \n\t\u00a0", max_size=30), max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    characters = Characters(texts)
    words = characters.words(~characters.is_space())
    expected = [text.encode().split() for text in texts]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    word_hash_pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(words.hashes.tolist()))
    )


def test_window_hashes_match_span_hashes_on_large_input():
    values = np.random.default_rng(0).integers(0, 3, 600_000).astype(np.uint8)
    starts = np.arange(len(values) - 6)
    hashes = hash_windows(values, 7)
    assert (hashes == hash_spans(values, starts, starts + 7)).all()
    assert len(set(hashes.tolist())) == 3**7
