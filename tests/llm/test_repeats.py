"""Test column-wise suffix sorting against a naive sort, and repeat removal against a brute-force window count."""

import os
import random
import tempfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from viewledger.llm import queries, repeats
from viewledger.llm.column_bwt import Block, sort_suffixes
from viewledger.llm.repeats import remove_repeats

STRINGS = st.lists(
    st.text("ab\0é", max_size=12).map(str.encode), min_size=1, max_size=6
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(STRINGS, min_size=1, max_size=3), st.sampled_from([1, 4, 254, 255, 300])
)
def test_suffix_and_lcp_arrays_match_naive_sort(collections, max_lcp):
    blocks = [Block(strings, max_lcp) for strings in collections]
    with tempfile.TemporaryDirectory() as temp_dir:
        results = list(sort_suffixes(blocks, Path(temp_dir).as_uri()))
        assert not os.listdir(temp_dir)
    for strings, block, (suffix_array, lcp_array) in zip(
        collections, blocks, results, strict=True
    ):
        string_offsets = zip(strings, block.bounds + 1)
        suffixes = sorted(
            (string[n:], offset + n)
            for string, offset in string_offsets
            for n in range(len(string) + 1)
        )
        lcp_lengths = [
            len(os.path.commonprefix([a, b]))
            for (a, _), (b, _) in zip(suffixes, suffixes[1:])
        ]
        assert suffix_array.tolist() == [start for _, start in suffixes]
        assert lcp_array.tolist() == [
            0,
            *(min(length, max_lcp) for length in lcp_lengths),
        ]


def test_removes_window_length_repeats_without_crossing_document_boundaries(
    as_if_large,
):
    passage, short_passage, split_passage = (
        generate_prose(80, seed).encode("ascii", "ignore").decode() for seed in "abc"
    )
    docs = EDGE_CASE_TEXTS | {
        1: f"1{passage[:200]}2",
        2: f"3{passage[:200]}4",
        3: f"5{short_passage[:199]}6",
        4: f"7{short_passage[:199]}8",
        5: split_passage[:150],
        6: split_passage[150:300],
        7: split_passage[:300],
        8: f"{generate_prose(60, 'twice')}é and {generate_prose(60, 'twice')}è",
        9: "y" * 200,
        10: "z" * 201,
    }
    result = collect_sorted_rows(
        remove_repeats(create_dirty_docs_df(as_if_large, docs))
    )
    assert result == plain.without_repeats(docs)
    assert {doc_id for doc_id, _, removed, _ in result if removed} == {-2, 1, 2, 8, 10}


@pytest.mark.parametrize(("window", "group_size"), [(200, 3), (14, 1), (14, 10_000)])
def test_splitting_skewed_anchor_groups_preserves_results(spark, window, group_size):
    rng = random.Random(0)
    passage = generate_prose(45, "shared")

    def generate_noise() -> str:
        return "".join(rng.choices("01", k=rng.randrange(120)))

    docs = {
        n: generate_noise()
        + passage[rng.randrange(3) : rng.choice([195, 260])]
        + generate_noise()
        for n in range(150)
    }
    assert collect_sorted_rows(
        remove_repeats(corpus(spark, docs), window, group_size)
    ) == plain.without_repeats(docs, window)


def test_trims_pieces_to_candidate_duplicate_spans():
    shared = bytes(range(210))
    pieces = [
        repeats._Piece(0, n, 1000, 150, pad * 70 + shared + pad * 70)
        for n, pad in enumerate([b"a", b"b"])
    ]
    anchor_only_match = repeats._Piece(
        0, 2, 0, 150, b"c" * 150 + shared[80:120] + b"c" * 150
    )
    trimmed = repeats._trim_pieces([*pieces, anchor_only_match], 200)
    for original, piece in zip(pieces, trimmed, strict=True):
        assert shared in piece.data and len(piece.data) < len(shared) + 40
        assert original.data[piece.start - original.start :].startswith(piece.data)


def test_sample_documents_match_reference(spark, tiny_dir):
    expected = plain.without_repeats(read_texts_by_id(spark, tiny_dir))
    digests = [
        (n, size, size - len(retained), len(spans), plain.sha256(retained))
        for n, size, spans, retained in expected
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, tiny_dir)) == digests


def test_empty_corpus(spark):
    assert remove_repeats(corpus(spark, {})).collect() == []
