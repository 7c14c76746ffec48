"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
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
from viewledger.llm import jaccard, queries
from viewledger.llm.divide_skip import InvertedLists, SizeAndParityFilter
from viewledger.llm.jaccard import near_duplicate_groups
from viewledger.llm.words import mix64


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "one", "two more"])
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> dict:
    """Build high- and low-similarity clusters, a transitive chain, texts sharing only a passage, and threshold pairs."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_prose(100, "tight"), rng.randint(0, 2), rng)
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(generate_prose(60, "loose"), rng.randint(1, 4), rng)
        for _ in range(60)
    ]
    texts += [
        " ".join(generate_prose(400, "chain").split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        generate_prose(50, "passage") + " " + generate_prose(rng.randint(2, 30), seed)
        for seed in range(40)
    ]
    texts += [
        " ".join(generate_prose(30, f"pair {n % 2}").split()[:n])
        for n in (20, 24, 19, 23)
    ]
    texts += [
        "One two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts)) | EDGE_CASE_TEXTS


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
    st.randoms(),
)
def test_divide_skip_matches_brute_force_over_candidates(sets, percent, rng):
    sets.sort(key=len)
    hashed_sets = [np.sort(mix64(np.array(list(elements)))) for elements in sets]
    index = InvertedLists(hashed_sets, percent)
    prefilter = SizeAndParityFilter(hashed_sets, percent)
    for query_id, query_set in enumerate(sets):
        candidate_ids = [i for i in range(len(sets)) if rng.random() < 0.8]
        expected_ids = [
            i
            for i in candidate_ids
            if 100 * len(query_set & sets[i]) >= percent * len(query_set | sets[i])
        ]
        assert list(index.search(query_id, candidate_ids)) == expected_ids
        assert set(prefilter.passing(query_id, np.array(candidate_ids, int))) >= set(
            expected_ids
        )


def test_groups_match_reference_when_clusters_span_many_cells(as_if_large, families):
    groups_df = near_duplicate_groups(
        create_dirty_docs_df(as_if_large, families), cell_size=7
    )
    assert collect_sorted_rows(groups_df) == [
        row[:3] for row in plain.jaccard_groups(families)
    ]


def test_link_counts_match_reference_across_cells(spark, families):
    groups_df = near_duplicate_groups(
        corpus(spark, families), width=3, percent=70, count_links=True, cell_size=9
    )
    assert collect_sorted_rows(groups_df) == plain.jaccard_groups(families, 3, 70)


@pytest.mark.parametrize(
    "own_words", [1, 25], ids=["all_alike", "alike_only_through_the_original"]
)
def test_large_near_duplicate_cluster_skips_cross_cell_comparisons(
    spark, monkeypatch, own_words
):
    planned_visits = []
    original_plan_visits = jaccard._plan_visits

    def plan_visits_spy(*args, **kwargs):
        planned_visits.append(original_plan_visits(*args, **kwargs))
        return planned_visits[-1]

    monkeypatch.setattr(jaccard, "_plan_visits", plan_visits_spy)
    base_text = generate_prose(120, "family")
    docs = {
        doc_id: base_text + "".join(f" {doc_id}-{i}" for i in range(own_words))
        for doc_id in range(1500)
    } | {777: base_text}
    groups_df = near_duplicate_groups(corpus(spark, docs), cell_size=50)
    assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,)}
    assert planned_visits[0].isEmpty()


def test_groups_match_reference_on_sample_documents(spark, sample_dir):
    expected = plain.jaccard_groups(read_texts_by_id(spark, sample_dir))
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == [
        row[:3] for row in expected
    ]


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(corpus(spark, {})).collect() == []
