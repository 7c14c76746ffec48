"""Tests for detecting benchmark leaks injected into documents. All questions and names are fictional."""

import re

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from tests.rows import create_df
from viewledger.llm import queries
from viewledger.llm.decontamination import find_leaks, flag_documents
from viewledger.llm.templates import NAME, NUMBER, UNIT, WORD, Templates

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market and {b} walks {y} {v} to the river. "
    "If {c} walks the same {z} {w} back, how much further than {d} has {e} gone?"
)
SHORT_QUESTION = "name the capital of mars"


def make_question(name_a, name_b, dist_a, dist_b, unit) -> str:
    return QUESTION_TEMPLATE.format(
        a=name_a,
        b=name_b,
        c=name_a,
        d=name_b,
        e=name_a,
        x=dist_a,
        y=dist_b,
        z=dist_a,
        u=unit,
        v=unit,
        w=unit,
    )


ORIGINAL_QUESTION = make_question("Alma", "Boris", 12, 5, "miles")


def benchmark(spark, *rows):
    return create_df(spark, rows, "item_id long, text string")


def test_classifies_words_by_kind():
    kinds = Templates(
        ["If Émile pays 1,250.50 euros for twelve kg, NASA won't"]
    ).kinds.tolist()
    assert kinds == [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        WORD,
    ]


def test_flags_only_copies_and_consistent_substitutions(as_if_large):
    inconsistent_values = dict(
        a="Ann",
        b="Bob",
        c="Cy",
        d="Di",
        e="Ed",
        x=1,
        y=2,
        z=3,
        u="km",
        v="feet",
        w="hours",
    )
    injected_texts = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.lower(),
        3: ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        4: ORIGINAL_QUESTION.replace("to the river", "down to the old river"),
        5: " ".join(ORIGINAL_QUESTION.split()[:13]),
        6: make_question("Émile", "Wanda", "1,250.5", "seven", "km"),
        7: QUESTION_TEMPLATE.format(**inconsistent_values),
        8: " ".join(ORIGINAL_QUESTION.split()[:12]),
        9: SHORT_QUESTION,
        10: " ".join(map(str, range(100, 140))),
        11: "yes or no",
        13: ORIGINAL_QUESTION.replace("has Alma gone", "has Zed gone"),
    }
    docs = {
        doc_id: f"{generate_prose(50, doc_id)} so {text} so {generate_prose(50, -doc_id)}"
        for doc_id, text in injected_texts.items()
    } | EDGE_CASE_TEXTS
    docs[12] = f"{EDGE_CASE_TEXTS[2**63 - 1]} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}"
    numeric_text = " ".join(map(str, range(20)))
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (4, numeric_text),
        (5, "yes or no"),
    ]
    items += [(6, None), (None, ORIGINAL_QUESTION)]

    flags = collect_sorted_rows(
        flag_documents(
            create_dirty_docs_df(as_if_large, docs), benchmark(as_if_large, *items)
        )
    )

    assert [row[0] for row in flags] == sorted(docs)
    assert {
        doc_id: (item_ids, reparameterised)
        for doc_id, contaminated, item_ids, _, reparameterised in flags
        if contaminated
    } == {
        **dict.fromkeys([1, 2, 3, 4, 5, 12, 13], ([1], False)),
        6: ([1], True),
        9: ([2, 3], False),
    }


def test_merges_multiword_values_into_one_term_within_document_boundaries():
    canonical, _ = Templates(
        ["Mary Jane owes 3 million, or twenty-five, to Ann, Bob", "", "Cy has 1 2"]
    ).views
    assert canonical.kinds.tolist() == [
        NAME,
        WORD,
        NUMBER,
        WORD,
        NUMBER,
        WORD,
        NAME,
        NAME,
        NAME,
        WORD,
        NUMBER,
        NUMBER,
    ]
    assert canonical.terms.bounds.tolist() == [0, 8, 8, 12]


def test_detects_substituted_values_with_different_word_counts(spark):
    multiword_variant = make_question(
        "Mary Jane", "Jean-Luc Renard", "3 million", "twenty-five", "km"
    )
    docs_df = corpus(
        spark, {1: f"so {multiword_variant}", 2: f"so {ORIGINAL_QUESTION}"}
    )
    leaks_df = find_leaks(
        docs_df, benchmark(spark, (1, multiword_variant), (2, ORIGINAL_QUESTION))
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "share", "reparameterised"
    ) == [
        (1, 1, 1.0, False),
        (1, 2, 1.0, True),
        (2, 1, 1.0, True),
        (2, 2, 1.0, False),
    ]


def test_case_variants_fully_match_item_with_multiword_values(spark):
    multiword_variant = make_question(
        "Mary Jane", "Jean-Luc Renard", "3 million", "twenty-five", "km"
    )
    docs_df = corpus(
        spark,
        {
            1: multiword_variant.lower(),
            2: multiword_variant.title(),
            3: multiword_variant.upper(),
        },
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, (1, multiword_variant)))
    assert collect_sorted_rows(leaks_df, "doc_id", "share") == [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_does_not_match_across_document_boundaries(spark):
    words = ORIGINAL_QUESTION.split()
    docs = {
        doc_id: " ".join(words[start : start + 11])
        for doc_id, start in enumerate(range(0, len(words), 11))
    }
    assert (
        find_leaks(
            corpus(spark, docs), benchmark(spark, (1, ORIGINAL_QUESTION))
        ).collect()
        == []
    )


def test_finds_leaks_in_sample_documents(spark, sample_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        item_id: normalize_text(text)
        for item_id, text in sorted(
            read_texts_by_id(spark, sample_dir, "benchmark").items()
        )
    }
    docs = {
        doc_id: normalize_text(text)
        for doc_id, text in sorted(read_texts_by_id(spark, sample_dir).items())
    }
    expected = [
        (doc_id, [item_id for item_id, item_text in items.items() if item_text in text])
        for doc_id, text in docs.items()
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )
    assert any(item_ids for _, item_ids in expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_documents(
            corpus(spark, {}), benchmark(spark, (1, ORIGINAL_QUESTION))
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_documents(corpus(spark, {1: ORIGINAL_QUESTION}), benchmark(spark))
    ) == [(1, False, [], 0.0, False)]
