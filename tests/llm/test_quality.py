"""Test both quality models on held-out documents, and the rule metrics against a reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_low_quality_text,
    labels,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from viewledger.llm import queries
from viewledger.llm.learning import (
    fit_sigmoid,
    fit_temperature,
    sample_labelled_documents,
    sigmoid,
)
from viewledger.llm.quality_classifier import fit_quality_classifier, score_quality
from viewledger.llm.quality_rules import fit_ngram_model, evaluate_documents
from viewledger.llm.random_indexing import pool_documents, fit_word_vectors
from viewledger.sources.tables import load_table

DOCS = {
    n: (
        generate_low_quality_text(60 + n % 90, n)
        if n % 4 == 0
        else generate_prose(60 + n % 90, n)
    )
    for n in range(400)
}
TRAINING_LABELS = [(n, int(n % 4 > 0)) for n in range(250)]
HELD_OUT_IDS = range(250, 400)
DOCS_WITH_LOW_QUALITY_TAIL = {
    1000: generate_prose(300, "good start") + " " + generate_low_quality_text(20_000, 0)
}


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    return load_table(spark, sample_dir, "labels").where(queries.is_held_out())


def test_sampling_respects_limit_and_drops_invalid_or_unmatched_labels(spark):
    labels_df = labels(
        spark,
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (9999, 1),
    )
    assert collect_sorted_rows(
        sample_labelled_documents(corpus(spark, DOCS), labels_df, 10), "doc_id", "label"
    ) == [(1, 1), (5, 0)]
    assert (
        sample_labelled_documents(
            corpus(spark, DOCS), labels(spark, *TRAINING_LABELS), 10
        ).count()
        == 10
    )


def test_calibration_recovers_true_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(
        np.column_stack([0 * logits, 3 * logits]), outcomes
    ) == pytest.approx(3, rel=0.06)
    assert fit_sigmoid(4 * logits + 8, outcomes) == pytest.approx((0.25, -2), rel=0.06)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = corpus(
        spark,
        DOCS | {-1: "our cat sleeps", -2: "our dog sleeps", -3: "seven ships sail"},
    )
    vectors = fit_word_vectors(docs_df, 1 << 16, 64)
    cat, dog, ships = pool_documents(["cat", "dog", "ships"], vectors)[:, :64]
    assert cat @ dog == pytest.approx(1, abs=1e-4) and cat @ ships < 0.6
    assert (fit_word_vectors(docs_df.repartition(5), 1 << 16, 64) == vectors).all()


def test_classifier_scores_full_text_of_held_out_and_edge_case_documents(spark):
    docs_df = create_dirty_docs_df(
        spark, DOCS | EDGE_CASE_TEXTS | DOCS_WITH_LOW_QUALITY_TAIL
    )
    scores = dict(
        collect_sorted_rows(
            score_quality(
                docs_df,
                fit_quality_classifier(docs_df, labels(spark, *TRAINING_LABELS)),
            )
        )
    )
    assert scores.keys() == (DOCS | EDGE_CASE_TEXTS | DOCS_WITH_LOW_QUALITY_TAIL).keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert [n for n in HELD_OUT_IDS if (scores[n] >= 0.5) != (n % 4 > 0)] == []
    assert scores[1000] < 0.5 < scores[2**63 - 1]
    assert scores[-1] == pytest.approx(scores[-5])


def test_classifier_accuracy_on_held_out_sample_labels(spark, sample_dir, held_out):
    scored_pdf = (
        queries.quality_scores(spark, sample_dir).join(held_out, "doc_id").toPandas()
    )
    assert scored_pdf.held_out.all() and len(scored_pdf) > 100
    assert (scored_pdf.predicted == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() >= 0.9
    assert ((scored_pdf.score - scored_pdf.quality) ** 2).mean() < 0.02
    assert queries.training_labels(spark, sample_dir).join(held_out, "doc_id").isEmpty()


def test_rule_metrics_match_reference_and_model_classifies_passing_documents(spark):
    unique_words = [f"w{n}" for n in range(60)]
    edge_cases = [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
        "a a a a\n\n \n \nb\nb\r\nb\nB\n<#*$%&|>\u00a0",
    ]
    docs = (
        DOCS
        | EDGE_CASE_TEXTS
        | DOCS_WITH_LOW_QUALITY_TAIL
        | dict(enumerate(edge_cases, 2000))
    )
    docs_df = create_dirty_docs_df(spark, docs)
    results = collect_sorted_rows(
        evaluate_documents(
            docs_df, fit_ngram_model(docs_df, labels(spark, *TRAINING_LABELS))
        )
    )

    assert [row[:7] for row in results] == [
        (n, *plain.measures(text)) for n, text in sorted(docs.items())
    ]
    failed_rules, is_kept = (
        {row[0]: row[col_index] for row in results} for col_index in (6, 7)
    )
    assert [failed_rules[n] for n in range(2000, 2004)] == [True, False, False, True]
    assert [n for n in HELD_OUT_IDS if is_kept[n] != (n % 4 > 0)] == []
    assert not is_kept[1000] and not any(is_kept[n] for n in docs if failed_rules[n])


def test_rules_on_held_out_sample_labels(spark, sample_dir, held_out):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        (n, *plain.measures(text))
        for n, text in sorted(read_texts_by_id(spark, sample_dir).items())
    ]
    assert [row[:7] for row in collect_sorted_rows(verdicts_df)] == expected
    scored_pdf = (
        verdicts_df.where(~F.col("base_failed")).join(held_out, "doc_id").toPandas()
    )
    assert (scored_pdf.kept == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() >= 0.9


def test_empty_labels_give_neutral_scores_and_empty_corpus_gives_no_rows(spark):
    docs_df = corpus(spark, {1: generate_prose(60, 1), 2: None})
    empty_df = corpus(spark, {})
    classifier = fit_quality_classifier(empty_df, labels(spark))
    model = fit_ngram_model(empty_df, labels(spark))
    assert collect_sorted_rows(score_quality(docs_df, classifier)) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert collect_sorted_rows(
        evaluate_documents(docs_df, model), "probability", "tier"
    ) == [(0.5, "doubtful"), (0.5, "rejected")]
    assert (
        score_quality(empty_df, classifier).collect()
        == evaluate_documents(empty_df, model).collect()
        == []
    )
