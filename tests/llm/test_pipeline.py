"""End-to-end tests of the corpus pipeline, from documents to sequences. The secret used here is fake."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_low_quality_text,
    generate_prose,
    create_dirty_docs_df,
)
from tests.rows import create_df
from viewledger.scratch import materialize

BENCHMARK_ITEM = generate_prose(30, "item")
CLEAN_DOCS = {n: generate_prose(80 + n, n) for n in range(150)}
LOW_QUALITY_DOCS = {n: generate_low_quality_text(n - 100, n) for n in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[7], 301: CLEAN_DOCS[100] + " and more"}
CONTAMINATED_DOCS = {
    400: f"{generate_prose(60, 400)} {BENCHMARK_ITEM} {generate_prose(60, 401)}"
}
SECRET = {
    500: f"{generate_prose(90, 500)} password = made-up-value {generate_prose(90, 501)}"
}
DOCS = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | SECRET
REDACTED_DOCS = {500: SECRET[500].replace("made-up-value", "[REDACTED]")}


def write_tables(spark, output_dir, docs_df, labels, items) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS] + [
        (None, 1),
        (500, None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        corpus(spark, DOCS),
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_affects_only_target_documents_and_preserves_schema(spark, data_dir):
    docs_df = create_dirty_docs_df(spark, DOCS | EDGE_CASE_TEXTS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    dtypes, expected, edge_cases = docs_df.dtypes, dict(DOCS), None
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES,
        (LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        expected = {n: text for n, text in expected.items() if n not in dropped} | (
            {} if dropped else REDACTED_DOCS
        )
        rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
        # The classifier determines which edge-case texts are kept. Later stages must leave those unchanged.
        edge_cases = (
            {n: EDGE_CASE_TEXTS[n] for n, _, _ in rows if n in EDGE_CASE_TEXTS}
            if edge_cases is None
            else edge_cases
        )
        assert docs_df.dtypes == dtypes
        assert rows == [
            (n, text, None if text is None else len(text))
            for n, text in sorted((expected | edge_cases).items())
        ]
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert collect_sorted_rows(packed_df.select("doc_id").distinct()) == [
        (n,) for n in sorted(expected | edge_cases)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_later_stages_preserve_edge_case_texts(spark, data_dir, stage):
    assert collect_sorted_rows(
        stage(spark, corpus(spark, EDGE_CASE_TEXTS), data_dir)
    ) == sorted(EDGE_CASE_TEXTS.items())


def test_sequences_contain_exactly_the_retained_documents(spark, data_dir):
    token_ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u2").tolist()
        )
    assert token_ids_by_doc == plain.token_ids(
        CLEAN_DOCS | REDACTED_DOCS, "byte_bpe_50k.json", 0
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, corpus(spark, {}), [], [])
        ).collect()
        == []
    )
