"""Queries that run the corpus operators on the ``documents``, ``labels`` and ``benchmark`` tables of a data directory.

Where an operator returns texts or token ids, these queries report sizes and digests so that runs can be compared.
"""

import zlib
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts
from viewledger.llm.decontamination import flag_documents
from viewledger.llm.jaccard import near_duplicate_groups
from viewledger.llm.licences import fit_licence_model, scan_licences
from viewledger.llm.packing import pack_sequences
from viewledger.llm.quality_classifier import fit_quality_classifier, score_quality
from viewledger.llm.quality_rules import fit_ngram_model, evaluate_documents
from viewledger.llm.repeats import remove_repeats
from viewledger.llm.secret_scan import GENERAL_RULES, RULES, find_secrets
from viewledger.llm.tasks import Batches, Columns, map_batches
from viewledger.llm.token_store import read_token_store, write_token_store
from viewledger.llm.tokens import Vocabulary, get_vocabulary_path
from viewledger.scratch import new_scratch_path
from viewledger.sources.tables import load_table


def is_held_out() -> Column:
    """Return a predicate for the third of the documents whose labels are held out of training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels of the documents that are not held out."""
    return (
        load_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level vocabulary for training sequences, with id 0 as the end-of-document token."""
    return Vocabulary(spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document's paragraphs."""
    docs = load_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the general rules' matches.

    Spans from general rules cover the whole match, so the span of an assignment starts at the variable name.
    """
    docs = load_table(spark, data_dir, "documents")
    general_kinds = [rule.kind for rule in GENERAL_RULES]
    rules = [replace(rule, whole_match=rule.kind in general_kinds) for rule in RULES]
    precedence = F.array_position(F.lit([rule.kind for rule in RULES]), F.col("kind"))
    span = F.struct(
        "start", precedence, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in general_kinds
    ]
    general_spans = concat_labels(
        F.when(F.col("kind").isin(general_kinds), span)
    ).alias("base")
    secrets_by_doc = (
        find_secrets(docs, rules)
        .groupBy("doc_id")
        .agg(*counts, general_spans, concat_labels(span).alias("spans"))
    )
    all_docs = (
        select_clean_texts(docs)
        .select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    digest = F.sha2("base", 256).alias("base_sha256")
    return all_docs.select(
        "doc_id", *(f"n_{kind}" for kind in general_kinds), digest, "spans"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and report each document's location and checksum."""
    vocabulary = Vocabulary(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=2)
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(load_table(spark, data_dir, "documents"), vocabulary, store_path)
    return _with_checksums(read_token_store(spark, store_path), vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, using a classifier trained without the held-out labels."""
    docs = load_table(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_quality_classifier(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristic rules and the n-gram model."""
    docs = load_table(spark, data_dir, "documents")
    return evaluate_documents(
        docs, fit_ngram_model(docs, training_labels(spark, data_dir))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and report per-document removal counts and a digest of what remains."""
    return remove_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its sequence id and checksum. A chunk fills its sequence, so offsets are 0."""
    vocabulary = packing_vocabulary(spark)
    chunks = _with_checksums(
        pack_sequences(load_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    offset = F.lit(0).cast("long").alias("offset")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_no",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching benchmark items."""
    return flag_documents(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def _with_checksums(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, computed over 32-bit ids so that it is independent of the storage width."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*df.drop("ids").dtypes, ("ids_crc32", "long")]
    )
    return map_batches(
        df, partial(_compute_checksums, id_type=f"<u{vocabulary.id_bytes}"), schema
    )


def _compute_checksums(batches: Batches, id_type: str) -> Iterator[Columns]:
    for batch in batches:
        checksums = [
            zlib.crc32(np.frombuffer(ids, id_type).astype("<u4"))
            for ids in batch["ids"].to_numpy(False)
        ]
        yield *batch.drop_columns("ids").columns, checksums
