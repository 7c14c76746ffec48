"""Training corpus pipeline: quality filtering, deduplication, decontamination, secret redaction and sequence packing.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names, and return one row per ``doc_id``: rows with a null ID are
dropped, and duplicate IDs resolve to the row with the lexicographically greatest text. Null text is evaluated as
an empty string, text is processed without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.decontamination import drop_contaminated
from viewledger.llm.jaccard import drop_near_duplicates
from viewledger.llm.packing import pack_sequences
from viewledger.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_classifier,
)
from viewledger.llm.queries import packing_vocabulary, training_labels
from viewledger.llm.secret_scan import redact_secrets
from viewledger.scratch import materialize
from viewledger.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no training labels."""
    return drop_low_quality_documents(
        docs, fit_quality_classifier(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID per group. Texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item, either verbatim or with different numbers, names or units."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents. If ``n_chars`` is present, recompute it for non-null text."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID sequences with power-of-two lengths up to 1024."""
    return pack_sequences(docs, packing_vocabulary(spark))


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
