"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

_SYLLABLES = "ba ko mi ru sen tal vo we zi né ßu ña".split()
_STOP_WORDS = "the of and to in".split()
# Names that collide with the operators' internal columns.
_CONFLICTING_COLUMNS = "score label count start end length ids kind names cell digest row keys _ a.b".split()


def generate_prose(num_words: int, seed: object) -> str:
    """Generate sentences of synthetic words. Outputs with the same seed share a prefix."""
    rng = random.Random(str(seed))
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def generate_low_quality_text(num_words: int, seed: int) -> str:
    """Generate noisy prose with hash symbols, uppercase exclamations or pipe separators, depending on the seed."""
    add_noise = [
        lambda word: word + "###",
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
    ][seed % 3]
    return " ".join(map(add_noise, generate_prose(num_words, seed).split()))


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -5: "",
    -4: " \t\r\n\v\f ",
    -3: "🎬 İ\0\u00a0e\u0301 \u2028",
    -2: "x" * 3000,
    -1: None,
    2**63 - 1: generate_prose(90_000, "very long"),
}


def corpus(spark: SparkSession, docs: dict) -> DataFrame:
    """Create a DataFrame with only ``doc_id`` and ``text`` columns."""
    return create_df(spark, list(docs.items()), "doc_id long, text string")


def create_dirty_docs_df(spark: SparkSession, docs: dict) -> DataFrame:
    """Create a DataFrame from ``docs``, adding null IDs, duplicate rows, duplicate IDs and conflicting column names."""
    sample_docs = [(doc_id, text) for doc_id, text in docs.items() if text][:3]
    dirty_rows = [
        (None, None),
        *((None, text) for _, text in sample_docs),
        *sample_docs,
        *((doc_id, text[:-1]) for doc_id, text in sample_docs),
    ]
    df = create_df(spark, [*dirty_rows, *docs.items()], "doc_id long, text string")
    return df.withColumns(
        {
            name: F.create_map(F.lit("k"), F.lit(None).cast("int"))
            for name in _CONFLICTING_COLUMNS
        }
    )


def labels(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, "doc_id long, label int")


def read_texts_by_id(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> dict:
    return {
        row[0]: row.text
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    }
