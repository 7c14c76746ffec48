"""Test Python worker memory usage during and after corpus processing."""

import os
import re
import tracemalloc
from collections import Counter, deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import generate_prose
from viewledger.llm import shingles, tasks
from viewledger.llm.tokens import Vocabulary, get_vocabulary_path

MB = 1 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_peak_bytes(results: Iterable) -> int:
    """Return the peak bytes allocated by Python and numpy while consuming ``results``."""
    tracemalloc.start()
    try:
        deque(results, maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def batch() -> pa.RecordBatch:
    """Build about 7 MB of synthetic prose, including duplicate and empty texts."""
    texts = [generate_prose(1000, n % 900) if n % 50 else "" for n in range(1000)]
    return pa.record_batch({"doc_id": range(len(texts)), "text": texts})


@pytest.mark.parametrize("grouped", [False, True])
def test_worker_releases_freed_memory_after_task(spark, grouped):
    def get_rss_bytes(pid: int) -> int:
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def allocate_memory(_):
        blocks = [bytearray(b"x") * 50_000 for _ in range(4000)]
        # As with a cached table, a few blocks outlive the task and keep the heap from shrinking by itself.
        retained_blocks.extend(blocks[99::100])
        return [os.getpid()], [get_rss_bytes(os.getpid())]

    retained_blocks = []
    schema = "pid long, busy long"
    df = spark.range(1, numPartitions=1).selectExpr(
        "id", f"repeat(string(id), {2 * MB}) AS text"
    )
    if grouped:
        [worker] = tasks.map_groups(df, "id", allocate_memory, schema).collect()
    else:
        [worker] = tasks.map_batches(
            df, lambda batches: map(allocate_memory, batches), schema
        ).collect()
    assert get_rss_bytes(worker.pid) < worker.busy - 150 * MB


def test_small_batch_settings_limit_arrow_batch_size(spark):
    docs_df = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes_df = tasks.map_batches(
        docs_df,
        lambda batches: (([len(b)], [b.nbytes]) for b in batches),
        "rows long, bytes long",
    )
    with tasks.small_batch_settings(spark):
        row_count, max_bytes = sizes_df.selectExpr("sum(rows)", "max(bytes)").first()
    assert row_count == 3000
    assert max_bytes < 9 * MB
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_small_batch_settings_preserve_existing_session_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    with tasks.small_batch_settings(session):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"


def test_emit_term_counts_has_bounded_peak_memory(batch):
    assert (
        measure_peak_bytes(shingles._emit_term_counts([batch], width=5, bucket_bits=7))
        < 4 * batch.nbytes
    )


def test_emits_one_message_per_bucket_with_all_term_counts(batch):
    messages = [
        row
        for columns in shingles._emit_term_counts([batch], width=5, bucket_bits=7)
        for row in zip(*columns)
    ]
    assert sorted(bucket for bucket, _, _ in messages) == list(range(-1, 128))
    term_counts = {}
    for bucket, _, payload in messages:
        if bucket >= 0:
            terms, _, doc_counts = shingles._unpack(
                [payload], shingles._TERM_COUNT_DTYPES
            )
            term_counts |= {
                bucket << 32 | term: count
                for term, count in zip(terms.tolist(), doc_counts.tolist())
            }
    assert term_counts == Counter(
        (
            np.concatenate(shingles.compute_shingle_sets(batch["text"].to_pylist(), 5))
            >> 25
        ).tolist()
    )


def test_encoding_matches_reference_with_bounded_peak_memory(spark, batch):
    vocabulary = Vocabulary(spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    [(_, ids)] = vocabulary.encode([batch])
    expected = plain.token_ids(
        dict(enumerate(batch["text"].to_pylist())), "byte_bpe_50k.json", 0
    )
    assert [
        np.frombuffer(packed, "<u2").tolist() for packed in ids.to_pylist()
    ] == list(expected.values())
    assert measure_peak_bytes(vocabulary.encode([batch])) < 2 * batch.nbytes
