"""Test encoding, the token store and sequence packing against full-text tokenization."""

from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.comparison import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from tests.rows import create_df
from viewledger.llm import queries
from viewledger.llm.packing import pack_sequences
from viewledger.llm.perfect_hash import PerfectHash
from viewledger.llm.token_store import TokenStore, read_token_store, write_token_store
from viewledger.llm.tokens import Vocabulary, encode_documents, get_vocabulary_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aB1'.é🎬ΣÀ \n\t\r\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301\x1c",
    "'s",
    "  ",
    "<|endoftext|>",
]
DOCS = {3 * n: generate_prose(n, n) for n in range(150)} | EDGE_CASE_TEXTS


def unpack_token_ids(ids: bytes, kind: str = "<u2") -> list[int]:
    return np.frombuffer(ids, kind).tolist()


@pytest.fixture(scope="module")
def vocabularies(spark):
    return {
        file: Vocabulary(spark, get_vocabulary_path(file), end_id=2)
        for file in (BYTES, WORDS)
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, vocabularies) -> Path:
    store_dir = tmp_path_factory.mktemp("tokens") / "odd name 100%"
    write_token_store(
        create_dirty_docs_df(spark, DOCS),
        vocabularies[WORDS],
        str(store_dir),
        shards=5,
        keys_per_part=40,
    )
    return store_dir


@pytest.mark.parametrize("file", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    contents=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    vocabularies, whole_tokenizers, file, contents
):
    batch = pa.record_batch({"doc_id": range(len(contents)), "text": contents})
    [(_, ids)] = vocabularies[file].encode([batch])
    expected = [
        [*whole_tokenizers[file].encode(text, add_special_tokens=False).ids, 2]
        for text in contents
    ]
    assert [unpack_token_ids(packed) for packed in ids.to_pylist()] == expected


@pytest.fixture(scope="module")
def whole_tokenizers():
    return {
        file: Tokenizer.from_file(get_vocabulary_path(file)) for file in (BYTES, WORDS)
    }


def test_encoding_supports_multiword_tokens_and_32_bit_ids(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "two words": 70_000}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    encoded_df = encode_documents(
        corpus(spark, {1: "two words"}),
        Vocabulary(spark, str(tmp_path / "phrases.json"), 1),
    )
    assert unpack_token_ids(encoded_df.first().ids, "<u4") == [70_000, 1]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count) * 3 - 70
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_store_returns_all_documents_at_expected_offsets(as_if_large, store):
    expected = plain.token_ids(DOCS, WORDS, 2)
    offsets = accumulate(map(len, expected.values()), initial=0)
    stored = [
        (*row[:3], unpack_token_ids(row[3]))
        for row in collect_sorted_rows(read_token_store(as_if_large, str(store)))
    ]
    assert stored == [
        (n, offset, len(ids), ids)
        for (n, ids), offset in zip(expected.items(), offsets)
    ]
    shards = sorted(store.glob("shards/*.ids"))
    assert len(shards) == 5
    assert unpack_token_ids(b"".join(map(Path.read_bytes, shards))) == sum(
        expected.values(), []
    )


def test_lookup_finds_stored_keys_and_rejects_missing_keys(spark, store):
    reader = TokenStore(store.as_uri())
    expected = plain.token_ids(DOCS, WORDS, 2)
    assert {doc_id: reader[doc_id].tolist() for doc_id in DOCS} == expected
    for missing_key in range(1, 450, 3):
        with pytest.raises(KeyError):
            reader[missing_key]
    keys_df = create_df(spark, [(6,), (6,), (7,), (None,), (-5,)], "doc_id long")
    assert collect_sorted_rows(
        read_token_store(spark, str(store), keys_df), "doc_id"
    ) == [(-5,), (6,)]


def test_store_ignores_failed_task_files_and_rejects_overwrite(
    spark, store, vocabularies
):
    # Simulate a partially written file left by a failed task.
    (store / "shards" / "000000-lost.keys").write_bytes(b"\3\0\0")
    assert read_token_store(spark, str(store)).count() == len(DOCS)
    with pytest.raises(FileExistsError):
        write_token_store(corpus(spark, {}), vocabularies[WORDS], str(store))


def test_packing_uses_power_of_two_lengths_and_preserves_all_tokens(
    as_if_large, vocabularies
):
    rows = pack_sequences(
        create_dirty_docs_df(as_if_large, DOCS),
        vocabularies[BYTES],
        max_length=64,
        batch_tokens=256,
    ).collect()
    expected = plain.token_ids(DOCS, BYTES, 2)
    by_document = groupby(
        sorted(rows, key=lambda row: (row.doc_id, row.start)), lambda row: row.doc_id
    )
    sequences = {doc_id: list(group) for doc_id, group in by_document}
    assert sequences.keys() == expected.keys()
    for doc_id, ids in expected.items():
        lengths = [64] * (len(ids) // 64) + [
            size for size in (32, 16, 8, 4, 2, 1) if len(ids) & size
        ]
        expected_sequences = [
            (start, n, len(ids), ids[start : start + n])
            for start, n in zip(accumulate(lengths, initial=0), lengths)
        ]
        assert [
            (row.start, row.length, row.doc_tokens, unpack_token_ids(row.ids))
            for row in sequences[doc_id]
        ] == expected_sequences

    rows.sort(key=lambda row: (-row.length, row.doc_id, row.start))
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    for length, bucket in groupby(rows, lambda row: row.length):
        batch_numbers = [row.batch_no for row in bucket]
        assert batch_numbers == [i * length // 256 for i in range(len(batch_numbers))]


def test_sample_documents_match_reference(spark, tiny_dir):
    docs = read_texts_by_id(spark, tiny_dir)
    expected = plain.token_ids(docs, WORDS, 2)
    stored = collect_sorted_rows(queries.stored_tokens(spark, tiny_dir).drop("start"))
    assert stored == [
        (doc_id, len(ids), plain.crc32(ids)) for doc_id, ids in expected.items()
    ]

    expected, sequences = (
        plain.token_ids(docs, BYTES, 0),
        queries.packed_pieces(spark, tiny_dir).collect(),
    )
    assert sum(row.length for row in sequences) == sum(map(len, expected.values()))
    assert all(
        row.ids_crc32 == plain.crc32(expected[row.doc_id][row.start :][: row.length])
        for row in sequences
    )


def test_empty_corpus(spark, tmp_path, vocabularies):
    write_token_store(corpus(spark, {}), vocabularies[WORDS], str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(KeyError):
        TokenStore(tmp_path.as_uri())[0]
    assert pack_sequences(corpus(spark, {}), vocabularies[BYTES]).collect() == []
