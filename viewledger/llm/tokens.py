"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from viewledger.llm.corpus import select_clean_texts
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_bytes_and_offsets,
    slice_batches,
)

_SLICE_BYTES = 8 << 20
_PIECES_PER_BATCH = 512
_MAX_CACHE_BYTES = 64 << 20

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Punctuation that is tokenized separately from the preceding letters.
_CLOSING_PUNCTUATION = b"!#$%&)*,.:;?"
# Per-word encoding is enabled only if it matches full-text encoding on this text plus the tokenizer's added tokens.
_PROBE_TEXT = "It's  one of the\tmany,\n\n odd.\nÉté  \r\n1 234 000 in a New York   ΟΔΟΣ e ́!\n'll end. "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition, read on the driver and broadcast to executors, and its end-of-document token id.

    Token ids are little-endian unsigned integers of ``id_bytes`` bytes: two if all ids fit, otherwise four. Special
    token strings in the input are encoded as their special ids unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._specials_as_text = specials_as_text
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's ``doc_id`` and packed ids, with the end-of-document token appended. Runs on executors."""
        encoder = _get_encoder(
            self._definition.value, self.id_bytes, self._specials_as_text
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield batch["doc_id"], pc.binary_join_element_wise(
                encoder.encode(batch["text"]), self._end, b""
            )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document in full and return its ``doc_id`` and packed ``ids``.

    A null or empty text produces just the end-of-document token.
    """
    return map_batches(
        select_clean_texts(docs), vocabulary.encode, "doc_id long, ids binary"
    )


class _Encoder:
    """Encoder that caches token ids per distinct word, since most tokenizers never merge across a trailing space."""

    def __init__(self, tokenizer_json: str, id_bytes: int, specials_as_text: bool):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._id_bytes = id_bytes
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                " ".join(
                    [
                        _PROBE_TEXT,
                        *(f"a{chr(code)}b" for code in _CLOSING_PUNCTUATION),
                        *added_tokens,
                        "end",
                    ]
                )
            ]
        )
        self._word_by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._encode_words(texts)
            if self._word_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.from_numpy_dtype(f"<u{self._id_bytes}"))
        id_arrays = [pa.array([], list_type)]
        for start in range(0, len(texts), _PIECES_PER_BATCH):
            batch = (
                texts.slice(start, _PIECES_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        ids = pa.concat_arrays(id_arrays)
        return _array_from_offsets(
            ids.values.to_numpy(), ids.offsets.to_numpy() * self._id_bytes, pa.binary()
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Encode per word, splitting and reassembling texts in small chunks but looking up all words in one pass."""
        word_chunks, chunk_offsets = zip(
            *(
                _split_words(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            )
        )
        words = pa.concat_arrays(word_chunks).dictionary_encode()
        ids_by_word = self._recall(words.dictionary)
        encoded_chunks = []
        position = 0
        for chunk, word_offsets in zip(word_chunks, chunk_offsets):
            ids, byte_offsets = get_bytes_and_offsets(
                ids_by_word.take(words.indices.slice(position, len(chunk)))
            )
            encoded_chunks.append(
                _array_from_offsets(ids, byte_offsets[word_offsets], pa.binary())
            )
            position += len(chunk)
        return pa.concat_arrays(encoded_chunks)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct ``words``, encoding and caching any cache misses.

        A full cache evicts its newer half, since common words tend to be seen first.
        """
        while self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_batches(
            [
                self._known,
                pa.record_batch(
                    {"word": new_words, "ids": self._encode_whole(new_words)}
                ),
            ]
        )
        return self._known["ids"].take(cache_indices)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and per-text offsets: each text's first word index, then the total word count."""
    data, text_offsets = get_bytes_and_offsets(texts)
    word_boundaries = _find_word_boundaries(data, text_offsets)
    return _array_from_offsets(data, word_boundaries, pa.string()), np.searchsorted(
        word_boundaries, text_offsets
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at ``text_offsets``, before a space or newline that follows a character known not to be whitespace,
    and before closing punctuation that follows an ASCII letter.
    """
    candidates = np.flatnonzero(data[1:] <= max(_CLOSING_PUNCTUATION)) + 1
    current = data[candidates]
    previous = data[candidates - 1]
    after_non_space = (previous > 0x20) & ~(
        (previous >= 0x80) & np.isin(data[candidates - 2], _WIDE_SPACE_BYTES)
    )
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = after_non_space & (
        (current == 0x20) | (current == 0x0A)
    ) | after_letter & np.isin(current, list(_CLOSING_PUNCTUATION))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
