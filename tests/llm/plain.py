"""Brute-force reference implementations of the exact operators, over a dict of texts keyed by document ID."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import groupby

from tokenizers import Tokenizer

from viewledger.llm.tokens import get_vocabulary_path

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SECRET_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_groups(docs: dict, width: int = 5, percent: int = 80) -> list[tuple]:
    """Return (doc ID, shingle count, smallest ID in the connected component, degree) for each document."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    inverted_index, neighbours = defaultdict(list), {}
    for doc_id, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    for doc_id, shingle_set in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingle_set
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbours[doc_id] = [
            other_id
            for other_id, n in overlaps.items()
            if 100 * n >= percent * (len(shingle_set) + len(shingle_sets[other_id]) - n)
        ]
    component_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbours[doc_id]),
        )
        for doc_id in sorted(shingle_sets)
    ]


def without_repeats(docs: dict, window: int = 200) -> list[tuple]:
    """Remove duplicate substrings and return (doc ID, original byte length, removed spans, remaining bytes) rows."""
    encoded_docs = {
        doc_id: (text or "").encode() for doc_id, text in sorted(docs.items())
    }
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded_docs.values()
        for i in range(len(data) - window + 1)
    )
    rows = []
    for doc_id, data in encoded_docs.items():
        spans = []
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + window)
                )
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                b"".join(
                    data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                ),
            )
        )
    return rows


def find_general_secrets(text: str | None, whole_match: bool = False) -> list[tuple]:
    """Return (kind, start, end) for each secret, sorted by start offset and then by rule order."""
    findings = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(_SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def redact_text(text: str, marker: str) -> str:
    secret_offsets = {
        offset
        for _, start, end in find_general_secrets(text)
        for offset in range(start, end)
    }
    segments = groupby(enumerate(text), lambda pair: pair[0] in secret_offsets)
    return "".join(
        marker if is_secret else "".join(char for _, char in pairs)
        for is_secret, pairs in segments
    )


def measures(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated trigrams, plus a failure flag."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def token_ids(docs: dict, vocabulary_file: str, eos_id: int) -> dict:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_file))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in docs.values()], add_special_tokens=False
    )
    return dict(
        sorted(
            (doc_id, [*encoding.ids, eos_id])
            for doc_id, encoding in zip(docs, encodings)
        )
    )


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
