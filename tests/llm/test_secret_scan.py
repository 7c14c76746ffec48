"""Test the trigram index and secret scan against plain regular expressions.

All credentials here are fake and grant no access.
"""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_prose,
    read_texts_by_id,
    create_dirty_docs_df,
)
from viewledger.llm import queries
from viewledger.llm.secret_scan import (
    GENERAL_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)
from viewledger.llm.trigrams import (
    MATCH_ALL,
    build_trigram_index,
    search_index,
    build_trigram_query,
)

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "to\u212aen",
        "apikey",
        "API_KEY",
        "AKIA",
        "ABCDEFGH01234567",
    ),
    *(
        "0123456789ab",
        "abcde",
        "x",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "🎬",
        "İ",
    ),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "bca", "[ab]", "[^a]", ".", r"\b", "é", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.tuples(inner, inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: "(%s|%s)" % pair),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
    ),
    max_leaves=6,
)


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.fixture(scope="module")
def strewn() -> dict:
    rng = random.Random(0)
    docs = {7 * n: "".join(rng.choices(FRAGMENTS, k=40)) for n in range(600)}
    docs |= {-100 - n: " " * n + "token=abcdef" for n in range(2040, 2052)}
    return (
        docs
        | EDGE_CASE_TEXTS
        | {1: "token: token: abcdefg", 2: "é token=abcdef " * 20_000}
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from([*"abCé ", "abc", "bca"]), max_size=8).map("".join),
        max_size=20,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in texts
        for match in re.finditer(pattern, text)
    )


def test_only_hex_rule_has_no_required_trigram():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").terms == {"aki", "kia"}


def test_index_returns_exactly_the_documents_matching_a_query(spark):
    docs = {
        -65: "TOKEN",
        -1: "tok oke ken",
        0: "toke",
        63: "api_key é",
        64: "akia token",
        2**62: "xakiax",
        5: "to",
    }
    queries_by_kind = {
        rule.kind: build_trigram_query(rule.pattern) for rule in GENERAL_RULES[:2]
    }
    candidates = search_index(
        build_trigram_index(corpus(spark, docs)), queries_by_kind
    ).collect()
    expected = {
        n: {
            kind
            for kind, query in queries_by_kind.items()
            if matches_query(query, text)
        }
        for n, text in docs.items()
    }
    assert {n: set(names) for n, names in candidates} == {
        n: kinds for n, kinds in expected.items() if kinds
    }


def test_spans_match_full_scan_without_python_udfs(as_if_large, strewn):
    secrets_df = find_secrets(create_dirty_docs_df(as_if_large, strewn), GENERAL_RULES)
    expected = sorted(
        (n, *span)
        for n, text in strewn.items()
        for span in plain.find_general_secrets(text)
    )
    assert collect_sorted_rows(secrets_df) == expected
    assert {kind for _, kind, _, _ in expected} == {"assign", "access", "hex"}
    assert not re.search(
        "EvalPython|InPandas|InArrow",
        secrets_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_finds_additional_secret_types_with_prebuilt_index(spark):
    examples = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 16,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "private_key": "-----BEGIN PRIVATE KEY-----\nXXXX\n-----END PRIVATE KEY-----",
    }
    text = " é ".join([*examples.values(), "https://user:made-up@example.com"])
    docs_df = corpus(spark, {1: text, 2: generate_prose(100, 2)})
    spans = collect_sorted_rows(
        find_secrets(docs_df, index=build_trigram_index(docs_df))
    )
    assert {kind: text[start:end] for _, kind, start, end in spans} == examples | {
        "url_password": "made-up"
    }


def test_redaction_replaces_exactly_the_secrets(spark, strewn):
    docs_df = create_dirty_docs_df(spark, strewn)
    redacted_df = redact_secrets(docs_df, GENERAL_RULES, "[GONE]")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (n, text and plain.redact_text(text, "[GONE]"))
        for n, text in sorted(strewn.items())
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected


def test_sample_documents_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(read_texts_by_id(spark, sample_dir).items()):
        spans = plain.find_general_secrets(text, whole_match=True)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [kind for kind, _, _ in spans]
        expected.append(
            (
                doc_id,
                *map(kinds.count, ("assign", "access", "hex")),
                plain.sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(queries.secret_spans(spark, sample_dir)) == expected


def test_assignment_span_includes_name_but_detection_depends_on_value(spark, tmp_path):
    docs = {1: "é token = '" + "a" * 24 + "'", 2: "password=abcde"}
    corpus(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:35,hex:11:35"
    expected = [
        (1, 1, 0, 1, plain.sha256(serialized_spans), serialized_spans),
        (2, 0, 0, 0, plain.sha256(""), ""),
    ]
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == expected


def test_empty_corpus(spark):
    assert (
        find_secrets(corpus(spark, {})).collect()
        == redact_secrets(corpus(spark, {})).collect()
        == []
    )
