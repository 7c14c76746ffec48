"""Detect and redact credentials using only built-in Spark expressions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with no required
trigram, such as one matching a run of hexadecimal digits, falls back to a full scan.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.corpus import (
    quoted_columns,
    join_to_corpus,
    deduplicate_by_id,
    select_clean_texts,
)
from viewledger.llm.trigrams import (
    MATCH_ALL,
    build_trigram_index,
    search_index,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match, if it has at least ``min_length``
    characters. The group must end where the match ends, so put any trailing context in a lookahead. With
    ``whole_match``, the length check still applies to the group, but the reported span covers the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


# Generic secret patterns, followed by the documented prefixes of some common credentials.
GENERAL_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *GENERAL_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 1, 4),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, and ``start`` and exclusive ``end`` in zero-based code points.

    ``index`` is a precomputed, full trigram index of the same documents. If omitted, an index is built for only the
    trigrams that the rules query. Secrets of different kinds may overlap. Null and empty texts produce no rows. Rows
    with a null id are dropped and the rest are deduplicated by id.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give one or more rules, each of its own kind")
    corpus, match_dfs = select_clean_texts(docs), []
    if unindexed_rules := [rule for rule in rules if queries[rule.kind] == MATCH_ALL]:
        matching_kinds = F.array_compact(
            F.array(
                *(
                    F.when(F.col("text").rlike(rule.pattern), rule.kind)
                    for rule in unindexed_rules
                )
            )
        )
        match_dfs.append(
            _verify_candidates(
                corpus.withColumn("names", matching_kinds), unindexed_rules
            )
        )
    if indexed_rules := [rule for rule in rules if rule not in unindexed_rules]:
        index_queries = {rule.kind: queries[rule.kind] for rule in indexed_rules}
        if index is None:
            index = build_trigram_index(
                corpus,
                set().union(*(query.trigrams() for query in index_queries.values())),
            )
        match_dfs.append(
            _verify_candidates(
                join_to_corpus(corpus, search_index(index, index_queries), "inner"),
                indexed_rules,
            )
        )

    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    secrets = (
        reduce(DataFrame.union, match_dfs).withColumn("end", end).where("long_enough")
    )
    return secrets.select(
        "doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``replacement``, merging overlapping or adjacent spans.

    Returns one row per document, with all its columns. Null texts and texts without secrets are unchanged.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    secrets = find_secrets(docs, rules).withColumn(
        "reached", F.max("end").over(preceding_rows)
    )
    is_span_start = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    gap = F.struct(
        F.coalesce("reached", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    gaps = F.sort_array(F.collect_list(F.when(is_span_start, gap))).alias("gaps")
    # Use a name longer than any input column name to avoid a collision.
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    gaps_by_doc = secrets.groupBy("doc_id").agg(
        F.struct(gaps, F.max("end").alias("rest")).alias(temp_col)
    )

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        segments = F.transform(
            F.col(temp_col)["gaps"], lambda gap: slice_text(gap["start"], gap["end"])
        )
        return F.array_join(
            F.array_append(
                segments, slice_text(F.col(temp_col)["rest"], F.size(characters))
            ),
            replacement,
        )

    # Build the character array once and slice it, so the cost is linear in text length for any number of spans.
    redacted = F.transform(F.array(F.split(F.make_valid_utf8("text"), "")), redact)[0]
    text = F.when(F.col(temp_col).isNull(), F.col("text")).otherwise(redacted)
    return (
        join_to_corpus(deduplicate_by_id(docs), gaps_by_doc, "left")
        .withColumn("text", text)
        .select(*quoted_columns(docs))
    )


def _verify_candidates(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply the rules listed in each document's ``names`` column.

    ``advance`` is the number of characters from the end of the rule's previous match to the end of the current one.
    """
    matches = [
        F.when(F.array_contains("names", rule.kind), _extract_matches(rule))
        for rule in rules
    ]
    return candidates.select(
        "doc_id", F.inline(F.flatten(F.array_compact(F.array(*matches))))
    )


def _extract_matches(rule: SecretRule) -> Column:
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    return F.transform(
        matches,
        lambda match, i: F.struct(
            F.lit(rule.kind).alias("kind"),
            i.alias("number"),
            (F.length(match["before"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(match["secret"]) >= rule.min_length).alias("long_enough"),
        ),
    )
