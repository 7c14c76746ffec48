"""Build a trigram inverted index and search it with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Text is lowercased before indexing, so one
index supports patterns in any case. Each posting is a bitmap over 64 consecutive document ids, and intersections and
unions use bitwise operations. Indexing and search use only native Spark expressions.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Track a pattern's exact set of matching strings only up to this size.
_MAX_EXACT_STRINGS = 16
_CHUNK_BYTES = 2048
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over ``terms`` (trigrams or subqueries): AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: frozenset["TrigramQuery | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that ``pattern`` can match, or ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed with Python's regex parser, so it must use only syntax common to Python and Java.
    """
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def build_trigram_index(
    corpus: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings with ``trigram``, ``block`` and a ``members`` bitmap, optionally limited to ``trigrams``.

    A trigram is a three-byte sequence of valid UTF-8. The full index can be persisted and reused for any pattern.
    """

    def split_into_chunks(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content) - 2, F.lit(_CHUNK_BYTES))
        return F.when(
            F.length(content) > 2,
            F.transform(
                starts, lambda start: F.substring(content, start, _CHUNK_BYTES + 2)
            ),
        )

    # Cast to binary because slicing by byte offset takes constant time, unlike slicing by character offset.
    chunks = F.flatten(
        F.transform(F.array(F.lower("text").cast("binary")), split_into_chunks)
    )
    doc_id = F.col("doc_id").cast("long")
    trigram = F.col("trigram")
    doc_bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return (
        corpus.select(
            F.shiftright(doc_id, 6).alias("block"),
            doc_bitmask.alias("member"),
            F.explode(chunks).alias("chunk"),
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("chunk") - 2)))
        .withColumn("trigram", F.substring("chunk", F.col("place"), 3).cast("string"))
        .where(
            F.is_valid_utf8(trigram)
            if trigrams is None
            else trigram.isin(sorted(trigrams))
        )
        .groupBy("trigram", "block")
        .agg(F.bit_or("member").alias("members"))
    )


def search_index(index_df: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each matching ``doc_id`` with the ``names`` of the queries it satisfies. No query may be ``MATCH_ALL``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
        "postings"
    )
    blocks_df = (
        index_df.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    query_bitmaps = [
        F.struct(F.lit(name).alias("name"), _build_match_bitmap(query).alias("members"))
        for name, query in queries.items()
    ]
    matched_blocks_df = blocks_df.select(
        "block", F.inline(F.array(*query_bitmaps))
    ).where(F.col("members") != 0)
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("members", bit) == 1
    )
    matched_docs_df = matched_blocks_df.withColumn("bit", F.explode(set_bits))
    doc_id = (F.shiftleft("block", 6) + F.col("bit")).alias("doc_id")
    return matched_docs_df.groupBy(doc_id).agg(F.collect_list("name").alias("names"))


def _build_match_bitmap(term: TrigramQuery | str) -> Column:
    if isinstance(term, str):
        return F.coalesce(F.try_element_at("postings", F.lit(term)), F.lit(0))
    return reduce(
        lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b),
        map(_build_match_bitmap, term.terms),
    )


# Analysis result for a subpattern: the exact set of strings it matches, or a query that every match satisfies.
_MatchInfo = set[str] | TrigramQuery


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    term_sets = (
        term.terms if isinstance(term, TrigramQuery) and term.needs_all else {term}
        for term in terms
    )
    return TrigramQuery(True, frozenset().union(*term_sets))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact strings of consecutive nodes, flushing to a query when the set is unknown or too large."""
    queries, exact_strings = [], {""}
    for match_info in (part for node in nodes for part in _parts(*node)):
        if isinstance(match_info, TrigramQuery):
            queries += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            queries.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, match_info)
            }
    return _all_of([*queries, _as_query(exact_strings)]) if queries else exact_strings


def _parts(opcode, operand) -> list[_MatchInfo]:
    """Return the match info that one parsed regex node contributes to its sequence."""
    if opcode is syntax.LITERAL:
        return [_characters([(opcode, operand)])]
    if opcode is syntax.IN:
        return [_characters(operand)]
    if opcode is syntax.SUBPATTERN:
        return [part for node in operand[-1] for part in _parts(*node)]
    if opcode is syntax.BRANCH:
        return [
            _merge_alternatives([_analyze_sequence(branch) for branch in operand[1]])
        ]
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = operand
        body_info = _analyze_sequence(body)
        if (min_repeats, max_repeats) == (0, 1):
            return [_merge_alternatives([body_info, {""}])]
        required = [body_info] * min(min_repeats, 3)
        return (
            required
            if min_repeats == max_repeats <= 3
            else [*required, MATCH_ALL, *required]
        )
    return [] if opcode in _ZERO_WIDTH else [MATCH_ALL]


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _characters(members: list[tuple]) -> _MatchInfo:
    """Expand a small ASCII character class to its lowercase characters. Return ``MATCH_ALL`` for any other class."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        (operand, operand) if opcode is syntax.LITERAL else operand
        for opcode, operand in members
    ]
    if max(last for _, last in ranges) > 0x7F:
        return MATCH_ALL
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL
