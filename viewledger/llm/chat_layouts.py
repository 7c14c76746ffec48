"""Normalize chat records in various JSON layouts to canonical turns, using only built-in Spark expressions.

A record's fingerprint is the hash of its sorted field paths, such as ``messages[].role``. Each layout declares
the paths of its roles and texts, which determine its possible fingerprints, and a record is converted by the
layout that matches its fingerprint. Fields that no layout reads, such as metadata, are excluded from the hash
so they do not affect matching.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """Field mapping for one turn. The role is fixed, or read from ``role_from`` and mapped through ``aliases``.

    The text is the non-empty strings at the ``text_from`` paths, joined by a blank line. Paths use dot
    notation, and a ``[]`` suffix selects every element of an array field.
    """

    text_from: tuple[str, ...]
    role: str = ""
    role_from: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths that the turn reads."""
        return [*self.text_from, *filter(None, [self.role_from])]

    def read(self, value: Column, optional_paths: Sequence[str]) -> Column:
        """Return the turn as a one-element array, or an empty array if it has only optional fields and no text."""
        parts = F.concat(*(_extract_strings(value, path) for path in self.text_from))
        text = F.array_join(F.array_remove(parts, ""), "\n\n")
        role = (
            F.array_join(_extract_strings(value, self.role_from), "")
            if self.role_from
            else F.lit(self.role)
        )
        if self.aliases:
            role = F.coalesce(F.try_element_at(_literal_map(self.aliases), role), role)
        turns = F.array(F.struct(role.alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if set(self.paths()) <= set(optional_paths)
            else turns
        )


@dataclass(frozen=True)
class RepeatedTurns:
    """Field mapping that reads ``turns`` from each element of the array at ``path``, using element-relative paths."""

    path: str
    turns: tuple[Turn, ...]

    def paths(self) -> list[str]:
        """Return the field paths that the turns read, relative to the record root."""
        return [f"{self.path}[].{path}" for turn in self.turns for path in turn.paths()]

    def read(self, value: Column, optional_paths: Sequence[str]) -> Column:
        """Return the turns of all array elements, in order."""
        subpaths = [
            path.removeprefix(f"{self.path}[].")
            for path in optional_paths
            if path.startswith(f"{self.path}[].")
        ]

        def read_element(element: Column) -> Column:
            return F.concat(*(turn.read(element, subpaths) for turn in self.turns))

        return F.flatten(
            F.transform(_extract_array(value, f"$.{self.path}"), read_element)
        )


@dataclass(frozen=True)
class Layout:
    """A named sequence of turn mappings. Every path they read is required unless listed in ``optional``."""

    name: str
    parts: tuple[Turn | RepeatedTurns, ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield each set of field paths that a record with this layout can have."""
        paths = frozenset(path for part in self.parts for path in part.paths())
        for count in range(len(self.optional) + 1):
            yield from (
                paths - set(omitted) for omitted in combinations(self.optional, count)
            )


_SYSTEM_TURN = Turn(("system",), "system")
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
_PROMPT_RESPONSE_TURNS = (Turn(("prompt",), "user"), Turn(("response",), "assistant"))

# Field mappings for common instruction and chat dataset layouts.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            RepeatedTurns("messages", (Turn(("content",), role_from="role"),)),
        ),
        ("system",),
    ),
    Layout(
        "message_parts",
        (
            _SYSTEM_TURN,
            RepeatedTurns(
                "messages", (Turn(("content", "content[].text"), role_from="role"),)
            ),
        ),
        ("system", "messages[].content"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            RepeatedTurns(
                "conversations",
                (Turn(("value",), role_from="from", aliases=_ROLE_ALIASES),),
            ),
        ),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn(("instruction", "input"), "user"),
            Turn(("output",), "assistant"),
        ),
        ("system", "input"),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn(("prompt",), "user"), Turn(("completion",), "assistant")),
        ("system",),
    ),
    Layout("exchange", (_SYSTEM_TURN, *_PROMPT_RESPONSE_TURNS), ("system",)),
    Layout(
        "exchange_with_history",
        (
            _SYSTEM_TURN,
            RepeatedTurns("history", _PROMPT_RESPONSE_TURNS),
            *_PROMPT_RESPONSE_TURNS,
        ),
        ("system",),
    ),
)


def normalize_turns(
    records_df: DataFrame, keys: Sequence[str], layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each record's JSON ``payload`` and return ``keys``, ``fingerprint``, ``layout`` and ``turns``.

    Returns one row per record, including duplicates, and ignores other columns. Null roles and texts become empty
    strings. If the payload is null, is invalid JSON or matches no layout, ``layout`` and ``turns`` are null and the
    fingerprint covers all its paths, so counting by fingerprint shows which layouts are worth adding.
    """
    layout_by_shape = {}
    for layout in layouts:
        for shape in layout.shapes():
            if layout_by_shape.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_by_shape[shape]} and {layout.name} cannot be told apart"
                )
    known_paths = sorted(set().union(*layout_by_shape))
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_by_fingerprint = _literal_map(
        {_fingerprint_paths(shape): name for shape, name in layout_by_shape.items()}
    )

    parsed_df = records_df.select(
        F.struct(*keys).alias("keys"), F.try_parse_json("payload").alias("value")
    )
    paths = F.transform(
        _leaf_paths(F.col("value"), max_depth), lambda path: F.substr(path, F.lit(2))
    )
    paths_df = parsed_df.withColumn("paths", F.sort_array(F.array_distinct(paths)))
    hashed_df = paths_df.withColumn(
        "fingerprint",
        _fingerprint_column(F.array_intersect("paths", F.lit(known_paths))),
    )
    classified_df = hashed_df.withColumn(
        "layout", F.try_element_at(layout_by_fingerprint, F.col("fingerprint"))
    )

    def extract_turns(layout: Layout) -> Column:
        turns = F.concat(
            *(part.read(F.col("value"), layout.optional) for part in layout.parts)
        )
        return F.when(F.col("layout") == layout.name, turns)

    fingerprint = F.when(
        F.col("layout").isNull(), _fingerprint_column(F.col("paths"))
    ).otherwise(F.col("fingerprint"))
    turns = F.coalesce(*map(extract_turns, layouts)).cast(TURNS_SCHEMA)
    return classified_df.select(
        "keys.*", fingerprint.alias("fingerprint"), "layout", turns.alias("turns")
    )


def _fingerprint_column(sorted_paths: Column) -> Column:
    return F.sha2(F.array_join(sorted_paths, "\n"), 256)


def _fingerprint_paths(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _leaf_paths(value: Column, depth: int) -> Column:
    """Return the leaf paths of a JSON value as ``.field`` and ``[]`` segments, up to ``depth`` levels deep."""
    empty_path = F.array(F.lit(""))
    if not depth:
        return empty_path

    def get_child_paths(prefix: Column, child: Column) -> Column:
        return F.transform(
            _leaf_paths(child, depth - 1), lambda subpath: F.concat(prefix, subpath)
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    field_paths = F.transform(
        fields,
        lambda entry: get_child_paths(
            F.concat(F.lit("."), entry["key"]), entry["value"]
        ),
    )
    item_paths = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda x: get_child_paths(F.lit("[]"), x),
    )
    return F.coalesce(
        F.flatten(field_paths), F.array_distinct(F.flatten(item_paths)), empty_path
    )


def _extract_array(value: Column, json_path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, json_path, "array<variant>"), F.array())


def _extract_strings(value: Column, path: str) -> Column:
    head, separator, rest = path.partition("[].")
    if separator:
        return F.flatten(
            F.transform(
                _extract_array(value, f"$.{head}"),
                lambda element: _extract_strings(element, rest),
            )
        )
    is_not_array = F.try_variant_get(value, f"$.{path}", "array<variant>").isNull()
    return F.array_compact(
        F.array(F.when(is_not_array, F.try_variant_get(value, f"$.{path}", "string")))
    )


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
