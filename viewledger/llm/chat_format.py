"""Render chat records as training text with a loss mask, and parse them back, using only built-in Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

_SPANS = "array<struct<start: long, end: long>>"
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``opening``, role, newline, text, ``closing`` and another newline.

    In roles and texts, backslashes, both markers and each ``reserved`` string are escaped as ``\0``, ``\1``
    and so on. Newlines in roles are escaped too. This prevents turn injection and is fully reversible.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("###", "<|")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.closing, *self.reserved)
        if len(markers) > len(digits) - 2 or any(
            not text or text[0] in digits or _ESCAPE in text for text in markers
        ):
            raise ValueError(
                "use at most eight control strings, without a backslash or a leading digit"
            )

    def render(self, turns: Column) -> Column:
        """Render an array of turns as training text."""
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._pieces(turn))), ""
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of ``loss_roles`` texts in the training text: 0-based code point offsets, end exclusive."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            header_len, body_len, footer_len = map(F.length, self._pieces(turn))
            start = acc["place"] + header_len
            appended = F.array_append(
                acc["spans"],
                F.struct(start.alias("start"), (start + body_len).alias("end")),
            )
            spans = F.when(turn["role"].isin(*self.loss_roles), appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (start + body_len + footer_len).alias("place"), spans.alias("spans")
            )

        initial_state = F.struct(
            F.lit(0).cast("long").alias("place"), F.array().cast(_SPANS).alias("spans")
        )
        return F.aggregate(turns, initial_state, accumulate_spans)["spans"]

    def parse(self, formatted: Column) -> Column:
        """Parse rendered training text back into turns."""

        def parse_turn(segment: Column) -> Column:
            content = F.substr(segment, F.lit(len(self.opening) + 1))
            role = F.substring_index(content, "\n", 1)
            text = F.substr(content, F.instr(content, "\n") + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, f"\\Q{self.closing}\\E\n"), ""),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text in each span of a loss mask."""

        def extract_span_text(span: Column) -> Column:
            return self.unescape(
                F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return F.transform(spans, extract_span_text)

    def unescape(self, text: Column) -> Column:
        """Decode the escape sequences in a role or text."""
        for control, code in reversed(self._codes()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        controls = (_ESCAPE, self.opening, self.closing, *self.reserved, "\n")
        return [(control, _ESCAPE + digit) for control, digit in zip(controls, digits)]

    def _pieces(self, turn: Column) -> tuple[Column, Column, Column]:
        role = _escape(turn["role"], self._codes())
        text = _escape(turn["text"], self._codes()[:-1])
        return (
            F.concat(F.lit(self.opening), role, F.lit("\n")),
            text,
            F.lit(self.closing + "\n"),
        )


def format_chats(
    records_df: DataFrame,
    keys: Sequence[str],
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format each record's JSON ``payload``, in any of the given ``layouts``, without a shuffle.

    Returns ``keys``, ``fingerprint``, ``layout``, the ``formatted`` text and its ``loss_spans`` for every record,
    including duplicates. Null roles and texts become empty strings. The last three columns are null if the payload
    is null, is invalid JSON or matches no layout. Other columns are ignored.
    """
    chats_df = normalize_turns(records_df, keys, layouts)
    turns = F.col("turns")
    formatted = template.render(turns).alias("formatted")
    spans = template.loss_spans(turns).alias("loss_spans")
    return chats_df.select(*keys, "fingerprint", "layout", formatted, spans)


def _escape(text: Column, codes: Sequence[tuple[str, str]]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for control, code in codes:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text
