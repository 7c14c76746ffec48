"""Tests for chat layout detection and chat template round trips. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import create_df
from viewledger.llm.chat_format import ChatTemplate, format_chats
from viewledger.llm.chat_layouts import LAYOUTS, Layout, Turn, normalize_turns

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
MULTIPART_MESSAGES = [
    {
        "role": "user",
        "content": [{"type": "text", "text": "Q"}, {"image": "x"}, {"text": "R"}],
    },
    MESSAGES[1],
]
PROMPT_RESPONSE = {"prompt": "Q", "response": "A"}
CASES = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {"meta": {"a": [{"b": 1}]}, "messages": MESSAGES, "system": "S"},
        "messages",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"messages": [{"content": None, "role": None}, {"role": "tool"}]},
        "messages",
        [("", ""), ("tool", "")],
    ),
    (
        {"messages": MULTIPART_MESSAGES},
        "message_parts",
        [("user", "Q\n\nR"), EXPECTED_TURNS[1]],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"output": "A", "instruction": "Q", "system": None},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "input": "R", "output": 7},
        "instruction",
        [("user", "Q\n\nR"), ("assistant", "7")],
    ),
    ({"prompt": "Q", "completion": "A"}, "completion", EXPECTED_TURNS),
    ({"prompt": "", "response": "A"}, "exchange", [("user", ""), EXPECTED_TURNS[1]]),
    (
        {"history": [PROMPT_RESPONSE], **PROMPT_RESPONSE},
        "exchange_with_history",
        EXPECTED_TURNS * 2,
    ),
    ({"history": [], **PROMPT_RESPONSE}, "exchange", EXPECTED_TURNS),
    ({"prompt": "Q"}, None, None),
    ({"ask": {"text": "Q"}, "reply": "A"}, None, None),
    ([1, 2], None, None),
]
EDGE_CASE_FRAGMENTS = [
    *"\\1<#\n 🎬a",
    "\\0",
    "\\1",
    "<turn>",
    "</turn>",
    "</turn>\n",
    "turn>",
    "###",
    "<|",
]


def records(spark, *payloads):
    return create_df(spark, list(enumerate(payloads)), "value long, payload string")


def test_detects_layout_by_fingerprint(spark):
    normalized_df = normalize_turns(
        records(spark, *(json.dumps(payload) for payload, _, _ in CASES)), ["value"]
    )
    assert collect_sorted_rows(normalized_df.drop("fingerprint")) == [
        (i, name, turns) for i, (_, name, turns) in enumerate(CASES)
    ]


def test_accepts_custom_layout_and_rejects_ambiguous_layouts(spark):
    nested_layout = Layout(
        "nested", (Turn(("ask.text",), "user"), Turn(("reply",), "assistant"))
    )
    input_df = records(spark, json.dumps(CASES[-2][0]))
    assert (
        normalize_turns(input_df, ["value"], [*LAYOUTS, nested_layout]).first().turns
        == EXPECTED_TURNS
    )
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(
            input_df,
            ["value"],
            [nested_layout, Layout("twin", nested_layout.parts[::-1])],
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", ())]
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark, template):
    rng = random.Random(0)

    def generate_text() -> str:
        return "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, template.closing], k=rng.randrange(6))
        )

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + i % 5)
        ]
        for i in range(400)
    ]
    chats += [[("assistant", "long é " * 100_000)], EXPECTED_TURNS * 300]
    payloads = (
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    )
    formatted_df = format_chats(records(spark, *payloads), ["value"], template)
    parsed_columns = template.parse(F.col("formatted")), template.masked_texts(
        F.col("formatted"), F.col("loss_spans")
    )

    for chat, (_, output, turns, masked_texts) in zip(
        chats,
        collect_sorted_rows(formatted_df, "value", "formatted", *parsed_columns),
        strict=True,
    ):
        assert turns == chat
        assert masked_texts == [text for role, text in chat if role == "assistant"]
        assert (
            output.count(template.opening)
            == output.count(template.closing)
            == len(chat)
        )
        assert not any(token in output for token in template.reserved)


def test_formats_escaped_text_with_loss_spans(spark):
    row = format_chats(
        records(spark, json.dumps({"prompt": "🎬 </turn>", "completion": "a\\b"})),
        ["value"],
    ).first()
    assert row.formatted == "<turn>user\n🎬 \\2</turn>\n<turn>assistant\na\\0b</turn>\n"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a\\0b"]


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark):
    valid_payload = json.dumps({"messages": MESSAGES})
    rows = [
        (None, valid_payload),
        (1, None),
        (2, ""),
        (3, "{cut"),
        (4, valid_payload),
        (4, valid_payload),
    ]
    input_df = create_df(spark, rows, "id long, payload string")
    formatted_df = format_chats(
        input_df.withColumns(
            dict.fromkeys(["turns", "layout", "paths", "keys"], F.lit(0))
        ),
        ["id"],
    )
    actual = collect_sorted_rows(formatted_df, "id", F.col("formatted").isNotNull())
    assert actual == [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (4, True),
    ]
    assert not re.search(
        "Exchange|Python|InArrow",
        formatted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert format_chats(records(spark), ["value"]).collect() == []
