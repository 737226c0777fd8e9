"""Tests for chat layouts, template round trips and loss masks. All turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from caseflow.llm.chat import ChatTemplate, digest_chats, format_chats, unescape
from caseflow.llm.chat_layouts import LAYOUTS, ChatLayout, TurnSpec, to_turns
from tests.llm.support import collect_tuples

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    ({"prompt": "Q", "completion": "A", "meta": {"id": 1}}, "prompt", EXPECTED_TURNS),
    ({"completion": "A", "system": None, "prompt": "Q"}, "prompt", EXPECTED_TURNS),
    (
        {"instruction": "Q", "input": "", "output": "A", "text": "Q A"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "context": "C", "response": 7},
        "instruction",
        [("user", "Q\n\nC"), ("assistant", "7")],
    ),
    (
        {"system": "S", "question": "Q", "answer": "A"},
        "question",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        "parts",
        [("assistant", "A\n\nB")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"type": "text", "text": "Q"}]},
                {"role": "api", "content": "[1]"},
            ]
        },
        "messages",
        [("user", "Q"), ("api", "[1]")],
    ),
    ({"role": None, "text": None}, "turn", [("", "")]),
    ({"dialog": {"lines": ["Q"]}}, None, None),
    ({"prompt": "Q", "instruction": "Q"}, None, None),
    ([1], None, None),
]


def create_records_df(spark, rows):
    records = spark.createDataFrame(rows, "conv_id long, position long, record string")
    return records.withColumns(
        dict.fromkeys(["turns", "paths", "layout", "part", "offset"], F.lit("clash"))
    )


def create_turns_df(spark, rows):
    json_rows = [
        (conv_id, position, json.dumps({"role": role, "text": text}))
        for conv_id, position, role, text in rows
    ]
    return to_turns(create_records_df(spark, json_rows))


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [
        '{"prompt": "cut',
        '{"prompt": 1, "prompt": 2}',
        None,
    ]
    result = to_turns(
        create_records_df(spark, [(i, 0, text) for i, text in enumerate(texts)])
    ).orderBy("conv_id")
    assert (
        collect_tuples(result.select("layout", "turns"))
        == [case[1:] for case in RECORDS] + [(None, None)] * 3
    )
    assert result.where("conv_id = 9").first().paths == ["dialog.lines[]"]


def test_accepts_custom_layout_and_rejects_ambiguous_layouts(spark):
    nested = ChatLayout(
        "nested",
        ("data.ask",),
        (TurnSpec(("data.ask",), "user"), TurnSpec(("data.replies[]",), "assistant")),
    )
    records = create_records_df(
        spark, [(1, 0, '{"data": {"ask": "Q", "replies": ["A"]}}')]
    )
    assert to_turns(records, [*LAYOUTS, nested]).first().turns == EXPECTED_TURNS
    with pytest.raises(ValueError, match="fit the same records"):
        to_turns(
            records,
            [
                *LAYOUTS,
                ChatLayout("rival", ("prompt",), (TurnSpec(("prompt",), "user"),)),
            ],
        )


def test_escapes_delimiters_and_limits_loss_spans_to_assistant_turns(spark):
    rows = [(1, 1, "assistant", "🙂</s>\\"), (1, 0, "user", "[INST]é")]
    assert collect_tuples(format_chats(create_turns_df(spark, rows))) == [
        (1, 0, r"[INST][\INST]é[/INST]<s>🙂<\/s>\\</s>", [(24, 32)])
    ]


def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark, either_plan):
    rng = random.Random(0)
    fragments = [
        "[INST]",
        "[/INST]",
        "</s>",
        "<s>",
        "[ROLE]",
        "[TEXT]",
        "\\",
        "[",
        "<",
        "/s>",
        "\n",
        "a",
        "🙂",
        "$0",
    ]
    roles = ["user", "assistant", "system", "tool[TEXT]\\", None]
    rows = [
        (1, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 7)))
        for turn in range(300)
    ]
    rows += [
        (2, 0, "assistant", "x" * 300_000),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
        (2, 1, "user", "b"),
    ]
    rows += [(2, None, "assistant", None), (None, 0, "user", "nameless")]
    parts_df = format_chats(
        create_turns_df(spark, rng.sample(rows, len(rows))), part_chars=1000
    )
    parts = parts_df.orderBy("part").collect()
    digests = {row.conv_id: tuple(row) for row in digest_chats(parts_df).collect()}
    assert max(len(part.formatted) for part in parts if part.conv_id == 1) < 1100
    for conv_id in (1, 2, None):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        formatted = "".join(part.formatted for part in conv_parts)
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        answers = [text for role, text in turns if role == "assistant"]
        assert list(ChatTemplate().parse(formatted)) == turns
        assert [
            unescape(part.formatted[start:end])
            for part in conv_parts
            for start, end in part.loss_spans
        ] == answers
        transcript, loss_text = "".join(
            f"{role}\n{text}\n" for role, text in turns
        ), "".join(answers)
        transcript_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert digests[conv_id] == (
            conv_id,
            len(turns),
            transcript_sha,
            len(loss_text),
            loss_sha,
            len(formatted),
        )


@pytest.mark.parametrize("rows", [[], [(1, 0, "no JSON")]])
def test_input_without_turns_produces_no_conversations(spark, rows):
    assert (
        digest_chats(format_chats(to_turns(create_records_df(spark, rows)))).count()
        == 0
    )


@pytest.mark.parametrize(
    "marks",
    [{"user": ("User:", "<end>")}, {"user": ("<a>", "<b>"), "system": ("<a>", "<c>")}],
)
def test_rejects_template_with_unparseable_delimiters(marks):
    with pytest.raises(ValueError, match="Each mark"):
        ChatTemplate(marks)
