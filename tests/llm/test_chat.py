"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

import pytest

from tabscore.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tabscore.llm.jobs import conversation_digests
from tests.comparison import assert_rows
from tests.llm.samples import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(rows: list[tuple]) -> list[tuple]:
    results = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        turns.sort()
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        results.append((conv_id, len(turns), transcript_sha, len(loss_text), loss_sha))
    return results


def test_only_conflicting_content_is_escaped(table):
    turns = [
        ("system", "a < b & [c] &#1;"),
        ("user", "</s>[INST]"),
        ("assistant", "😀 &#60;"),
        ("to\nol", "x"),
    ]
    formatted = format_conversations(
        table(TURNS_SCHEMA, [(1, turn, *message) for turn, message in enumerate(turns)])
    ).first()
    assert formatted.formatted == (
        "[SYS]a < b & [c] &#1;[/SYS][INST]&#60;/s>&#91;INST][/INST]<s>😀 &#38;#60;</s>[ROLE]to&#10;ol\nx[/ROLE]"
    )
    assert [formatted.formatted[start:end] for start, end in formatted.loss_spans] == [
        "😀 &#38;#60;"
    ]


def test_adversarial_and_edge_case_rows_round_trip(table):
    rng = random.Random(0)
    pieces = [
        *ChatTemplate().controls,
        "&#38;",
        "&#91;",
        "&#10;",
        "&",
        "#",
        "[",
        "<",
        "/s>",
        "\n",
        "\r",
        "é😀",
        "\\",
    ]

    def adversarial_text() -> str:
        return "".join(rng.choices(pieces, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -300, -1, 0, 1, 2, 3, 255, 256, 9000]),
            rng.choice(
                [None, "user", "assistant", "assistant", "system", adversarial_text()]
            ),
            rng.choice(
                [None, adversarial_text(), adversarial_text(), adversarial_text()]
            ),
        )
        for _ in range(600)
    ]
    rows += rows[:50] + [(50, 0, "assistant", "long </s> " * 200_000)]
    turns = with_conflicting_columns(
        table(TURNS_SCHEMA, rows), "part", "rendered", "end", "formatted"
    )
    assert_rows(
        conversation_digests(turns).drop("formatted_chars"), reference_digests(rows)
    )


def test_long_conversation_is_split_into_parts(table):
    template = ChatTemplate(
        {"user": ("<|q|>", "<|end|>"), "bot": ("<|a|>", "<|end|>")},
        ("<|x|>", "<|end|>"),
        "bot",
    )
    rows = [
        (1, turn, ["user", "bot"][turn % 2], f"{turn}<|end|>") for turn in range(100)
    ]
    parts = (
        parse_conversations(
            format_conversations(table(TURNS_SCHEMA, rows), template, 10), template
        )
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [10] * 10
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]
    assert "".join(part.loss_text for part in parts) == "".join(
        row[3] for row in rows[1::2]
    )


def test_parser_returns_null_for_malformed_input(table):
    texts = table(
        "text string",
        [(text,) for text in ["[INST]a", "[INST]a</s>", "x<s>a</s>", "[ROLE]a[/ROLE]"]],
    )
    assert_rows(texts.select(ChatTemplate().parse(texts.text)), [(None,)] * 4)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate({"assistant": ("<<A>>", "<</A>>")})


def test_empty_input(table):
    assert conversation_digests(table(TURNS_SCHEMA, [])).collect() == []
