"""Tests for chat training examples, loss masks and escaping. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from afterbell.llm import chat


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_only_that_reply_trainable(spark):
    messages = [("system", "S"), ("user", "Q😀"), ("assistant", "A"), ("tool", "T")]
    messages += [("assistant", "</s>"), ("user", "bye")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    first = "<s>[SYS]S[/SYS][INST]Q😀[/INST][REPLY]A</s>"
    second = first + r"[ROLE]tool[TEXT]T[/TEXT][REPLY]<\/s></s>"
    assert sorted(chat.expand_conversations(turns(spark, rows[::-1])).collect()) == [
        (1, 2, 0, False, first, len(first) - 5, len(first) - 4),
        (1, 4, 0, False, second, len(second) - 9, len(second) - 4),
        (1, 5, 0, True, second + "[INST]bye[/INST]", None, None),
    ]


def test_long_conversation_parts_concatenate_to_unsplit_examples(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(41)
    ]
    unsplit = sorted(chat.expand_conversations(turns(spark, rows)).collect())
    parts = sorted(
        chat.expand_conversations(
            turns(spark, rows), turns_per_part=3, max_group_rows=10
        ).collect()
    )
    examples = [list(example) for _, example in groupby(parts, lambda row: row.example)]
    assert ["".join(part.text for part in example) for example in examples] == [
        row.text for row in unsplit
    ]
    assert max(len(part.text) for part in parts) < 60


@pytest.mark.parametrize("turns_per_part", [2, 64])
def test_conversations_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "\n",
        "$1",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "", "[TEXT]\n\\"]
    rows = [
        (
            rng.choice([None, *range(-2, 20)]),
            rng.choice([None, *range(5)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
        )
        for _ in range(200)
    ]
    rows += [
        *rows[:20],
        (50, 0, "user", "no reply"),
        (51, 0, "assistant", "long \\" * 200_000),
    ]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (n is None, n, role or "", text or "") for n, role, text in conv_turns
        )
        messages = [turn[2:] for turn in sorted_turns]
        replies = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            sha256_hex(transcript),
            len(replies),
            sha256_hex(replies),
        )
    actual = chat.compute_audit_digests(
        chat.expand_conversations(turns(spark, rows), turns_per_part)
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == expected


def test_empty_input_yields_no_examples(spark):
    assert (
        chat.compute_audit_digests(
            chat.expand_conversations(turns(spark, []))
        ).collect()
        == []
    )
