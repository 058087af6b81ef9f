"""Tests for chat formatting and validation. All conversations are synthetic."""

import hashlib
import random

import pytest

from aneroid.llm import chat, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_worker, table
from tests.support import collect_rows, sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string, position string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_adds_turn_markers_and_applies_loss_only_to_assistant_text(spark):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "Use </s>."), (1, 0, "user", "How?")]
    )
    example = chat.format_conversations(turns_df).first()
    assert example.text == r"[INST]How?[/INST]<s>Use <\/s>.</s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"Use <\/s>."
    ]


def test_state_machine_validates_role_order_across_chunks(spark):
    cases = [
        ("system user assistant", True, None),
        ("user assistant tool tool assistant", True, None),
        ("user assistant user", False, None),
        ("assistant", False, 0),
        ("user user assistant", False, 1),
        ("user assistant system user assistant", False, 2),
        ("user narrator assistant", False, 1),
        ("user assistant " * 700, True, None),
    ]
    rows = [
        (conv_id, 300 * turn - 600, role, "text")
        for conv_id, (roles, *_) in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    validation_df = chat.validate(chat.format_turns(table(spark, TURN_SCHEMA, rows)))
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert sorted_rows(validation_df) == expected
    examples_df = chat.format_conversations(table(spark, TURN_SCHEMA, rows))
    assert sorted_rows(examples_df, *validation_df.columns) == expected


def test_format_conversations_and_format_turns_produce_same_segments(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "narrator", None]
    turns = [None, -1, 0, 511, 512, 5000]
    rows = [
        (1, rng.choice(turns), rng.choice(roles), text)
        for text in [*EDGE_CASE_TEXTS, "</s>"] * 3
    ]
    turns_df = table(spark, TURN_SCHEMA, rows)
    ordered_turns = chat.format_turns(turns_df).orderBy("position").collect()
    examples_df = chat.format_conversations(turns_df)
    assert (
        examples_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 1
    )
    assert examples_df.first().segments == [
        segment for turn in ordered_turns for segment in turn.segments
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        *chat.INSTRUCT.markers,
        *r"\ \\ [ < /s> INST] [\INST] <\\/s> $0".split(),
        "\n",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", "system", "[TEXT]</s>", None]
    conv_ids = [None, *range(40)]
    turns = [None, 0, 1, 2, 511, 512, 5000]
    rows = [
        (rng.choice(conv_ids), rng.choice(turns), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]
    expected = []
    for conv_id in conv_ids:
        conv_turns = sorted(
            (t is None, t or 0, r or "", s or "") for c, t, r, s in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    digests_df = queries.chat_digests(table(spark, TURN_SCHEMA, rows))
    assert sorted_rows(digests_df, *digests_df.columns[:5]) == expected


def test_very_long_turns_round_trip(spark):
    text = r"a long </s> answer \ " * 100_000
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 0, "user", text), (1, 1, "assistant", text)]
    )
    digests_df = queries.chat_digests(turns_df)
    assert collect_rows(digests_df, "loss_chars", "loss_sha256") == [
        (len(text), sha256_hex(text))
    ]


def test_formatting_does_not_use_python_workers(spark, fleet_dir):
    conversations_df = queries.load(spark, fleet_dir, "conversations")
    assert not uses_python_worker(lambda: queries.chat_digests(conversations_df))
    assert not uses_python_worker(
        lambda: chat.validate(chat.format_turns(conversations_df))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(queries.chat_digests(table(spark, TURN_SCHEMA, []))) == []


@pytest.mark.parametrize("opening", ["<<SYS>>", "[ROLE]x", "[/ROLE]", "x"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError):
        chat.Template(
            {"user": chat.Role(opening, "</s>")}, ("user",), chat.INSTRUCT.other
        )
