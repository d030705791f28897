import random

import pytest
from pyspark.sql.functions import col

from lotmill.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns

# All turns here are synthetic test data, including the control-token injection attempts.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def decode_conversations(formatted_df):
    """Return the parsed turns and the text of each loss span, keyed by conversation ID."""
    text = col("formatted")
    parsed_turns = parse_turns(text, role_before=col("role_before"))
    parsed_df = formatted_df.withColumns(
        {"turns": parsed_turns, "loss": extract_loss_texts(text, col("loss_spans"))}
    )
    conversations = {}
    for row in sorted(parsed_df.collect(), key=lambda row: row.segment):
        turns, loss_texts = conversations.setdefault(row.conv_id, ([], []))
        turns += map(tuple, row.turns)
        loss_texts += row.loss
    return conversations


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "Bye </s>"),
        (1, 0, "user", "Hi 😀"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", "Well?"),
    ]
    row = format_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, turns))
    ).first()
    assert row.formatted == (
        "<s><|start|>user<|message|>Hi 😀<|continue|>Well?<|end|>"
        "<|start|>assistant<|message|>Yes<|continue|>Bye <\\/s><|end|></s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Yes", "Bye <\\/s>"]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "|",
        ">",
        "[",
        "s",
        "end|>",
        "<\\|end|>",
        "\n",
        "$1",
        "é😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(80)
    ]
    conversations.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    expected = {
        conv_id: (messages, [text for role, text in messages if role == "assistant"])
        for conv_id, messages in enumerate(conversations)
    }
    assert (
        decode_conversations(format_conversations(table(spark, TURNS_SCHEMA, rows)))
        == expected
    )


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (0, None, "user", "last"),
        (0, 1, "user", "b"),
        (0, 1, "user", "a"),
        (0, 1, "user", "a"),
        (0, 0, None, None),
    ]
    actual = decode_conversations(
        format_conversations(
            table(spark, TURNS_SCHEMA, [*rows, (None, 0, "assistant", "lost")])
        )
    )
    assert actual[0] == (
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [],
    )
    assert actual[None] == ([("assistant", "lost")], ["lost"])
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).count() == 0


def test_splits_oversized_conversation_into_segments(spark, tight_limits):
    messages = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(200)
    ]
    rows = [(7, turn * 1000, *message) for turn, message in enumerate(messages)] + [
        (8, 0, "user", "short")
    ]
    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), segment_bytes=4000
    )
    assert decode_conversations(formatted_df) == {
        7: (messages, [text for _, text in messages[1::2]]),
        8: ([("user", "short")], []),
    }
    segment_counts = {
        (row.conv_id, row.whole): row["count"]
        for row in formatted_df.groupBy("conv_id", "whole").count().collect()
    }
    assert segment_counts == {(7, False): 14, (8, True): 1}


@pytest.mark.parametrize("segment_bytes", [100, 1500])
def test_concatenated_segments_match_unsegmented_text(spark, segment_bytes):
    roles = (
        ["user"] * 9
        + ["assistant"] * 20
        + ["", "", "<|end|>", "<|end|>", "user", "assistant"] * 3
    )
    messages = [
        (role, "<|continue|>😀" * (turn % 3)) for turn, role in enumerate(roles)
    ]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, turn, *message)
            for conv_id in (0, None)
            for turn, message in enumerate(messages)
        ],
    )
    unsegmented_df = format_conversations(turns_df)
    segmented_df = format_conversations(turns_df, segment_bytes=segment_bytes)
    segments = sorted(segmented_df.collect(), key=lambda row: row.segment)
    assert len(segments) > 10
    for expected in unsegmented_df.collect():
        assert (
            "".join(
                row.formatted for row in segments if row.conv_id == expected.conv_id
            )
            == expected.formatted
        )
    assert decode_conversations(segmented_df) == dict.fromkeys(
        (0, None), (messages, [text for role, text in messages if role == "assistant"])
    )


@pytest.mark.parametrize(
    "change",
    [{"begin": "<"}, {"begin": "<a<b>"}, {"begin": "<|end|>x"}, {"begin": "<\\s>"}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
