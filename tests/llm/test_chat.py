"""Test chat formatting with hand-written cases and exact round trips. All turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tallyframe.llm.chat import (
    find_split_conversations,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tallyframe.llm.tables import CONVERSATIONS
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_rows


def format_and_parse(spark, rows, **options):
    turns = create_local_dataframe(spark, CONVERSATIONS.schema, rows).repartition(3)
    conflicting_df = turns.withColumns(
        dict.fromkeys(["key", "piece", "turns", "formatted"], F.lit(1))
    )
    formatted = F.col("formatted")
    return format_conversations(conflicting_df, **options).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 2, "assistant", "B"), (1, 0, "user", "<|hi"), (1, 1, "assistant", "é")]
    result = format_and_parse(spark, rows)
    row = result.first()
    assert row.formatted == (
        "<|im_start|>user\n<\\|hi<|im_end|>\n<|im_start|>assistant\né<|im_sep|>B<|im_end|>\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é", "B"]
    assert not re.search("Python|Arrow", result._jdf.queryExecution().toString())


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        *"<|\\>\n",
        "im_end|>",
        "<|im_sep|>",
        "<|im_start|>",
        "<|lf|>",
        "$1",
        "𝒜",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_turn(text):
        role = rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )
        return (
            rng.choice([None, *range(30)]),
            rng.choice([None, 0, 1, 2, 3]),
            role,
            text,
        )

    rows = [
        *map(make_turn, EDGE_CASE_TEXTS),
        *[make_turn(make_adversarial_text()) for _ in range(300)],
    ]
    rows += rows[:20]
    result = format_and_parse(spark, rows).collect()
    assert len(result) == len({row[0] for row in rows})
    for actual in result:
        expected = sorted(
            (t or 0, r or "", x or "")
            for conv_id, t, r, x in rows
            if conv_id == actual.conv_id
        )
        assert list(map(tuple, actual.turns)) == [
            (role, text) for _, role, text in expected
        ]
        assert actual.loss == "".join(
            text for _, role, text in expected if role == "assistant"
        )
        assert actual.formatted.count("<|im_start|>") == actual.n_messages


def test_splits_long_conversation_into_pieces(spark):
    rows = [(7, turn, "assistant", str(turn)) for turn in [*range(10), 5, 5]]
    pieces = format_and_parse(spark, rows, turns_per_piece=4).select(
        "piece", "part", "loss"
    )
    assert_rows(pieces, [(0, 0, "0123"), (1, 0, "4555"), (1, 1, "67"), (2, 0, "89")])


def test_finds_conversations_split_across_multiple_rows(spark):
    turn_numbers = {
        1: [0, 1, 2, 3],
        2: [3, 4],
        3: [None, 0, 0, 1, 1],
        4: [9],
        None: [-1, 0],
    }
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    turns = create_local_dataframe(spark, CONVERSATIONS.schema, rows)
    row_counts = (
        format_and_parse(spark, rows, turns_per_piece=4).groupBy("conv_id").count()
    )
    assert_rows(
        find_split_conversations(turns, turns_per_piece=4), [(2,), (3,), (None,)]
    )
    assert_rows(row_counts, [(1, 1), (2, 2), (3, 2), (4, 1), (None, 2)])


def test_empty_input_returns_no_conversations(spark):
    assert format_and_parse(spark, []).isEmpty()
