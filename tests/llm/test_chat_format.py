"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re

from pyspark.sql.functions import size

from tests.comparison import get_physical_plan
from tests.llm.corpora import with_conflicting_columns
from zoneweave.llm.chat_format import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from zoneweave.sources.tables import create_literal_table

FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_break|>",
    "<",
    "\\",
    "|",
    "\n",
]
FRAGMENTS += ["$1", "é", "\U0001f600", " ", "assistant"]


def formatted(spark, rows, **options):
    turns_df = create_literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return format_conversations(with_conflicting_columns(turns_df), **options)


def parse_conversations(conversations_df):
    parsed_cols = parse_turns("formatted"), extract_loss_span_texts(
        "formatted", "loss_spans"
    )
    rows = conversations_df.select("conv_id", *parsed_cols).orderBy("part").collect()
    parsed_by_id = {conv_id: ([], []) for conv_id, _, _ in rows}
    for conv_id, turns, loss_texts in rows:
        parsed_by_id[conv_id][0].extend(map(tuple, turns))
        parsed_by_id[conv_id][1].extend(loss_texts)
    return parsed_by_id


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    question = "\U0001f600 <| c:\\"
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", question),
        (1, 1, "assistant", "aa"),
    ]
    (row,) = formatted(spark, rows).collect()
    assert row.formatted == (
        "<|im_start|>user\n\U0001f600 <\\| c:\\<|im_end|>\n"
        "<|im_start|>assistant\naa<|im_sep|>b<|im_end|>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "aa",
        "b",
    ]


def test_roles_and_texts_cannot_inject_special_tokens(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    result_df = formatted(spark, rng.sample(rows, len(rows)), turns_per_part=4)
    assert result_df.agg({"part": "max"}).first()[0] == 2
    assert parse_conversations(result_df) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<" + "\\" * 10**6 + "|"
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 1, None, None),
        (None, 1, "user", "a"),
        (2, 0, "assistant", long_text),
    ]
    assert parse_conversations(formatted(spark, rows)) == {
        None: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            [],
        ),
        2: ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversations_regardless_of_turn_numbers(spark):
    rows = [(None, 0, "user", "again")] * 250 + [
        (1, n * 10**9, "user", "sparse") for n in range(3)
    ]
    parts_df = formatted(spark, rows, turns_per_part=100)
    sizes = parts_df.select("conv_id", "part", size(parse_turns("formatted"))).collect()
    assert set(sizes) == {(None, 0, 100), (None, 1, 100), (None, 2, 50), (1, 0, 3)}


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        formatted(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert formatted(spark, []).isEmpty()
