"""Format chat turns as training texts with a loss mask, using only native Spark expressions.

    <|im_start|>user
    A question<|im_sep|>and a follow-up<|im_end|>
    <|im_start|>assistant
    An answer<|im_end|>

Consecutive turns with the same role are merged into one block, with a separator so that the merge
is lossless. Roles and texts are escaped by adding a backslash wherever ``<`` and ``|`` are separated
by zero or more backslashes. This prevents special token injection and leaves other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from zoneweave.scaling.joins import join_lookup
from zoneweave.scaling.ordering import with_row_index
from zoneweave.scaling.staging import stage

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Encodes a newline within a role, since a literal newline terminates the role header.
_BREAK_TOKEN = "<|im_break|>"

_BLOCKS_SCHEMA = "array<struct<role string, texts array<string>>>"
_SPANS_SCHEMA = "array<struct<start int, length int>>"


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1000
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` for each conversation.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Loss spans cover the texts of ``trained_role``, as zero-based code point offsets. Conversations
    with more than ``turns_per_part`` turns are split into parts 0, 1, 2 and so on, so that a long
    conversation cannot overload a single task.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last, and ties are broken by role and then text. Duplicate
    rows are preserved, text is never truncated, and empty input produces empty output.
    """
    turn_expr = "struct(turn IS NULL, turn, nvl(role, '') AS role, nvl(text, '') AS text) AS turn"
    return (
        _with_part_number(turns_df.selectExpr("conv_id", turn_expr), turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("blocks", _merge_consecutive_turns(col("turns")))
        .withColumn(
            "pieces", flatten(transform("blocks", lambda b: _pieces(b, trained_role)))
        )
        .select(
            "conv_id",
            "part",
            array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        escaped_role = substr(header, lit(len(START) + 1))
        role = _unescape(replace(escaped_role, lit(_BREAK_TOKEN), lit("\n"))).alias(
            "role"
        )
        texts = split(substr(block, length(header) + 2), re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role, _unescape(text).alias("text"))
        )

    blocks = array_remove(split(formatted, re.escape(END)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: _unescape(substr(formatted, span.start + 1, span.length)),
    )


def _with_part_number(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` column. Only turns of multi-part conversations need a global sort."""
    # Wrap the id in a struct to make the join key null-safe.
    df = df.withColumn("chat", struct("conv_id"))
    long_df = stage(
        df.groupBy("chat").count().filter(col("count") > turns_per_part).drop("count")
    )
    if long_df.isEmpty():
        return df.withColumn("part", lit(0))
    indexed_df = with_row_index(
        join_lookup(df, long_df, ["chat"], "semi"), ["chat"], ["turn"]
    )
    return (
        join_lookup(df, long_df, ["chat"], "anti")
        .selectExpr("conv_id", "turn", "0 AS part")
        .union(
            indexed_df.selectExpr("conv_id", "turn", f"int(place DIV {turns_per_part})")
        )
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks of consecutive texts with the same role."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        extended = last.withField("texts", array_append(last.texts, turn.text))
        new_block = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        return when(
            last.role == turn.role,
            array_append(F.slice(blocks, 1, size(blocks) - 1), extended),
        ).otherwise(array_append(blocks, new_block))

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), merge_turn)


def _pieces(block: Column, trained_role: str) -> Column:
    """Render a block as string pieces, each flagged with whether it is included in the loss."""

    def make_piece(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    role = replace(_escape(block.role), lit("\n"), lit(_BREAK_TOKEN))
    header = concat(lit(START), role, lit("\n"))

    def format_turn(text: Column, index: Column) -> Column:
        prefix = make_piece(when(index == 0, header).otherwise(SEPARATOR), lit(False))
        return array(prefix, make_piece(_escape(text), block.role == trained_role))

    body = flatten(transform(block.texts, format_turn))
    return array_append(body, make_piece(lit(END), lit(False)))


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        span = struct(acc.start.alias("start"), piece.length.alias("length"))
        spans = when(piece.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((acc.start + piece.length).alias("start"), spans.alias("spans"))

    with_length = transform(
        pieces, lambda piece: piece.withField("length", length(piece.text))
    )
    initial = struct(lit(0).alias("start"), array().cast(_SPANS_SCHEMA).alias("spans"))
    return aggregate(with_length, initial, accumulate_spans, lambda acc: acc.spans)
