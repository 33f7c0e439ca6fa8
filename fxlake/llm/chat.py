"""Conversations as training text with turn marks, a loss mask and a way back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# <|turn|>role<|text|>first text<|next|>text of the next turn of that role<|end|>
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What follows "<" or "[" in strings that this or other common templates give a meaning.
_CONTROL = r"\|[a-z_]+\|>|/?s>|<SYS>>|</SYS>>|/?INST\]"
LEARNED_ROLE = "assistant"


def escape_control(text: Column) -> Column:
    """``text`` with a backslash after the first character of every control string.
    Strings that already have backslashes there get one more, so it can be undone."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1$2\\")


def unescape_control(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, parts`` for each conversation in ``turns``
    (``conv_id, turn, role, text``).

    Turns are ordered by number, then role and text; adjacent turns of one role share a
    header.  ``parts`` is the text in order as ``piece, learned``: the learned pieces are
    the assistant's texts and are what a loss mask covers.

    A null text or role counts as empty, a null turn number comes first, rows with a null
    ``conv_id`` are one conversation, and repeated rows are repeated turns.  Other columns
    are ignored.
    """
    clean = turns.select(
        "conv_id",
        F.struct(
            "turn",
            escape_control(F.coalesce("role", F.lit(""))).alias("role"),
            escape_control(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("turn"),
    )
    ordered = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        header = F.concat(F.lit(TURN), turn["role"], F.lit(TEXT))
        mark = F.when(before == turn["role"], F.lit(NEXT)).when(i == 0, header).otherwise(F.concat(F.lit(END), header))
        return F.array(
            F.struct(mark.alias("piece"), F.lit(False).alias("learned")),
            F.struct(turn["text"].alias("piece"), (turn["role"] == LEARNED_ROLE).alias("learned")),
        )

    last = F.array(F.struct(F.lit(END).alias("piece"), F.lit(False).alias("learned")))
    parts = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.piece", "").alias("text"), "parts")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""

    def block_turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        texts = F.split(F.regexp_replace(halves[1], r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(
            texts, lambda t: F.struct(unescape_control(halves[0]).alias("role"), unescape_control(t).alias("text"))
        )

    blocks = F.split(text, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    learned = F.filter(parts, lambda p: p["learned"])
    return F.array_join(F.transform(learned, lambda p: unescape_control(p["piece"])), "")
