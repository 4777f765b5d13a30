"""Conversations as training text: marked turns, escaped control strings and a loss mask.

A block of text is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Adjacent turns
of one role share a block, with ``<|im_next|>`` between their texts, so every
turn can be read back.  Control strings inside roles and texts get a backslash
after their first character (one more if they have some already), which keeps
them from being taken for marks and can be undone exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: Marks of this template and control strings of common tokenizers; each has one of "<[" first and nowhere else.
CONTROL = (START, SEPARATOR, NEXT, END, "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(x[1:]) for x in CONTROL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns stand in order of ``turn`` (null first), ties in order of
    role and text; repeated rows stay; a null role or text is empty.  Rows
    without a ``conv_id`` are one conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the code points
    (``start`` from 0, ``length``) of every text of ``learned_role``.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    block = lambda role, texts: F.struct(role.alias("role"), texts.alias("texts"))
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def merge(blocks: Column, t: Column) -> Column:
        last = F.element_at(blocks, -1)
        joined = F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(block(last.role, F.concat(last.texts, F.array(t.text)))))
        return F.when((F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1)).role == t.role), joined).otherwise(
            F.concat(blocks, F.array(block(t.role, F.array(t.text))))
        )

    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    mark = lambda text: part(text, F.lit(False))
    parts = F.flatten(
        F.transform(
            "blocks",
            lambda b: F.concat(
                F.array(mark(F.concat(F.lit(START), escape(b.role), F.lit(SEPARATOR)))),
                F.flatten(
                    F.transform(
                        b.texts,
                        lambda t, i: F.array(mark(F.when(i == 0, "").otherwise(NEXT)), part(escape(t), b.role == learned_role)),
                    )
                ),
                F.array(mark(F.lit(END))),
            ),
        )
    )
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done.at + F.length(p.text)).alias("at"),
            F.when(p.learned, F.concat(done.spans, F.array(F.struct(done.at.alias("start"), F.length(p.text).alias("length")))))
            .otherwise(done.spans)
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    return (
        turns.select("conv_id", F.aggregate("turns", none, merge).alias("blocks"))
        .select("conv_id", parts.alias("parts"))
        .select("conv_id", F.array_join(F.transform("parts", lambda p: p.text), "").alias("formatted"), spans.alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text, exactly as they went in."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda b: b != "")

    def turns(b: Column) -> Column:
        halves = F.split(b, re.escape(SEPARATOR))
        role = unescape(F.substring(halves[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(halves[1], re.escape(NEXT)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, end to end."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations hold, read back from their text and loss mask.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover the learned text.
    """
    return formatted.select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
