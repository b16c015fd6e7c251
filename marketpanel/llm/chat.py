"""Conversations as training text: turns in a template, with a loss flag for each piece of text."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """How turns are written, which roles are trained on, and which role may follow which.

    Each turn is written as ``start``, role, ``middle``, text, ``end``. The role
    ``""`` in ``next_roles`` stands for the begin of a conversation. ``control``
    lists further strings that tokenizers treat specially, so that no text may
    contain them as they are.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")


def escaped(text: Column, template: ChatTemplate) -> Column:
    """The text with a backslash within each control string and before each backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.start, template.middle, template.end, *template.control):
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its training text in segments.

    Returns ``id_col``; ``segments``, an array of ``(text, loss)`` whose texts make up the whole
    training text, with ``loss`` true for the texts of trained roles only; and
    ``wrong_turn``, the number from 0 of the first turn whose role may not follow
    the one before, or null if the order is valid. Conversations in a wrong
    order are formatted too, so the caller decides what to do with them.

    Turns are ordered by ``turn_col``, then role and text. A null role or text counts as
    empty; repeated rows are turns of their own. Other columns are ignored.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    moves = F.array(*(F.lit(f"{a}>{b}") for a, following in template.next_roles.items() for b in following))

    def step(state: Column, role: Column) -> Column:
        """State of the machine: the last role, the number of turns, and the first wrong one."""
        allowed = F.array_contains(moves, F.concat(state["role"], F.lit(">"), role))
        wrong = F.when(state["wrong"].isNull() & ~allowed, state["n"]).otherwise(state["wrong"])
        return F.struct(role.alias("role"), (state["n"] + 1).alias("n"), wrong.alias("wrong"))

    begin = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("wrong"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.start), escaped(turn["role"], template), F.lit(template.middle)), F.lit(False)),
            segment(escaped(turn["text"], template), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.end), F.lit(False)),
        )

    return grouped.select(
        id_col,
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.aggregate(F.col("turns.role"), begin, step)["wrong"].alias("wrong_turn"),
    )


def whole_text(segments: Column) -> Column:
    """The training text that the segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before it was escaped."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, an array of ``(role, text)``, that a training text was made from."""
    start, middle, end = (re.escape(x) for x in (template.start, template.middle, template.end))
    pattern = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, 1).alias("role"), F.regexp_extract_all(text, pattern, 2).alias("text"))
    return F.transform(parts, lambda p: F.struct(unescaped(p["role"]).alias("role"), unescaped(p["text"]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return lengths and digests of what was read.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the text that a model is trained on.
    """
    read = format_conversations(turns).select(
        "conv_id",
        "wrong_turn",
        whole_text(F.col("segments")).alias("formatted"),
        trained_text(F.col("segments")).alias("trained"),
    )
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "wrong_turn",
    )
