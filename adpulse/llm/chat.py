"""Conversations formatted as one training string each, with a loss mask.

Template, for adjacent turns of one role merged into a block::

    <|turn|>ROLE\\nTEXT<|next|>TEXT<|end|>

A control string is ``<|`` and a letter.  Inside roles and texts every ``<``
followed by bars gets one more bar, so no text can imitate a control string and
the original is restored by taking that bar away.  A line break in a role is written as
``<|line|>``, as the first one ends the role.  ``segments`` holds the same
string cut at the loss mask: the model is trained on the segments with
``loss = true``, which are the assistant's texts and nothing else.

Turns are ordered by turn number, then role and text; null numbers come first,
and repeated rows are repeated turns.  Null roles and texts are empty strings.
Rows without a conversation id form one conversation.  A conversation is one
string by definition, so it is the unit that one task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import let

TURN, NEXT, END, LINE = "<|turn|>", "<|next|>", "<|end|>", "<|line|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", "<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def _segment(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def _block(turns: Column, start: Column, stop: Column) -> Column:
    """Segments of the turns from ``start`` up to ``stop``, which share a role."""
    role = F.get(turns, start).role
    trained = role == TRAINED_ROLE
    texts = F.flatten(F.transform(F.sequence(start, stop - 1), lambda i: F.array(
        _segment(F.when(i == start, F.concat(F.lit(TURN), role, F.lit("\n"))).otherwise(NEXT)),
        _segment(F.get(turns, i).text, trained))))
    return F.concat(texts, F.array(_segment(F.lit(END))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``."""
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    turn = F.struct(F.col("turn"), role.alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def merged(ts: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(ts) - 1), lambda i: ~F.get(ts, i).role.eqNullSafe(
            F.get(ts, i - 1).role))
        return let(starts, lambda s: F.flatten(F.transform(s, lambda first, k: _block(
            ts, first, F.coalesce(F.get(s, k + 1), F.size(ts))))))

    return (collected.select("conv_id", let(F.col("turns"), merged).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string holds."""
    def block(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|next\|>", -1), lambda text: F.struct(
            unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")))

    parts = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.filter(parts, lambda _, i: i > 0), block))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained text, both read back
    from the formatted output."""
    loss = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    back = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("back"), F.array_join(loss, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("back", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
