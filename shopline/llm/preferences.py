"""Formatting of preference pairs for training on chosen and rejected answers.

Both conversations of a pair are compared turn by turn.  The turns that they have in common at the start
are rendered once, as the prompt; what follows is rendered as two completions, cut into segments that
say whether they count in the loss.  Only text written by the assistant counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = TURN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("user")), F.lit(after))


def _rendered(turn: Column) -> Column:
    return F.concat(_opening(turn), F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _segments(turns: Column) -> Column:
    """Two segments per turn: its opening, never trained on, and its text with the end mark."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(F.coalesce(t["text"], F.lit("")), F.lit(TURN_END)).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train")))))


def conversations_as_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order: (conv_id, turns of turn, role and text).

    Nothing says which turns without a conv_id belong together, so each is a conversation of its own.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    return (turns.select("conv_id", "turn", "role", "text", alone.alias("alone")).groupBy("conv_id", "alone")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).drop("alone"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of every pair.

    `pairs` has pair_id, chosen and rejected: arrays of structs with role and text, in order.  Returns
    pair_id, shared_turns, prompt, and chosen and rejected as arrays of (text, train).  Turns are common when role
    and text are equal, nulls included.  A null conversation has no turns; equal
    conversations have empty completions; a null role is a user's and a null text is empty.
    """
    empty = lambda side: F.coalesce(F.col(side), F.slice(F.coalesce("chosen", "rejected"), 1, 0))
    pairs = pairs.select("pair_id", empty("chosen").alias("chosen"), empty("rejected").alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("shared_turns", F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.size("chosen")),
                                                        F.lit(0)).cast("int"))
    rest = lambda side: F.filter(side, lambda turn, i: i >= F.col("shared_turns"))
    prompt = F.array_join(F.transform(F.filter("chosen", lambda turn, i: i < F.col("shared_turns")), _rendered), "")
    return pairs.select("pair_id", "shared_turns", F.coalesce(prompt, F.lit("")).alias("prompt"),
                        _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
