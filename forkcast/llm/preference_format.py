"""Formatting preference pairs of conversations for training.

A preference pair is one conversation with two endings: a chosen and a rejected one. The turns both
begin with are rendered once, as the prompt; what follows is rendered per side, in segments marked
with whether a model should be trained on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def format_preferences(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """One row per preference pair: the shared prompt and both completions.

    ``turns`` has a row per turn with ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``,
    ``role`` and ``text``; other columns are ignored. Returned are ``pair_id``, ``n_prompt_turns``,
    ``prompt``, and ``chosen`` and ``rejected``, arrays of segments ``text`` and ``trained`` (true for
    turns of ``trained_role``).

    Turns are ordered by number, then role and text; repeated rows are repeated turns. A null role
    becomes "unknown" and a null text is empty. Where both sides are equal, or one side ends where the
    other goes on, the completion without further turns is an empty array. Rows of any other side are
    ignored, but their pair stays.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, turn)))
    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("chosen"), side("rejected").alias("rejected"))
    differs = lambda c, r: (c["role"] != r["role"]) | (c["text"] != r["text"])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    first_difference = F.array_min(
        F.transform(F.slice("chosen", F.lit(1), shorter), lambda c, i: F.when(differs(c, F.get("rejected", i)), i))
    )
    split = pairs.withColumn("n_prompt_turns", F.coalesce(first_difference, shorter))
    rest = lambda name: F.transform(
        F.slice(name, F.col("n_prompt_turns") + 1, F.size(name)),
        lambda t: F.struct(_render(t).alias("text"), (t["role"] == trained_role).alias("trained")),
    )
    return split.select(
        "pair_id",
        "n_prompt_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), _render), "").alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
    )
