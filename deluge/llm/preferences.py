"""Training examples from pairs of a preferred and a rejected conversation.

The turns that both begin with are the prompt, rendered once. What follows in either
is its completion, cut into segments that say whether they count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: before its role, before its text and after it.
TEMPLATE = ("<|", "|>\n", "\n")


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation (turns: conv_id, turn, role, text) with its turns in order as an array.

    Null roles become `user`, null texts are empty, and turns without a number come
    first. Turns that share a number are ordered by role and text. A null conv_id is an
    id like any other.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias(name))


def _rendered(turn: Column) -> Column:
    before, between, after = map(F.lit, TEMPLATE)
    return F.concat(before, turn["role"], between, turn["text"], after)


def _segments(turns: Column) -> Column:
    """Each turn as a text, with in_loss true for what the assistant says."""
    return F.transform(turns, lambda t: F.struct(_rendered(t).alias("text"), (t["role"] == "assistant").alias("in_loss")))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables of turns by conv_id.

    Returns conv_id, n_shared (turns that both begin with), prompt, and chosen and
    rejected, the two completions as arrays of (text, in_loss). Where one conversation
    is missing or the start of the other, its completion is empty.
    """
    pairs = conversations(chosen, "x").withColumnRenamed("conv_id", "other").join(
        conversations(rejected, "y"), F.col("other").eqNullSafe(F.col("conv_id")), "full")
    pairs = pairs.select(F.coalesce("conv_id", "other").alias("conv_id"),
                         *(F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>")).alias(c) for c in "xy"))
    # The shorter one is filled up with nulls, which equal no turn.
    differs = F.array_position(F.zip_with("x", "y", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    pairs = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("x")))
    after = F.col("n_shared") + 1
    return pairs.select(
        "conv_id", "n_shared",
        F.array_join(F.transform(F.slice("x", 1, F.col("n_shared")), _rendered), "").alias("prompt"),
        _segments(F.slice("x", after, F.size("x"))).alias("chosen"),
        _segments(F.slice("y", after, F.size("y"))).alias("rejected"))
