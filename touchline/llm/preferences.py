"""Format preference pairs: one prompt and two completions to compare.

A pair is a chosen and a rejected conversation. The turns that both start with
are rendered once as the prompt; what follows is rendered per side, with a
mask of the characters that a model should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), body(t))), "")


def learned(turns: Column, role: str) -> Column:
    """[start, end) of the texts of ``role``, end mark included, in characters of the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(header(turn))
        end = begin + F.length(body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))
    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per pair: prompt, both completions and their masks.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text.
    Repeated rows count once; turns with one number follow each other by role
    and text; a NULL text is empty. Conversations that are equal, or of which
    one continues the other, give an empty completion. A pair with one side
    has that side's turns as completion and no prompt. Rows without a pair_id
    are left out, as are other columns. A conversation must fit in a row."""
    def side(name: str) -> Column:
        turn = F.struct("turn", "role", "text")
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differ = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)) - 1
    split = pairs.withColumn("shared_turns", F.least(differ, F.size("chosen"), F.size("rejected")).cast("int"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("shared_turns") + 1, F.size(name) + 1)
    parts = split.select("pair_id", "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"),
                         rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select("pair_id", "shared_turns", rendered(F.col("prompt")).alias("prompt"),
                        rendered(F.col("chosen")).alias("chosen"), learned(F.col("chosen"), role).alias("chosen_mask"),
                        rendered(F.col("rejected")).alias("rejected"),
                        learned(F.col("rejected"), role).alias("rejected_mask"))
