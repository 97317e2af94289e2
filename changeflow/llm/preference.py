"""Preference data: one prompt and two completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
END = "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _text(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END))


def _turns(side: str) -> Column:
    """The turns of a conversation, with no nulls left in them."""
    turns = F.coalesce(F.filter(F.col(side).cast(TURNS), lambda t: t.isNotNull()), F.array().cast(TURNS))
    said = {"role": F.lit("user"), "text": F.lit("")}
    return F.transform(turns, lambda t: F.struct(*[F.coalesce(t[c], other).alias(c) for c, other in said.items()]))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _text(t))), "")


def _trained(turns: Column) -> Column:
    """Character spans of the assistant's texts, with their end marks, in the rendered turns."""

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_header(turn))
        end = begin + F.length(_text(turn))
        own = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_format(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """Render the turns that both conversations share once, as the prompt, and the rest as completions.

    ``pairs`` has a key and the columns ``chosen`` and ``rejected``, each an array of turns with ``role`` and
    ``text``; other columns are left out.  Turns are shared as long as role and text are equal from the first
    turn on.  ``chosen_spans`` and ``rejected_spans`` are the parts of each completion, in characters, that a model
    is trained on: what the assistant says.  A null conversation has no turns, a null text is
    empty, and a null role is a user's.  Equal conversations give two empty completions.  Each row
    gets its own row back.
    """
    sides = ("chosen", "rejected")
    pairs = pairs.select(key, *(_turns(side).alias(side) for side in sides))
    apart = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    longest = F.greatest(F.size("chosen"), F.size("rejected"))
    pairs = pairs.withColumn("shared", F.when(apart > 0, apart - 1).otherwise(longest).cast("int"))
    rest = {side: F.slice(F.col(side), F.col("shared") + 1, F.size(side)) for side in sides}
    return pairs.select(
        key,
        F.col("shared").alias("prompt_turns"),
        _render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        *(_render(turns).alias(side) for side, turns in rest.items()),
        *(_trained(turns).alias(f"{side}_spans") for side, turns in rest.items()),
    )
