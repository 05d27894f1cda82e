"""Preference pairs: a shared prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: role and text are put in, the closing mark belongs to the turn.
OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """Each conversation's turns in order. Rows equal in every column are one turn.

    A conversation becomes one value, as its rendered text will be.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("_turn")).distinct()
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(MIDDLE), turn["text"], F.lit(CLOSE))


def _spans(turns: Column, trained_role: str) -> Column:
    """Where the trained parts of the joined turns lie: text and closing mark of each turn in the given role."""

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        start = state["at"] + F.length(F.concat(F.lit(OPEN), turn["role"], F.lit(MIDDLE)))
        span = F.struct(start.alias("start"), end.alias("end"))
        grown = F.when(turn["role"] == trained_role, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), grown.alias("spans"))

    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    first = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))
    return F.aggregate(turns, first, step, lambda s: s["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training pair for each conversation that both tables hold (``conv_id``, ``turn``, ``role``, ``text``).

    The turns that both begin with, equal in role and text, are written once as ``prompt``; what follows is
    ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` are the character spans of the completions,
    end exclusive, that training learns from: the replies, not what users say between them. ``prompt_turns`` counts
    the shared turns. If one conversation begins with all of the other, the other's completion is empty; if they
    are equal, both are.

    Null roles and texts count as empty. Turns sort by number, then role and text; repeated rows count once. Rows
    without ``conv_id`` belong to no conversation and are left out. Other columns are not read.
    """
    pairs = _turns(chosen, "_c").join(_turns(rejected, "_r"), "conv_id")
    same = F.zip_with(
        "_c", "_r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    first_other = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(first_other > 0, first_other - 1).otherwise(F.size("_c")))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    def text(turns: Column) -> Column:
        return F.array_join(F.transform(turns, _rendered), "")

    return pairs.select(
        "conv_id",
        "prompt_turns",
        text(F.slice("_c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        text(rest("_c")).alias("chosen"),
        text(rest("_r")).alias("rejected"),
        _spans(rest("_c"), trained_role).alias("chosen_mask"),
        _spans(rest("_r"), trained_role).alias("rejected_mask"),
    )
