"""Mixing sources to target shares of the words by fitting subset sums.

A source takes whole documents: first as many full rounds of all of them as fit its target, then a subset whose
words add up to what remains. Documents of equal length are interchangeable, so the subset is found on the table
of counts by exact length, and seeded ranks pick the documents of each length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.ranks import ranks_in_groups, running_totals
from sensorflow.llm.tables import WORD, documents, staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Budgets up to this many words are fitted by dynamic programming alone.
KNAPSACK_WORDS = 1 << 14


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up as close to ``budget`` as possible.

    Of a large budget, even shares of every length fill most, then the longest documents that still fit. What
    remains, some thousand words or two of the longest documents, goes to a bounded knapsack that finds the best of
    all sums: bit s of ``reach`` tells whether the parcels so far can add up to s words.
    """
    take = np.zeros(len(lengths), dtype=np.int64)
    total = int((lengths * counts).sum())
    if not len(lengths) or budget <= 0:
        return take
    if budget >= total:
        return counts.astype(np.int64)
    slack = max(KNAPSACK_WORDS, 2 * int(lengths.max()))
    share = max(0.0, (budget - slack) / total)
    take[:] = np.floor(counts * share)
    rest = budget - int((take * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[i] - take[i]), max(0, rest - slack) // int(lengths[i]))
        take[i] += more
        rest -= more * int(lengths[i])

    parcels = []  # (length index, how many): 1, 2, 4 ... and a remainder reach every count
    for i in range(len(lengths)):
        left, size = min(int(counts[i] - take[i]), (rest + slack) // int(lengths[i])), 1
        while left > 0:
            parcels.append((i, min(size, left)))
            left -= size
            size *= 2
    mask = (1 << (rest + slack + 1)) - 1
    reach, steps = 1, []
    for i, n in parcels:
        steps.append(reach)
        reach |= (reach << (n * int(lengths[i]))) & mask
        if reach >> rest & 1:
            break
    under = (reach & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = reach >> rest
    over = rest + (above & -above).bit_length() - 1 if above else under
    best = under if rest - under <= over - rest else over
    for (i, n), before in zip(reversed(parcels[: len(steps)]), reversed(steps)):
        if not before >> best & 1:
            best -= n * int(lengths[i])
            take[i] += n
    return take


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``: its words in the mix.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of all sizes. None gets more
    than ``max_repeats`` times its size; what that leaves is shared again by weight. In the end every source has
    min(cap, level * weight) for one level, which the running sums by cap per weight give directly.
    """
    n = len(weights)
    ranked = running_totals(sizes.withColumn("_one", F.lit(1)), ["source"], ["_one"], "mix_sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before__one") % n + 1).cast("int"))
    ranked = ranked.withColumn("_w", weight).withColumn("_cap", (max_repeats * F.col("source_size")).cast("double"))
    ranked = ranked.withColumn("_ratio", F.col("_cap") / F.col("_w")).drop("before__one", "_one")
    sums = running_totals(ranked, ["_ratio", "source"], ["_cap", "_w"], "mix_levels")
    totals = sizes.agg(F.sum("source_size").cast("double").alias("_all")).crossJoin(ranked.agg(F.sum("_w").alias("_weights")))
    level = (F.col("_all") - F.col("before__cap")) / (F.col("_weights") - F.col("before__w"))
    first = sums.crossJoin(F.broadcast(totals)).where(level <= F.col("_ratio")).agg(F.max(level).alias("_level"))
    return ranked.crossJoin(F.broadcast(first)).select(
        "source", "source_size", F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its length in words). Adds ``source_size``, ``target`` and
    ``copies``: 0 to ``max_repeats``. A source's taken words differ from its target by less than one document.
    Null sources form one source. Documents without words are never taken. Rows that repeat an id count as documents
    of their own. Other columns pass through, but for those named like the added ones, which are replaced. The choice depends only on the rows and ``seed``, so reruns agree.
    """
    added = ("source_size", "target", "copies")
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size", *added)]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    docs = staged(docs.select("doc_id", "source", "size", row.alias("_row")), "mix_documents")
    counts = staged(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix_lengths")
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = staged(source_targets(sizes, weights, max_repeats), "mix_targets")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        # One source's lengths: k different ones need k * k / 2 words, so even a huge source has few.
        g = lengths.sort_values("size")
        size, n = g["size"].to_numpy(), g["n"].to_numpy()
        whole = int((size * n).sum())
        rounds = min(max_repeats, int(g["target"].iloc[0] // whole)) if whole else 0
        budget = round(g["target"].iloc[0] - rounds * whole) if rounds < max_repeats else 0
        return pd.DataFrame({"source": g["source"], "size": size, "rounds": rounds, "extra": fit_lengths(size, n, budget)})

    joined = counts.where("size > 0").join(targets, counts["source"].eqNullSafe(targets["source"])).select(
        counts["source"], "size", "n", "target"
    )
    chosen = joined.groupBy("source").applyInPandas(fit, "source string, size long, rounds int, extra long")
    chosen = staged(chosen, "mix_choice").select(F.col("source").alias("_cs"), F.col("size").alias("_cz"), "rounds", "extra")
    ranked = ranks_in_groups(docs, ["source", "size"], F.xxhash64(F.lit(seed), F.col("doc_id")), "_rank")
    goals = targets.withColumnRenamed("source", "_ts")
    return (
        ranked.join(chosen, F.col("source").eqNullSafe(F.col("_cs")) & (F.col("size") == F.col("_cz")), "left")
        .join(goals, F.col("source").eqNullSafe(F.col("_ts")), "left")
        .withColumn("copies", F.coalesce(F.col("rounds") + (F.col("_rank") <= F.col("extra")).cast("int"), F.lit(0)))
        .select("doc_id", "source", "size", *[F.col(f"_row.c{i}").alias(c) for i, c in enumerate(others)], *added)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: each one's size, its source's target, and the words of it that are taken."""
    sized = documents(spark, folder, "doc_id", "source", "text").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
