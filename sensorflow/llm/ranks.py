"""Running totals and ranks over ordered tables too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import staged


def running_totals(df: DataFrame, order: list[str], values: list[str], job: str) -> DataFrame:
    """Add ``before_<v>`` for each v of ``values``: its sum over all rows that come earlier in ``order``.

    The rows are dealt into ranges of ``order`` and written once; each range then sums up on its own and
    starts from the totals of the ranges before it. Only one row per range meets in a single task. Rows
    equal in ``order`` come one after another in an arbitrary, but fixed, sequence.
    """
    parts = staged(
        df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order]).withColumn("_range", F.spark_partition_id()), job
    )
    by_range = parts.groupBy("_range").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select("_range", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = parts.join(F.broadcast(starts), "_range")
    return joined.select(
        *df.columns, *[(F.col(f"_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"before_{v}") for v in values]
    )


def ranks_in_groups(df: DataFrame, keys: list[str], seed: Column, rank: str, slices: int = 1024) -> DataFrame:
    """Add ``rank``: each row's place, from 1, in its group's order by ``seed``, a 64-bit hash.

    A group may hold any share of the rows: it is cut into ``slices`` ranges of the hash, which are ranked
    apart, each after the counted rows of the ranges before it. Null keys form a group like any other.
    """
    df = df.withColumn("_seed", seed)
    df = df.withColumn("_slice", F.floor((F.col("_seed") / F.lit(2.0**64) + 0.5) * slices).cast("int"))
    counts = df.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_slice") == F.col("_s")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    inside = Window.partitionBy(*keys, "_slice").orderBy("_seed")
    ranked = df.withColumn("_place", F.row_number().over(inside))
    return (
        ranked.join(starts, same)
        .withColumn(rank, F.col("_start") + F.col("_place"))
        .drop("_seed", "_slice", "_s", "_start", "_place", *[f"_k{i}" for i in range(len(keys))])
    )
