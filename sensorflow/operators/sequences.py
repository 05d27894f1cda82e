"""Order-dependent operators per key that stay balanced when one key is huge.

A window ``partitionBy(room).orderBy(t)`` puts every row of a room into one
task; when one room holds a third of the data, that task holds a third of the
data. These helpers split each key's ordered sequence into buckets of the
ordering value, run the window per ``(key, bucket)``, and stitch buckets
together with a small per-bucket summary table (one row per key and bucket)
whose window per key is short. Results equal the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``on`` where null matches null (``<=>``), keeping one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order: str, bucket: Column
) -> DataFrame:
    """Every pair of consecutive ``order`` values per key: ``keys, prev, cur``.

    ``df`` must hold distinct ``(keys, order)`` rows; ``bucket`` is a column
    monotone in ``order`` (for example its day) that splits hot keys.
    """
    keys = list(keys)
    b = df.select(*keys, order, bucket.alias("_b"))
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    within = (
        b.select(*keys, F.lag(order).over(w).alias("prev"), F.col(order).alias("cur"))
        .where(F.col("prev").isNotNull())
    )
    ends = b.groupBy(*keys, "_b").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    across = (
        ends.select(*keys, F.lag("_last").over(wk).alias("prev"), F.col("_first").alias("cur"))
        .where(F.col("prev").isNotNull())
    )
    return within.unionByName(across)


def max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column, out: str = "ref"
) -> DataFrame:
    """Adds ``out``: the max of ``value`` over rows of the same key with smaller ``order``.

    ``order`` must be unique per key. Rows are bucketed by ``bucket`` (monotone
    in ``order``); the running max inside a bucket is combined with the max of
    all earlier buckets from a per-bucket summary.
    """
    keys = list(keys)
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_within", F.max(value).over(w))
    summary = b.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    wk = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select(*keys, "_b", F.max("_bmax").over(wk).alias("_earlier"))
    joined = join_null_safe(within, earlier, [*keys, "_b"])
    return joined.withColumn(out, F.greatest("_within", "_earlier")).drop("_b", "_within", "_earlier")


def runs_of_ones(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str, bucket: Column
) -> DataFrame:
    """Maximal runs of consecutive rows with ``flag == 1`` per key.

    ``order`` is a list of columns giving a total order within each key;
    ``bucket`` must be monotone in that order. Returns ``keys``, ``_start``
    (the run's first order struct), ``_end`` (its last) and ``rows``.

    A row starts a run when its flag is 1 and the previous row's is not. Inside
    a bucket the previous row comes from ``lag``; for a bucket's first row it is
    the last row of the previous non-empty bucket (from the summary table). A
    row's run start is the latest start at or before it in its bucket, or, when
    its bucket has none before it, the latest start in any earlier bucket.
    """
    keys = list(keys)
    sort_key = F.struct(*order)
    b = df.select(*keys, sort_key.alias("_o"), F.col(flag).alias("_f"), bucket.alias("_b"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    last_flag = (
        b.groupBy(*keys, "_b")
        .agg(F.max_by("_f", "_o").alias("_last_f"))
        .select(*keys, "_b", F.lag("_last_f").over(wk).alias("_prev_bucket_f"))
    )
    wb = Window.partitionBy(*keys, "_b").orderBy("_o")
    flagged = join_null_safe(b, last_flag, [*keys, "_b"]).withColumn(
        "_prev_f", F.coalesce(F.lag("_f").over(wb), F.col("_prev_bucket_f"))
    )
    flagged = flagged.withColumn(
        "_start",
        F.when((F.col("_f") == 1) & ~F.coalesce(F.col("_prev_f") == 1, F.lit(False)), F.col("_o")),
    )
    running = Window.partitionBy(*keys, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_run_in_bucket", F.max("_start").over(running))
    starts = flagged.groupBy(*keys, "_b").agg(F.max("_start").alias("_bstart"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.select(*keys, "_b", F.max("_bstart").over(earlier).alias("_carried"))
    ones = (
        join_null_safe(flagged.where(F.col("_f") == 1), carried, [*keys, "_b"])
        .withColumn("_run", F.coalesce("_run_in_bucket", "_carried"))
    )
    return ones.groupBy(*keys, "_run").agg(
        F.max("_o").alias("_end"), F.count(F.lit(1)).alias("rows")
    ).withColumnRenamed("_run", "_start")
