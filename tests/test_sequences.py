"""Bucketed ordered operators equal plain per-key windows, with many bucket boundaries."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorflow.operators.sequences import consecutive_pairs, max_before, runs_of_ones


def _rows(seed=3, n=600):
    # Made-up keyed series for the test: a hot key, a small key and a null key.
    rng = random.Random(seed)
    keys = ["hot"] * 8 + ["cold"] + [None]
    out = []
    for i in range(n):
        out.append((rng.choice(keys), i, rng.randrange(0, 5000), rng.random() < 0.6))
    return out


def test_runs_of_ones_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v int, f boolean").withColumn("f", F.col("f").cast("int"))
    runs = runs_of_ones(df, ["k"], [F.col("t")], "f", F.floor(F.col("t") / 7))
    def order(x):
        return (str(x[0]), x[1:])

    got = sorted(((r["k"], r["_start"]["t"], r["_end"]["t"], r["rows"]) for r in runs.collect()), key=order)
    w = Window.partitionBy("k").orderBy("t")
    plain = df.withColumn("grp", F.row_number().over(w) - F.row_number().over(Window.partitionBy("k", "f").orderBy("t")))
    want = sorted(
        (
            (r["k"], r["s"], r["e"], r["n"])
            for r in plain.where("f = 1").groupBy("k", "grp").agg(
                F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n")
            ).collect()
        ),
        key=order,
    )
    assert got == want
    assert any(k is None for k, *_ in got)


def test_max_before_and_pairs_match_plain_window(spark):
    df = spark.createDataFrame(_rows(seed=5), "k string, t int, v int, f boolean").where("k IS NOT NULL")
    got = {r["t"]: r["ref"] for r in max_before(df, ["k"], "t", "v", F.floor(F.col("t") / 11)).collect()}
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["t"]: r["ref"] for r in df.select("t", F.max("v").over(w).alias("ref")).collect()}
    assert got == want
    pairs = consecutive_pairs(df.select("k", "t"), ["k"], "t", F.floor(F.col("t") / 13))
    got_pairs = sorted((r["k"], r["prev"], r["cur"]) for r in pairs.collect())
    lag = df.select("k", F.lag("t").over(Window.partitionBy("k").orderBy("t")).alias("prev"), F.col("t").alias("cur"))
    want_pairs = sorted((r["k"], r["prev"], r["cur"]) for r in lag.where("prev IS NOT NULL").collect())
    assert got_pairs == want_pairs
