"""Connected components of a graph of any size, its edges and labels never leaving the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import staged


def components(edges: DataFrame, job: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``edges`` (``a``, ``b``).

    Alternates two steps until every component is a star around its root: every node links its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of a component's size. Edges
    of a node to itself are ignored.
    """

    def stars(edges: DataFrame) -> bool:
        """Whether each node has one root, which has no other."""
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), "b")).groupBy("a")
        return ends.agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low != high").count() == 0

    # Edges point from the larger node to the smaller.
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), job)
    edges = edges.distinct()
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
