"""Reports over a stored tree: per-node profile of labelled rows, and leaf rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.models import OccupancyModels
from sensorflow.operators.scoring import tree_leaf


_PATH_TYPE = "array<struct<node_id:bigint,op:string>>"


def reachable_paths(nodes: DataFrame) -> DataFrame:
    """``node_id, path``: every node reachable from the root, with the tests on its path.

    ``path`` lists, from the root down, each ancestor and the branch taken
    (``<=`` to its left child, ``>`` to its right). Every node climbs its parent
    links one level per step, for as many steps as the tree is deep: a linear
    chain of joins against the (tiny) link table. Nodes whose climb does not
    end at the root are not reachable; a missing or dangling child is never a
    parent link.
    """
    ids = nodes.select(F.col("node_id").alias("child"))
    parents = (
        nodes.select(
            F.col("node_id").alias("parent"),
            F.inline(
                F.array(
                    F.struct(F.col("left_id").alias("child"), F.lit("<=").alias("op")),
                    F.struct(F.col("right_id").alias("child"), F.lit(">").alias("op")),
                )
            ),
        )
        .where(F.col("child").isNotNull())
        .join(ids, "child", "left_semi")
    )
    climb = nodes.select("node_id", F.col("node_id").alias("at"), F.array().cast(_PATH_TYPE).alias("path"))
    depth_limit = nodes.agg(F.max("depth")).collect()[0][0] or 0
    for _ in range(int(depth_limit)):
        step = climb.join(parents, climb["at"] == parents["child"], "left")
        climb = step.select(
            "node_id",
            F.coalesce(F.col("parent"), F.col("at")).alias("at"),
            F.when(
                F.col("parent").isNotNull(),
                F.concat(F.array(F.struct(F.col("parent").alias("node_id"), F.col("op"))), F.col("path")),
            )
            .otherwise(F.col("path"))
            .cast(_PATH_TYPE)
            .alias("path"),
        )
    return climb.where(F.col("at") == 0).select("node_id", "path")


def node_paths(nodes: DataFrame) -> DataFrame:
    """``leaf_id, step, node_id, op`` for each node on the path to each leaf (a node without children)."""
    leaves = nodes.where(F.col("left_id").isNull() & F.col("right_id").isNull()).select(
        F.col("node_id").alias("leaf_id")
    )
    paths = reachable_paths(nodes).withColumnRenamed("node_id", "leaf_id").join(leaves, "leaf_id", "left_semi")
    return paths.select("leaf_id", F.posexplode("path").alias("step", "s")).select(
        "leaf_id", F.col("step").cast("int").alias("step"), "s.node_id", "s.op"
    )


def leaf_rules(nodes: DataFrame) -> DataFrame:
    """One row per leaf and step: the feature test taken at each node on the path."""
    paths = node_paths(nodes)
    info = nodes.select("node_id", "feature", "threshold")
    preds = nodes.select(F.col("node_id").alias("leaf_id"), F.col("prediction").alias("leaf_prediction"))
    return paths.join(info, "node_id").join(preds, "leaf_id").select(
        "leaf_id", "step", "node_id", "feature", "op", "threshold", "leaf_prediction"
    )


def profile(rows: DataFrame, nodes: DataFrame, models: OccupancyModels) -> DataFrame:
    """Rows reaching each node, by label, with Gini impurity and majority class.

    Rows are first counted per (stopping node, label), a tiny table; only that
    table is expanded along each node's path, so the big input is read once and never
    multiplied by the tree depth. Nodes no row reaches appear with n = 0.
    """
    per_leaf = rows.groupBy(tree_leaf(models).alias("leaf_id")).agg(
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n1"),
    )
    # Each node where a row can stop counts the row at itself and at every ancestor.
    on_path = reachable_paths(nodes).select(
        F.col("node_id").alias("leaf_id"),
        F.explode(F.concat(F.array(F.col("node_id")), F.transform("path", lambda s: s["node_id"]))).alias("node_id"),
    )
    per_node = per_leaf.join(on_path, "leaf_id").groupBy("node_id").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    n0 = F.coalesce(F.col("n0"), F.lit(0)).cast("bigint")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("bigint")
    joined = nodes.join(per_node, "node_id", "left").select(
        "node_id", "depth", "feature", "threshold", "prediction", n0.alias("n0"), n1.alias("n1")
    )
    n = F.col("n0") + F.col("n1")
    majority = F.when(n > 0, F.when(F.col("n1") > F.col("n0"), 1).otherwise(0)).cast("bigint")
    return joined.select(
        "node_id",
        "depth",
        "feature",
        "threshold",
        n.alias("n"),
        "n0",
        "n1",
        F.when(
            n > 0,
            F.lit(1.0) - (F.col("n0") / n) * (F.col("n0") / n) - (F.col("n1") / n) * (F.col("n1") / n),
        ).alias("gini"),
        majority.alias("majority"),
        F.when(majority.isNotNull(), majority == F.col("prediction")).alias("agrees"),
    )
