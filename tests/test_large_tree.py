"""The walk down a large tree against a plain one, and the batch dedupe against a loop over messages."""

import datetime as dt
import math

import numpy as np
import pytest

from sensorflow.functions.schema import FEATURES
from sensorflow.operators import scoring
from sensorflow.operators.models import OccupancyModels, TreeNode, models_from_tables, read_model_tables
from sensorflow.operators.scoring import score
from sensorflow.plans.scoring import score_large_tree


def test_large_tree_equals_a_plain_walk(spark, odd):
    nodes = {n.node_id: n for n in spark.read.parquet(f"{odd}/large_tree_nodes.parquet").collect()}
    rows = {r.seq: r for r in spark.read.parquet(f"{odd}/readings.parquet").collect()}
    found = score_large_tree(spark, odd).collect()
    assert len(found) == len(rows)
    for r in found:
        row, node, moves = rows[r.seq], nodes[0], 0
        if any(row[f] is None or not math.isfinite(row[f]) for f in FEATURES):
            assert (r.leaf_id, r.moves, r.prediction) == (None, None, None)
            continue
        while node.feature is not None and node.threshold is not None:
            child = node.left_id if float(np.float32(row[node.feature])) <= node.threshold else node.right_id
            if child not in nodes:
                break
            node, moves = nodes[child], moves + 1
        assert (r.leaf_id, r.moves, r.prediction) == (node.node_id, moves, node.prediction)


def test_native_scoring_walks_a_large_tree_alike(spark, odd):
    tables = read_model_tables(spark, odd) | {"tree_nodes": spark.read.parquet(f"{odd}/large_tree_nodes.parquet")}
    models = models_from_tables(tables)
    rows = spark.read.parquet(f"{odd}/readings.parquet").dropDuplicates(["seq"])
    found = {r.seq: (r.tree_leaf, r.tree_prediction) for r in score(rows, models, keep=["seq"]).collect()}
    assert len(models.nodes) > 20_000
    assert found == {r.seq: (r.leaf_id, r.prediction) for r in score_large_tree(spark, odd).collect()}


def tree_of(links):
    nodes = {i: TreeNode(i, 0, "CO2" if a is not None or b is not None else None, float(i), a, b, i) for i, (a, b) in links.items()}
    return OccupancyModels({}, {}, 0.0, {}, nodes)


def test_faulty_links_end_the_walk_and_circles_are_refused(spark, monkeypatch):
    links = {0: (1, 2), 1: (None, 3), 2: (99, 3), 3: (None, None)}  # one child missing, one unknown, one shared
    rows = spark.createDataFrame([(v, 0.0, 0.0, 0.0, 0.0) for v in (-5.0, 0.5, 1.5, 9.0)], "CO2 double, Temperature double, Humidity double, Light double, HumidityRatio double")
    for nodes in (255, 0):
        monkeypatch.setattr(scoring, "MAX_CASE_NODES", nodes)
        assert [r[0] for r in rows.select(scoring.tree_leaf(tree_of(links))).collect()] == [1, 2, 2, 3]
        with pytest.raises(ValueError, match="circle"):
            scoring.tree_leaf(tree_of({0: (1, None), 1: (0, None)}))
