"""Scoring with a decision tree of any size: whole batches of rows walk down together over arrays of its nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sensorflow.operators.models import MAX_TREE_NODES

SCORES = "leaf_id long, moves int, prediction long"


class TreeWalk:
    """The tree's nodes by place. ``left`` and ``right`` hold the places of children, -1 where a walk cannot go on."""

    def __init__(self, nodes: pd.DataFrame, features: tuple[str, ...]):
        nodes = nodes.sort_values("node_id")
        self.ids = nodes["node_id"].to_numpy(dtype=np.int64)
        self.prediction = nodes["prediction"].to_numpy(dtype=np.int64)
        self.threshold = nodes["threshold"].to_numpy(dtype=np.float64)
        self.feature = nodes["feature"].map({f: i for i, f in enumerate(features)}).fillna(-1).to_numpy(dtype=np.int64)
        self.left, self.right = self.places(nodes["left_id"]), self.places(nodes["right_id"])
        ends = (self.feature < 0) | np.isnan(self.threshold)
        self.left[ends] = self.right[ends] = -1

    def places(self, ids: pd.Series) -> np.ndarray:
        wanted = ids.astype("Int64").fillna(-1).to_numpy(dtype=np.int64)
        at = np.minimum(np.searchsorted(self.ids, wanted), len(self.ids) - 1)
        return np.where(ids.notna().to_numpy() & (self.ids[at] == wanted), at, -1)

    def walk(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each row of feature values ends, and after how many moves; values compare as 32-bit floats."""
        values = values.astype(np.float32).astype(np.float64)
        at = np.full(len(values), int(np.searchsorted(self.ids, 0)))
        moves, going = np.zeros(len(values), dtype=np.int32), np.arange(len(values))
        while len(going):
            here = at[going]
            low = values[going, self.feature[here]] <= self.threshold[here]
            child = np.where(low, self.left[here], self.right[here])
            going, child = going[child >= 0], child[child >= 0]
            at[going] = child
            moves[going] += 1
        return at, moves


def score_by_walking(rows: DataFrame, nodes: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """``seq`` of each row with the node where its walk from node 0 ends, the moves there and the node's prediction.

    All three are null when a feature is null or not finite. A walk ends at a node without children, or whose feature,
    threshold or chosen child is missing. The nodes, a model's size, go to every task.
    """
    columns = nodes.select("node_id", "feature", "threshold", "left_id", "right_id", "prediction")
    held = columns.limit(MAX_TREE_NODES + 1).toPandas()
    if len(held) > MAX_TREE_NODES:
        raise ValueError(f"the tree has over {MAX_TREE_NODES} nodes, too many to send to every task")
    shared = rows.sparkSession.sparkContext.broadcast(TreeWalk(held, features))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = shared.value
        for batch in batches:
            values = batch[list(features)].to_numpy(dtype=np.float64)
            usable = np.isfinite(values).all(axis=1)
            at, moves = tree.walk(np.where(usable[:, None], values, 0.0))
            found = {"leaf_id": tree.ids[at], "moves": moves, "prediction": tree.prediction[at]}
            scores = {k: pd.Series(v, index=batch.index, dtype="Int64").where(usable) for k, v in found.items()}
            yield pd.DataFrame({"seq": batch["seq"], **scores})

    return rows.select("seq", *features).mapInPandas(score, f"seq long, {SCORES}")
