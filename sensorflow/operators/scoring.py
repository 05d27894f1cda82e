"""Scoring with stored models as native Spark expressions.

The scaler and logistic model become one arithmetic expression and the tree a
nested ``CASE``, or a walk over arrays of its nodes if it is large, all with the
parameters as literals. Scoring is a narrow,
whole-stage-codegen projection: no shuffle, no Python, and the same code serves
tables and streams. A row with any null or non-finite feature gets null scores
instead of a silent answer (``NaN > 0`` is true in Spark).

``LinearOccupancyScorer`` and ``TreeOccupancyScorer`` wrap the expressions as ML
``Transformer`` stages, so they chain in a ``PipelineModel``: linear first,
then the tree. ``apply_python_model`` scores with any Python object that has
``predict`` (and optionally ``transform``), one call per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import all_finite, float32
from sensorflow.functions.schema import FEATURES
from sensorflow.operators.models import OccupancyModels

FeatureGetter = Callable[[str], Column]

#: Trees up to this size become one nested ``CASE``, which compiles to code; larger ones are walked over arrays.
MAX_CASE_NODES = 255


def _plain(name: str) -> Column:
    return F.col(name)


def scorable(get: FeatureGetter = _plain, features: tuple[str, ...] = FEATURES) -> Column:
    return all_finite([get(f) for f in features])


def standardized(models: OccupancyModels, feature: str, get: FeatureGetter = _plain) -> Column:
    """``(x - mean) / scale`` with the stored statistics of that feature."""
    return (get(feature) - F.lit(models.means[feature])) / F.lit(models.scales[feature])


def linear_margin(models: OccupancyModels, get: FeatureGetter = _plain) -> Column:
    """``intercept + sum(weight * z)``, summed in model feature order."""
    margin = F.lit(models.intercept)
    for f in models.features:
        margin = margin + F.lit(models.weights[f]) * standardized(models, f, get)
    return margin


def linear_class(margin: Column) -> Column:
    """1 when the margin is > 0; a margin of exactly 0 gives class 0."""
    return F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _tree_expr(
    models: OccupancyModels, get: FeatureGetter, leaf_value: Callable[[int], Column]
) -> Column:
    nodes = models.nodes

    def value(feature: str) -> Column:
        v = get(feature)
        return float32(v) if models.tree_float32 else v

    def branch(child: int | None, parent: int) -> Column:
        # A missing or dangling child ends the walk at the parent.
        return build(child) if child is not None and child in nodes else leaf_value(parent)

    def build(node_id: int) -> Column:
        node = nodes[node_id]
        if node.is_leaf or node.threshold is None or node.feature not in models.features:
            return leaf_value(node_id)
        return F.when(
            value(node.feature) <= F.lit(node.threshold), branch(node.left_id, node_id)
        ).otherwise(branch(node.right_id, node_id))

    return build(0)


def _from_the_root(models: OccupancyModels) -> tuple[list[int], int]:
    """The ids of the nodes that walks can reach, parents first, and the most moves a walk makes."""
    nodes = models.nodes

    def children(node_id: int) -> list[int]:
        return [c for c in (nodes[node_id].left_id, nodes[node_id].right_id) if c in nodes]

    parents, found = {0: 0}, [0]
    for node_id in found:
        for child in children(node_id):
            if child not in parents:
                found.append(child)
            parents[child] = parents.get(child, 0) + 1
    moves, order = {0: 0}, [0] if not parents[0] else []
    for node_id in order:
        for child in children(node_id):
            moves[child] = max(moves.get(child, 0), moves[node_id] + 1)
            parents[child] -= 1
            if not parents[child]:
                order.append(child)
    if len(order) < len(found):
        raise ValueError("the tree's links lead in a circle")
    return order, max(moves.values())


def _tree_walk(models: OccupancyModels, get: FeatureGetter, order: list[int], moves: int) -> Column:
    """The place in ``order`` where a row's walk ends.

    The tree becomes arrays by place (feature, threshold, children), written as text that Spark reads once, when it plans
    the query. A row follows them for as many steps as any walk takes; a place without a way on leads to itself.
    """
    place = {node_id: i for i, node_id in enumerate(order)}
    position = {f: i + 1 for i, f in enumerate(models.features)}
    features, thresholds, children = [], [], []
    for i, node_id in enumerate(order):
        node = models.nodes[node_id]
        walks_on = node.feature in position and node.threshold is not None
        features.append(position[node.feature] if walks_on else 1)
        thresholds.append(repr(node.threshold) if walks_on else "0.0")
        children += [place.get(child, i) if walks_on else i for child in (node.left_id, node.right_id)]

    feature, threshold, child = _array(features, "int"), _array(thresholds, "double"), _array(children, "int")
    row = F.array(*[float32(get(f)) if models.tree_float32 else get(f) for f in models.features])

    def step(at: Column, _: Column) -> Column:
        low = F.element_at(row, F.element_at(feature, at + 1)) <= F.element_at(threshold, at + 1)
        return F.element_at(child, 2 * at + F.when(low, 1).otherwise(2))

    return F.aggregate(F.sequence(F.lit(0), F.lit(moves)), F.lit(0), step)


def _array(values: list, kind: str) -> Column:
    """A constant array, quick to build whatever its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _tree_value(models: OccupancyModels, get: FeatureGetter, value_of: Callable[[int], int]) -> Column:
    """``value_of`` the node where a row's walk ends."""
    order, moves = _from_the_root(models)
    if len(order) <= MAX_CASE_NODES:
        return _tree_expr(models, get, lambda n: F.lit(value_of(n)).cast("long"))
    return F.element_at(_array([value_of(n) for n in order], "long"), _tree_walk(models, get, order, moves) + 1)


def tree_leaf(models: OccupancyModels, get: FeatureGetter = _plain) -> Column:
    """Id of the leaf a row reaches: ``value <= threshold`` goes to ``left_id``.

    A node without children is a leaf. Should a branch lead nowhere (a missing
    feature, threshold or child, or a child id that is no node), the walk stops at that node.
    """
    return _tree_value(models, get, lambda n: n)


def tree_class(models: OccupancyModels, get: FeatureGetter = _plain) -> Column:
    return _tree_value(models, get, lambda n: models.nodes[n].prediction)


def score_columns(models: OccupancyModels, get: FeatureGetter = _plain) -> dict[str, Column]:
    """linear_margin, linear_prediction, tree_leaf, tree_prediction; null unless scorable."""
    ok = scorable(get, models.features)
    margin = linear_margin(models, get)
    return {
        "linear_margin": F.when(ok, margin),
        "linear_prediction": F.when(ok, linear_class(margin)),
        "tree_leaf": F.when(ok, tree_leaf(models, get)),
        "tree_prediction": F.when(ok, tree_class(models, get)),
    }


def score(df: DataFrame, models: OccupancyModels, keep: list[str] | None = None) -> DataFrame:
    """Add the four score columns to flat feature columns."""
    cols = score_columns(models)
    base = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*base, *[e.alias(n) for n, e in cols.items()])


def standardize(df: DataFrame, models: OccupancyModels, keep: list[str]) -> DataFrame:
    """``z_<feature>`` per feature; null when the value is null or non-finite."""
    return df.select(
        *keep,
        *[
            F.when(all_finite([F.col(f)]), standardized(models, f)).alias(f"z_{f}")
            for f in models.features
        ],
    )


class _ModelStage(Transformer):
    """A scoring stage that writes into the ``fields`` struct of points or a flat column."""

    def __init__(self, models: OccupancyModels, output: str, nested: bool = True):
        super().__init__()
        self.models = models
        self.output = output
        self.nested = nested

    def _getter(self) -> FeatureGetter:
        return (lambda f: F.col(f"fields.{f}")) if self.nested else _plain

    def _expr(self, get: FeatureGetter) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get = self._getter()
        expr = F.when(scorable(get, self.models.features), self._expr(get))
        if self.nested:
            return dataset.withColumn("fields", F.col("fields").withField(self.output, expr))
        return dataset.withColumn(self.output, expr)


class LinearOccupancyScorer(_ModelStage):
    """Scales the features and adds the logistic model's class."""

    def __init__(self, models: OccupancyModels, output: str = "linear_prediction", nested: bool = True):
        super().__init__(models, output, nested)

    def _expr(self, get: FeatureGetter) -> Column:
        return linear_class(linear_margin(self.models, get))


class TreeOccupancyScorer(_ModelStage):
    """Routes raw features through the tree and adds the leaf's class."""

    def __init__(self, models: OccupancyModels, output: str = "tree_prediction", nested: bool = True):
        super().__init__(models, output, nested)

    def _expr(self, get: FeatureGetter) -> Column:
        return tree_class(self.models, get)


def scoring_pipeline(models: OccupancyModels, nested: bool = True):
    """Linear then tree, as one ``PipelineModel``; works on batch and streaming frames."""
    from pyspark.ml import PipelineModel

    return PipelineModel(
        stages=[LinearOccupancyScorer(models, nested=nested), TreeOccupancyScorer(models, nested=nested)]
    )


def apply_python_model(
    df: DataFrame,
    model,
    features: tuple[str, ...] = FEATURES,
    output: str = "prediction",
    output_type: T.DataType = T.LongType(),
    transformer=None,
) -> DataFrame:
    """Score with a caller's Python model, one ``predict`` call per Arrow batch.

    ``model`` needs ``predict(matrix)``; ``transformer`` (for example a fitted
    scaler) needs ``transform(matrix)`` and runs first. Both are broadcast once.
    Rows with a null or non-finite feature get a null prediction and are not
    passed to the model. Works on streaming frames too.
    """
    sc = df.sparkSession.sparkContext
    shipped = sc.broadcast((model, transformer))
    out_schema = T.StructType(df.schema.fields + [T.StructField(output, output_type)])
    cols = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        mdl, tfm = shipped.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            ok = np.isfinite(x).all(axis=1)
            pred = pd.Series([None] * len(pdf), dtype="object")
            if ok.any():
                xs = x[ok]
                if tfm is not None:
                    xs = tfm.transform(xs)
                pred[ok] = list(np.asarray(mdl.predict(xs)))
            out = pdf.copy()
            out[output] = pred.to_numpy()
            yield out

    return df.mapInPandas(run, out_schema)


def score_messages(messages: DataFrame, models: OccupancyModels, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse and judge topic messages, then score the valid ones.

    Returns ``(scored, judged)``-style columns in one frame: every message with
    its ``verdict``; valid messages also carry both predictions. Parsing,
    judging and scoring fuse into one narrow projection.
    """
    from sensorflow.functions.messages import judge_messages

    judged = judge_messages(messages, keep=keep)
    cols = score_columns(models)
    valid = F.col("verdict") == "valid"
    return judged.select(
        "*",
        F.when(valid, cols["linear_prediction"]).alias("linear_prediction"),
        F.when(valid, cols["tree_prediction"]).alias("tree_prediction"),
    )
