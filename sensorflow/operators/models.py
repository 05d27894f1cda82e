"""Model tables: the scaler, the logistic weights and the tree, with metadata.

Models are stored as four small Parquet tables in one folder:

* ``scaler_params``  position, feature, mean, scale, n
* ``linear_weights`` position (-1 for the intercept), feature, weight
* ``tree_nodes``     node_id (0 is the root), depth, feature, threshold, left_id, right_id,
  prediction, n, class_counts
* ``model_meta``     model, format_version, features, classes, label, float32_inputs, trained_at

They are model-sized, so loading collects them to the driver and scoring turns the
parameters into literals inside native expressions. The size of a tree is checked.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.schema import FEATURES, LABEL

FORMAT_VERSION = 1
MODEL_TABLES = ("scaler_params", "linear_weights", "tree_nodes", "model_meta")
# The most nodes that are sent to every task, some 50 MB of them.
MAX_TREE_NODES = 1_000_000
# Problems under which a tree is still scored: a walk ends where it cannot go on.
SCORABLE_PROBLEMS = ("bad_child", "unknown_feature")

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)
LINEAR_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
TREE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("prediction", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("class_counts", T.ArrayType(T.LongType())),
    ]
)
META_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("format_version", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("classes", T.ArrayType(T.LongType())),
        T.StructField("label", T.StringType()),
        T.StructField("float32_inputs", T.BooleanType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TreeNode:
    node_id: int
    depth: int
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    prediction: int

    @property
    def is_leaf(self) -> bool:
        return self.left_id is None and self.right_id is None


@dataclass(frozen=True)
class OccupancyModels:
    """Scaler statistics, logistic weights and tree nodes, bound by feature name."""

    means: dict[str, float]
    scales: dict[str, float]
    intercept: float
    weights: dict[str, float]
    nodes: dict[int, TreeNode]
    tree_float32: bool = False
    features: tuple[str, ...] = FEATURES
    meta: dict[str, dict] = field(default_factory=dict)


def model_table_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder.rstrip('/')}/{name}.parquet" for name in MODEL_TABLES}


def read_model_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in model_table_paths(folder).items()}


def models_from_tables(tables: dict[str, DataFrame]) -> OccupancyModels:
    """Collect the (model-sized) tables and bind parameters by feature name."""
    scaler = tables["scaler_params"].collect()
    linear = tables["linear_weights"].collect()
    nodes = tables["tree_nodes"].limit(MAX_TREE_NODES + 1).collect()
    if len(nodes) > MAX_TREE_NODES:
        raise ValueError(f"the tree has over {MAX_TREE_NODES} nodes, too many to send to every task")
    meta_rows = tables["model_meta"].collect() if "model_meta" in tables else []
    meta = {r["model"]: r.asDict() for r in meta_rows}
    tree_meta = meta.get("tree", {})
    intercepts = [r["weight"] for r in linear if r["position"] == -1]
    if not intercepts:
        raise ValueError("linear model has no intercept (position -1)")
    return OccupancyModels(
        means={r["feature"]: float(r["mean"]) for r in scaler},
        scales={r["feature"]: float(r["scale"]) for r in scaler},
        intercept=float(intercepts[0]),
        weights={r["feature"]: float(r["weight"]) for r in linear if r["position"] >= 0},
        nodes={
            int(r["node_id"]): TreeNode(
                int(r["node_id"]),
                int(r["depth"]),
                r["feature"],
                None if r["threshold"] is None else float(r["threshold"]),
                None if r["left_id"] is None else int(r["left_id"]),
                None if r["right_id"] is None else int(r["right_id"]),
                int(r["prediction"]),
            )
            for r in nodes
        },
        tree_float32=bool(tree_meta.get("float32_inputs") or False),
        features=tuple(tree_meta.get("features") or FEATURES),
        meta=meta,
    )


def load_models(spark: SparkSession, folder: str) -> OccupancyModels:
    """Load and check the model tables once, at job start.

    A tree whose links or features are faulty is scored as far as walks lead, with a warning. Other problems, such as
    a missing scale, leave nothing to score with and fail the job.
    """
    tables = read_model_tables(spark, folder)
    found = validate_model_tables(tables).groupBy("model", "problem").agg(F.count(F.lit(1)), F.min("position")).collect()
    for fatal in (True, False):
        listed = ", ".join(f"{m}:{p}@{at} ({n} times)" for m, p, n, at in found if (p not in SCORABLE_PROBLEMS) == fatal)
        if listed and fatal:
            raise ValueError(f"model tables in {folder} are inconsistent: {listed}")
        if listed:
            warnings.warn(f"the tree in {folder} has faults, at which walks end: {listed}", stacklevel=2)
    return models_from_tables(tables)


def save_model_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the four tables (overwriting) into ``folder``."""
    for name, path in model_table_paths(folder).items():
        tables[name].coalesce(1).write.mode("overwrite").parquet(path)


def meta_rows(
    spark: SparkSession,
    float32_tree: bool,
    features: tuple[str, ...] = FEATURES,
    classes: tuple[int, ...] = (0, 1),
    trained_at: _dt.datetime | None = None,
) -> DataFrame:
    at = trained_at or _dt.datetime.now(_dt.timezone.utc)
    rows = [
        ("scaler", FORMAT_VERSION, list(features), None, LABEL, False, at),
        ("linear", FORMAT_VERSION, list(features), list(classes), LABEL, False, at),
        ("tree", FORMAT_VERSION, list(features), list(classes), LABEL, float32_tree, at),
    ]
    return spark.createDataFrame(rows, META_SCHEMA)


def validate_model_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every problem found in the model tables; consistent tables give no rows.

    Columns: model, problem, position. Checks: format version, feature order
    against the metadata, scales, the intercept, tree features, child links
    and depths, and the class lists. The metadata table has one row per model,
    so it is read to the driver and used as literals.
    """
    scaler = tables["scaler_params"]
    linear = tables["linear_weights"]
    nodes = tables["tree_nodes"]
    meta = {r["model"]: r for r in tables["model_meta"].collect()}
    spark = scaler.sparkSession
    null_pos = F.lit(None).cast("bigint")

    def problems(df: DataFrame, model: str, problem: str, position) -> DataFrame:
        return df.select(
            F.lit(model).alias("model"),
            F.lit(problem).alias("problem"),
            (position if position is not None else null_pos).cast("bigint").alias("position"),
        )

    found: list[DataFrame] = []
    static: list[tuple[str, str, int | None]] = []
    for model in ("scaler", "linear", "tree"):
        row = meta.get(model)
        if row is None or row["format_version"] != FORMAT_VERSION:
            static.append((model, "version", None))
        if model != "scaler" and (row is None or list(row["classes"] or []) != [0, 1]):
            static.append((model, "classes", None))

    def order_problems(table: DataFrame, model: str) -> DataFrame:
        row = meta.get(model)
        feats = list(row["features"] or []) if row is not None else []
        expected = F.array(*[F.lit(f) for f in feats]) if feats else F.array().cast("array<string>")
        rows = table.where(F.col("position") >= 0).select("position", "feature")
        wrong = rows.where(
            ~F.coalesce(F.try_element_at(expected, F.col("position") + 1) == F.col("feature"), F.lit(False))
        ).select("position")
        wanted = spark.createDataFrame([(i,) for i in range(len(feats))], "position int")
        missing = wanted.join(rows, "position", "left_anti").select("position")
        return problems(wrong.union(missing).distinct(), model, "feature_order", F.col("position"))

    found.append(order_problems(scaler, "scaler"))
    found.append(order_problems(linear, "linear"))
    found.append(
        problems(
            scaler.where(
                ~F.coalesce((F.abs("scale") < F.lit(float("inf"))) & (F.col("scale") > 0), F.lit(False))
            ),
            "scaler",
            "bad_scale",
            F.col("position"),
        )
    )
    found.append(
        problems(
            linear.where(F.col("position") == -1).groupBy().count().where(F.col("count") == 0),
            "linear",
            "missing_intercept",
            None,
        )
    )
    tree_feats = list(meta["tree"]["features"] or []) if "tree" in meta else []
    found.append(
        problems(
            nodes.where(F.col("feature").isNotNull() & ~F.col("feature").isin(*tree_feats)
                        if tree_feats else F.col("feature").isNotNull()),
            "tree",
            "unknown_feature",
            F.col("node_id"),
        )
    )
    node_depth = nodes.select(F.col("node_id").alias("_child"), F.col("depth").alias("_child_depth"))
    one_child = nodes.where(F.col("left_id").isNull() != F.col("right_id").isNull()).select("node_id")
    child_links = nodes.select(
        "node_id", "depth", F.explode(F.array_compact(F.array("left_id", "right_id"))).alias("_child")
    ).join(node_depth, "_child", "left")
    bad_link = child_links.where(
        F.col("_child_depth").isNull() | (F.col("_child_depth") != F.col("depth") + 1)
    ).select("node_id")
    found.append(problems(one_child.union(bad_link).distinct(), "tree", "bad_child", F.col("node_id")))
    found.append(
        spark.createDataFrame(static, "model string, problem string, position bigint")
    )
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out
