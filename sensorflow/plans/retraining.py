"""Retraining on the point store's history: new models replace the current ones only where they predict better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.columns import all_finite
from sensorflow.functions.schema import FEATURES
from sensorflow.operators.models import load_models, read_model_tables, save_model_tables
from sensorflow.operators.scoring import score_columns
from sensorflow.plans.store import merged_points
from sensorflow.plans.training import train_on_rows
from sensorflow.session import use_utc, work_dir

#: The tables of each model; scaler and logistic weights only work together.
TABLES = {"linear": ("scaler_params", "linear_weights"), "tree": ("tree_nodes",)}
#: The rows of the metadata table that describe them.
DESCRIBED = {"linear": ("scaler", "linear"), "tree": ("tree",)}


def retrain(spark: SparkSession, points: DataFrame, cut: str, current: str, model_folder: str) -> DataFrame:
    """Train on the ``points`` before ``cut`` (UTC), and compare new and current models on the later ones.

    ``points`` are flat store points; those with five finite features and an occupancy of 0 or 1 take part. A complete set
    of model tables goes to ``model_folder``: a new model where it is right more often than the one in ``current``, else
    the current one as it was. ``current`` itself stays, so that a running job never sees half a change.

    One row per model with the points tested, how many each version got right, and whether it was ``replaced``. Fails when
    the training points hold one class only.
    """
    if model_folder.rstrip("/") == current.rstrip("/"):
        raise ValueError("the new models need a folder of their own")
    usable = points.where(all_finite([F.col(f) for f in FEATURES]) & F.col("occupancy").isin(0.0, 1.0))
    early = F.col("time") < F.lit(cut).cast("timestamp")
    staging = work_dir(spark, "retrain_points")
    usable.select(*FEATURES, F.col("occupancy").cast("int").alias("label"), early.alias("early")).write.parquet(staging)
    rows = spark.read.parquet(staging)
    trained = work_dir(spark, "retrained_models")
    train_on_rows(spark, rows.where("early").select(*FEATURES, "label"), trained)

    predicted = {}
    for version, path in (("current", current), ("new", trained)):
        columns = score_columns(load_models(spark, path))
        predicted |= {f"{version}_{m}": columns[f"{m}_prediction"] for m in TABLES}
    right = [F.count_if(p == F.col("label")).alias(name) for name, p in predicted.items()]
    found = rows.where("NOT early").agg(F.count(F.lit(1)).alias("n"), *right).first()
    result = [(m, found["n"], found[f"current_{m}"], found[f"new_{m}"], found[f"new_{m}"] > found[f"current_{m}"]) for m in TABLES]

    old, new = read_model_tables(spark, current), read_model_tables(spark, trained)
    replaced = [m for m, *_, better in result if better]
    tables = {name: (new if m in replaced else old)[name] for m, names in TABLES.items() for name in names}
    described = F.col("model").isin([name for m in replaced for name in DESCRIBED[m]])
    tables["model_meta"] = old["model_meta"].where(~described).unionByName(new["model_meta"].where(described))
    save_model_tables(tables, model_folder)
    return spark.createDataFrame(result, "model string, test_points long, current_correct long, new_correct long, replaced boolean")


def retrain_from_store(
    spark: SparkSession, folder: str, cut: str = "2026-05-01 00:00:00", model_folder: str | None = None
) -> DataFrame:
    """Retrain both models on the store's labelled points and keep, of each, the version that predicts later points better."""
    use_utc(spark)
    return retrain(spark, merged_points(spark, folder), cut, folder, model_folder or work_dir(spark, "models"))
