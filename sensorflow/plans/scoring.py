"""Jobs that score readings with the stored models, and reports on those scores.

Scores are native expressions (see :mod:`sensorflow.operators.scoring`), so each
of these jobs is one scan, the narrow scoring projection and at most one small
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.schema import FEATURES, LABEL, ROOM
from sensorflow.operators import tree_reports
from sensorflow.operators.dedupe import distinct_readings
from sensorflow.operators.large_tree import score_by_walking
from sensorflow.operators.models import read_model_tables, validate_model_tables as check_tables
from sensorflow.operators.scoring import apply_python_model as score_with_python
from sensorflow.operators.scoring import score, standardize
from sensorflow.operators.training import training_rows
from sensorflow.plans.readings import readings, stored_models
from sensorflow.sources.tables import read_table


def score_distinct_readings(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    """Distinct readings with the ``keep`` columns and the four score columns."""
    models = stored_models(spark, folder)
    d = distinct_readings(readings(spark, folder), [*keep, *FEATURES])
    return score(d, models, keep=keep)


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' scores for every distinct reading; null scores when not scorable."""
    return score_distinct_readings(spark, folder, ["seq", ROOM])


def standardize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading's five features standardised with the stored scaler; null when not finite."""
    models = stored_models(spark, folder)
    return standardize(distinct_readings(readings(spark, folder), FEATURES), models, keep=["seq"])


def confusion_counts(scored: DataFrame, label: str) -> DataFrame:
    """Counts per (model, label, prediction) with all eight combinations present.

    Both models are counted in one aggregation of eight conditional sums; the
    result is unpivoted and completed against the fixed list of combinations.
    """
    aggs = []
    for m in ("linear", "tree"):
        for lab in (0, 1):
            for p in (0, 1):
                cond = (F.col(label) == lab) & (F.col(f"{m}_prediction") == p)
                aggs.append(F.sum(cond.cast("long")).alias(f"{m}_{lab}_{p}"))
    counts = scored.agg(*aggs)
    long = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("model"),
                        F.lit(lab).alias("label"),
                        F.lit(p).cast("bigint").alias("prediction"),
                        F.coalesce(F.col(f"{m}_{lab}_{p}"), F.lit(0)).cast("bigint").alias("rows"),
                    )
                    for m in ("linear", "tree")
                    for lab in (0, 1)
                    for p in (0, 1)
                ]
            )
        )
    )
    return long


def confusion_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per model, label and prediction over labelled scorable readings; all eight combinations."""
    scored = score_distinct_readings(spark, folder, [LABEL]).where(
        F.col(LABEL).isin(0, 1) & F.col("linear_prediction").isNotNull()
    )
    return confusion_counts(scored, LABEL)


def model_disagreement_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: distinct readings, scorable ones, those the two models disagree on, and the share."""
    scored = score_distinct_readings(spark, folder, [ROOM])
    ok = F.col("linear_prediction").isNotNull()
    g = scored.groupBy(ROOM).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(ok.cast("long")).alias("scored"),
        F.sum((ok & (F.col("linear_prediction") != F.col("tree_prediction"))).cast("long")).alias("disagree"),
    )
    return g.withColumn("share", F.when(F.col("scored") > 0, F.col("disagree") / F.col("scored")))


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings whose label both models contradict."""
    scored = score_distinct_readings(spark, folder, ["seq", ROOM, "date", LABEL])
    return scored.where(
        F.col(LABEL).isin(0, 1)
        & (F.col("linear_prediction") == F.col("tree_prediction"))
        & (F.col("linear_prediction") != F.col(LABEL))
    ).select("seq", ROOM, "date", LABEL, F.col("linear_prediction").alias("prediction"))


def profile_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored tree node: labelled rows reaching it, by label, Gini impurity, majority and
    agreement with its prediction.
    """
    models = stored_models(spark, folder)
    nodes = read_model_tables(spark, folder)["tree_nodes"]
    rows = training_rows(readings(spark, folder))
    return tree_reports.profile(rows, nodes, models)


def tree_leaf_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf of the stored tree and step: the feature test on the path from the root."""
    return tree_reports.leaf_rules(read_model_tables(spark, folder)["tree_nodes"])


def validate_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem found in the stored model tables; consistent tables give no rows."""
    return check_tables(read_model_tables(spark, folder))


class StoredLogisticModel:
    """A plain Python model object with ``transform``/``predict``, built from the model tables.

    It stands for any caller-supplied model (a scikit-learn pipeline, say) that
    :func:`apply_python_model` can score with.
    """

    def __init__(self, means, scales, intercept, weights):
        import numpy as np

        self.mean = np.asarray(means, dtype=float)
        self.scale = np.asarray(scales, dtype=float)
        self.intercept = float(intercept)
        self.coef = np.asarray(weights, dtype=float)

    def transform(self, x):
        return (x - self.mean) / self.scale

    def predict(self, z):
        return ((z @ self.coef + self.intercept) > 0).astype("int64")


def apply_python_model(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Score every distinct reading with a Python model object, one call per Arrow batch.

    Without a model, the stored logistic model is wrapped as a Python object,
    which makes the job's output comparable with ``score_readings``.
    """
    if model is None:
        m = stored_models(spark, folder)
        model = StoredLogisticModel(
            [m.means[f] for f in FEATURES], [m.scales[f] for f in FEATURES], m.intercept,
            [m.weights[f] for f in FEATURES],
        )
        transformer = model
    else:
        transformer = model if hasattr(model, "transform") else None
    d = distinct_readings(readings(spark, folder), [ROOM, *FEATURES])
    return score_with_python(d, model, FEATURES, output="prediction", transformer=transformer).select(
        "seq", ROOM, "prediction"
    )


# Reference SQL (DuckDB). The margin joins the scaler and the weights by feature
# name; the tree is walked with a recursive CTE from node 0, comparing the value
# rounded to float32 when the tree's metadata asks for it.
_FEATURE_VALUE = """CASE {f} WHEN 'Temperature' THEN r.Temperature WHEN 'Humidity' THEN r.Humidity
      WHEN 'Light' THEN r.Light WHEN 'CO2' THEN r.CO2 WHEN 'HumidityRatio' THEN r.HumidityRatio END"""

SCORE_READINGS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM readings),
ok AS (SELECT * FROM r WHERE isfinite(Temperature) AND isfinite(Humidity) AND isfinite(Light)
                         AND isfinite(CO2) AND isfinite(HumidityRatio)),
margin AS (
  SELECT r.seq, any_value(i.weight) + sum(w.weight * (({_FEATURE_VALUE.format(f="s.feature")}) - s.mean) / s.scale) AS m
  FROM ok r, scaler_params s, linear_weights w, (SELECT weight FROM linear_weights WHERE position = -1) i
  WHERE w.feature = s.feature AND w.position >= 0
  GROUP BY r.seq
),
f32 AS (SELECT coalesce(any_value(float32_inputs), false) AS f32 FROM model_meta WHERE model = 'tree'),
walk(seq, node_id, next_id) AS (
  SELECT seq, NULL::BIGINT, 0::BIGINT FROM ok
  UNION ALL
  SELECT w.seq, n.node_id,
         CASE WHEN n.left_id IS NULL AND n.right_id IS NULL THEN NULL
              WHEN (CASE WHEN (SELECT f32 FROM f32) THEN CAST(CAST(({_FEATURE_VALUE.format(f="n.feature")}) AS FLOAT) AS DOUBLE)
                         ELSE ({_FEATURE_VALUE.format(f="n.feature")}) END) <= n.threshold
              THEN n.left_id ELSE n.right_id END
  FROM walk w JOIN tree_nodes n ON n.node_id = w.next_id JOIN ok r ON r.seq = w.seq
),
leaf AS (
  SELECT w.seq, w.node_id AS tree_leaf, n.prediction AS tree_prediction
  FROM walk w JOIN tree_nodes n ON n.node_id = w.node_id
  WHERE w.next_id IS NULL OR w.next_id NOT IN (SELECT node_id FROM tree_nodes)
)
SELECT r.seq, r.room, m.m AS linear_margin,
       CASE WHEN m.m IS NULL THEN NULL WHEN m.m > 0 THEN 1 ELSE 0 END::BIGINT AS linear_prediction,
       l.tree_leaf::BIGINT AS tree_leaf, l.tree_prediction::BIGINT AS tree_prediction
FROM r LEFT JOIN margin m ON m.seq = r.seq LEFT JOIN leaf l ON l.seq = r.seq
"""

STANDARDIZE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM readings),
s AS (SELECT feature, mean, scale FROM scaler_params)
SELECT seq,
  CASE WHEN isfinite(Temperature) THEN (Temperature - (SELECT mean FROM s WHERE feature = 'Temperature')) / (SELECT scale FROM s WHERE feature = 'Temperature') END AS z_Temperature,
  CASE WHEN isfinite(Humidity) THEN (Humidity - (SELECT mean FROM s WHERE feature = 'Humidity')) / (SELECT scale FROM s WHERE feature = 'Humidity') END AS z_Humidity,
  CASE WHEN isfinite(Light) THEN (Light - (SELECT mean FROM s WHERE feature = 'Light')) / (SELECT scale FROM s WHERE feature = 'Light') END AS z_Light,
  CASE WHEN isfinite(CO2) THEN (CO2 - (SELECT mean FROM s WHERE feature = 'CO2')) / (SELECT scale FROM s WHERE feature = 'CO2') END AS z_CO2,
  CASE WHEN isfinite(HumidityRatio) THEN (HumidityRatio - (SELECT mean FROM s WHERE feature = 'HumidityRatio')) / (SELECT scale FROM s WHERE feature = 'HumidityRatio') END AS z_HumidityRatio
FROM r
"""

CONFUSION_BY_MODEL_SQL = f"""
WITH s AS ({SCORE_READINGS_SQL}),
l AS (SELECT s.*, r.Occupancy FROM s JOIN (SELECT DISTINCT ON (seq) seq, Occupancy FROM readings) r USING (seq)
      WHERE r.Occupancy IN (0, 1) AND s.linear_prediction IS NOT NULL),
g AS (SELECT m.model, lab.label, p.prediction FROM (VALUES ('linear'), ('tree')) m(model),
        (VALUES (0), (1)) lab(label), (VALUES (0), (1)) p(prediction))
SELECT g.model, CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS BIGINT) AS prediction,
  (SELECT count(*) FROM l WHERE l.Occupancy = g.label AND
     (CASE g.model WHEN 'linear' THEN l.linear_prediction ELSE l.tree_prediction END) = g.prediction) AS rows
FROM g
"""

MODEL_DISAGREEMENT_BY_ROOM_SQL = f"""
WITH s AS ({SCORE_READINGS_SQL})
SELECT room, count(*) AS readings, count(linear_prediction) AS scored,
       count(*) FILTER (WHERE linear_prediction <> tree_prediction) AS disagree,
       CASE WHEN count(linear_prediction) > 0
            THEN count(*) FILTER (WHERE linear_prediction <> tree_prediction) / count(linear_prediction) END AS share
FROM s GROUP BY room
"""

SUSPECT_LABELS_SQL = f"""
WITH s AS ({SCORE_READINGS_SQL})
SELECT s.seq, s.room, r.date, r.Occupancy, s.linear_prediction AS prediction
FROM s JOIN (SELECT DISTINCT ON (seq) * FROM readings) r USING (seq)
WHERE r.Occupancy IN (0, 1) AND s.linear_prediction = s.tree_prediction AND s.linear_prediction <> r.Occupancy
"""


def score_points(spark: SparkSession, folder: str, measurement: str = "occupancy") -> DataFrame:
    """Readings shaped into points and scored by the two-stage pipeline.

    The linear stage and the tree stage are ML ``Transformer``s chained in a
    ``PipelineModel``; each adds its prediction to the point's ``fields``
    struct, as the scoring service does for messages. The result is flattened
    to one row per distinct reading.
    """
    from sensorflow.functions.points import readings_to_points as shape_points
    from sensorflow.operators.scoring import scoring_pipeline

    models = stored_models(spark, folder)
    points = shape_points(distinct_readings(readings(spark, folder), [ROOM, LABEL, "date", *FEATURES]), measurement)
    scored = scoring_pipeline(models).transform(points)
    return scored.select(
        "seq",
        "measurement",
        F.col(f"tags.{ROOM}").alias(ROOM),
        F.col(f"tags.{LABEL}").alias("occupancy"),
        "time",
        F.col("fields.linear_prediction").alias("linear_prediction"),
        F.col("fields.tree_prediction").alias("tree_prediction"),
    )


def model_accuracy_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: labelled scorable readings and the share each model gets right.

    A drop in either share is the first sign that the stored models no longer
    fit the rooms. One scoring projection and one aggregation by day.
    """
    from sensorflow.functions.columns import utc_day

    scored = score_distinct_readings(spark, folder, ["date", LABEL]).where(
        F.col("date").isNotNull() & F.col(LABEL).isin(0, 1) & F.col("linear_prediction").isNotNull()
    )
    return scored.groupBy(utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg((F.col("linear_prediction") == F.col(LABEL)).cast("double")).alias("linear_accuracy"),
        F.avg((F.col("tree_prediction") == F.col(LABEL)).cast("double")).alias("tree_accuracy"),
    )


MODEL_ACCURACY_BY_DAY_SQL = f"""
WITH s AS ({SCORE_READINGS_SQL})
SELECT CAST(r.date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       avg(CASE WHEN s.linear_prediction = r.Occupancy THEN 1.0 ELSE 0.0 END) AS linear_accuracy,
       avg(CASE WHEN s.tree_prediction = r.Occupancy THEN 1.0 ELSE 0.0 END) AS tree_accuracy
FROM s JOIN (SELECT DISTINCT ON (seq) * FROM readings) r USING (seq)
WHERE r.date IS NOT NULL AND r.Occupancy IN (0, 1) AND s.linear_prediction IS NOT NULL
GROUP BY 1
"""


def score_large_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading scored by the tree in ``large_tree_nodes``, whatever its size and depth."""
    rows = distinct_readings(read_table(spark, folder, "readings"), list(FEATURES))
    return score_by_walking(rows, read_table(spark, folder, "large_tree_nodes"), FEATURES)
