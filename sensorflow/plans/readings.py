"""Jobs over the labelled readings table: cleaning, checks, profiles and publishing.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame. Rows repeated by overlapping exports (same ``seq``) count
once unless a job says otherwise. Rooms compare byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import (
    all_finite,
    finite_or_null,
    is_finite,
    iso_utc,
    seconds_between,
    utc_day,
    utc_hour_of_day,
)
from sensorflow.functions.messages import point_json
from sensorflow.functions.points import readings_to_points as shape_points
from sensorflow.functions.schema import DEFAULT_MEASUREMENT, FEATURES, LABEL, ROOM
from sensorflow.operators.dedupe import dedupe_readings as count_copies
from sensorflow.operators.dedupe import distinct_readings
from sensorflow.operators.models import OccupancyModels, read_model_tables, models_from_tables
from sensorflow.operators.sequences import consecutive_pairs, max_before
from sensorflow.session import use_utc, work_dir
from sensorflow.sources.topic import publish
from sensorflow.sources.tables import read_table

# Topic name messages are published to unless a job is told otherwise.
DEFAULT_TOPIC = "room-sensor-points"
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Accuracy of approximate percentiles: rank error at most n/accuracy. Global
# quantiles keep five sketches, so they can afford 1/10000; per-group sketches
# (one per room and day) use 1/500, well inside a tolerance of 1% of the rows,
# which keeps each sketch a few kilobytes however many groups there are.
PERCENTILE_ACCURACY = 10000
GROUP_PERCENTILE_ACCURACY = 500


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table of ``folder`` (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, folder, "readings")


def stored_models(spark: SparkSession, folder: str) -> OccupancyModels:
    """The model tables of ``folder``, bound by feature name."""
    return models_from_tables(read_model_tables(spark, folder))


def _stack(pairs: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """``inline`` of one struct per entry: unpivot an aggregate into rows."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])])
                for key, cols in pairs
            ]
        )
    )


def dedupe_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per reading with its copy count, written as the clean readings table."""
    path = out or work_dir(spark, "dedupe_readings")
    count_copies(readings(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reading_verdict() -> Column:
    """The first reason a reading cannot be used for training, else ``'valid'``."""
    missing = F.lit(False)
    non_finite = F.lit(False)
    for f in FEATURES:
        missing = missing | F.col(f).isNull()
        non_finite = non_finite | ~is_finite(F.col(f))
    return (
        F.when(missing, "missing_feature")
        .when(non_finite, "non_finite_feature")
        .when(F.col(LABEL).isNull(), "missing_label")
        .when(~F.col(LABEL).isin(0, 1), "bad_label")
        .when(F.col("date").isNull(), "missing_date")
        .otherwise("valid")
    )


def validate_readings(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One verdict per reading; non-valid readings, with their verdict, are quarantined
    (in a fresh folder under the checkpoint root unless ``quarantine`` names one)."""
    judged = distinct_readings(readings(spark, folder), [*FEATURES, LABEL, "date"]).withColumn(
        "verdict", reading_verdict()
    )
    judged.where(F.col("verdict") != "valid").write.mode("overwrite").parquet(
        quarantine or work_dir(spark, "readings_quarantine")
    )
    return judged.select("seq", "verdict")


def readings_quality_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and column: distinct readings, nulls and non-finite values.

    One aggregation per room, then an unpivot of the small aggregate.
    """
    d = distinct_readings(readings(spark, folder), [ROOM, "date", *FEATURES, LABEL])
    aggs = [F.count(F.lit(1)).alias("readings")]
    cols = ["date", *FEATURES, LABEL]
    for c in cols:
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"nulls_{c}"))
        if c in FEATURES:
            aggs.append(
                F.sum((F.col(c).isNotNull() & ~is_finite(F.col(c))).cast("long")).alias(f"nf_{c}")
            )
    per_room = d.groupBy(ROOM).agg(*aggs)
    stacked = per_room.select(
        ROOM,
        "readings",
        _stack(
            [
                (c, [F.col(f"nulls_{c}"), F.col(f"nf_{c}") if c in FEATURES else F.lit(0).cast("long")])
                for c in cols
            ],
            ["column_name", "nulls", "non_finite"],
        ),
    )
    return stacked.select(ROOM, "column_name", "readings", "nulls", "non_finite")


def label_balance_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: distinct readings, labelled ones, occupied ones and the occupied share."""
    d = distinct_readings(readings(spark, folder), [ROOM, LABEL])
    labelled = F.sum(F.col(LABEL).isin(0, 1).cast("long"))
    occupied = F.sum((F.col(LABEL) == 1).cast("long"))
    g = d.groupBy(ROOM).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(labelled, F.lit(0)).alias("labelled"),
        F.coalesce(occupied, F.lit(0)).alias("occupied"),
    )
    return g.withColumn(
        "occupied_share", F.when(F.col("labelled") > 0, F.col("occupied") / F.col("labelled"))
    )


def room_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and UTC day: readings, mean of each feature's finite values, labelled and occupied counts."""
    d = distinct_readings(readings(spark, folder), [ROOM, "date", *FEATURES, LABEL]).where(F.col("date").isNotNull())
    return d.groupBy(ROOM, utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(finite_or_null(F.col(f))).alias(f"mean_{f}") for f in FEATURES],
        F.coalesce(F.sum(F.col(LABEL).isin(0, 1).cast("long")), F.lit(0)).alias("labelled"),
        F.coalesce(F.sum((F.col(LABEL) == 1).cast("long")), F.lit(0)).alias("occupied"),
    )


def occupancy_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied share of labelled readings per weekday (1 = Monday) and UTC hour."""
    d = distinct_readings(readings(spark, folder), ["date", LABEL]).where(
        F.col("date").isNotNull() & F.col(LABEL).isin(0, 1)
    )
    g = d.groupBy(
        (F.weekday(utc_day(F.col("date"))) + 1).alias("weekday"),
        utc_hour_of_day(F.col("date")).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum((F.col(LABEL) == 1).cast("long")).alias("occupied"),
    )
    return g.withColumn("rate", F.col("occupied") / F.col("labelled"))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for the ten feature pairs, in one aggregation over usable readings; null when a feature is constant."""
    d = distinct_readings(readings(spark, folder), FEATURES).where(all_finite([F.col(f) for f in FEATURES]))
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1 :]]

    def pearson(a: str, b: str) -> Column:
        r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), r)

    agg = d.agg(
        F.count(F.lit(1)).alias("n"),
        *[pearson(a, b).alias(f"r_{a}_{b}") for a, b in pairs],
    )
    return agg.select(
        _stack(
            [(a, [F.lit(b), F.col("n"), F.col(f"r_{a}_{b}")]) for a, b in pairs],
            ["feature_a", "feature_b", "n", "r"],
        )
    ).select(
        "feature_a",
        "feature_b",
        "n",
        F.when(~F.isnan("r"), F.col("r")).alias("r"),
    )


def approx_feature_quantiles(spark: SparkSession, folder: str, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles per feature; n (the finite values counted) is exact."""
    d = distinct_readings(readings(spark, folder), FEATURES)
    qs = list(quantiles)
    aggs = []
    for f in FEATURES:
        v = finite_or_null(F.col(f))
        aggs += [F.count(v).alias(f"n_{f}"), F.percentile_approx(v, qs, PERCENTILE_ACCURACY).alias(f"q_{f}")]
    agg = d.agg(*aggs)
    stacked = agg.select(
        _stack([(f, [F.col(f"n_{f}"), F.col(f"q_{f}")]) for f in FEATURES], ["feature", "n", "values"])
    )
    q_arr = F.array(*[F.lit(q) for q in qs])
    pairs = F.transform(
        F.col("values"), lambda v, i: F.struct(F.element_at(q_arr, i + 1).alias("q"), v.alias("value"))
    )
    return (
        stacked.where(F.col("n") > 0)
        .select("feature", "n", F.inline(pairs))
        .select("feature", "q", "n", "value")
    )


def approx_percentiles_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and UTC day: readings and approximate median and 95th percentile of CO2 and Temperature."""
    d = distinct_readings(readings(spark, folder), [ROOM, "date", "CO2", "Temperature"]).where(F.col("date").isNotNull())
    co2 = finite_or_null(F.col("CO2"))
    temp = finite_or_null(F.col("Temperature"))
    g = d.groupBy(ROOM, utc_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(co2, [0.5, 0.95], GROUP_PERCENTILE_ACCURACY).alias("co2"),
        F.percentile_approx(temp, [0.5, 0.95], GROUP_PERCENTILE_ACCURACY).alias("temp"),
    )
    return g.select(
        ROOM,
        "day",
        "readings",
        F.col("co2")[0].alias("co2_p50"),
        F.col("co2")[1].alias("co2_p95"),
        F.col("temp")[0].alias("temperature_p50"),
        F.col("temp")[1].alias("temperature_p95"),
    )


def reading_gaps(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    """Consecutive distinct reading times of a room more than ``gap_minutes`` apart.

    Windows run per (room, UTC day) and the day boundaries are stitched from a
    per-day summary, so one busy room does not become one task.
    """
    times = (
        readings(spark, folder)
        .where(F.col("date").isNotNull())
        .select(ROOM, "date")
        .distinct()
    )
    pairs = consecutive_pairs(times, [ROOM], "date", utc_day(F.col("date")))
    secs = seconds_between(F.col("cur"), F.col("prev"))
    return pairs.where(secs > gap_minutes * 60).select(
        ROOM,
        F.col("prev").alias("gap_start"),
        F.col("cur").alias("gap_end"),
        secs.cast("bigint").alias("gap_seconds"),
    )


def out_of_order_readings(
    spark: SparkSession, folder: str, behind_hours: float = 1.0, bucket_rows: int = 1 << 18
) -> DataFrame:
    """Readings recorded more than ``behind_hours`` before the latest earlier-exported reading
    of the same room. The running max over export order is bucketed by seq range."""
    d = (
        distinct_readings(readings(spark, folder), [ROOM, "date"])
        .where(F.col("date").isNotNull())
        .select("seq", ROOM, "date")
    )
    with_ref = max_before(d, [ROOM], "seq", "date", F.floor(F.col("seq") / bucket_rows), out="ref")
    behind = seconds_between(F.col("ref"), F.col("date"))
    return with_ref.where(behind > behind_hours * 3600).select(
        "seq", ROOM, "date", behind.cast("bigint").alias("behind_seconds")
    )


@F.pandas_udf(T.StringType())
def _normal_room(rooms: pd.Series) -> pd.Series:
    import unicodedata

    return rooms.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def room_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw room texts that share a normal form (NFC, trimmed, lower-cased) with another.

    Readings are first counted per raw room text; the Unicode normalisation (a
    small vectorised helper) then runs only on the distinct room texts.
    """
    per_room = distinct_readings(readings(spark, folder), [ROOM]).groupBy(ROOM).agg(
        F.count(F.lit(1)).alias("readings")
    )
    normal = per_room.withColumn("normal", _normal_room(F.col(ROOM)))
    variants = normal.groupBy("normal").agg(F.count(F.lit(1)).alias("variants"))
    return (
        normal.join(variants, "normal")
        .where(F.col("variants") > 1)
        .select(ROOM, "normal", "readings", "variants")
    )


def readings_to_points(spark: SparkSession, folder: str, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """One point per distinct reading: measurement, (Occupancy, room) tags, the five features, time
    in whole seconds.
    """
    return shape_points(distinct_readings(readings(spark, folder), [ROOM, LABEL, "date", *FEATURES]), measurement)


def publish_frame(df: DataFrame, measurement: str = DEFAULT_MEASUREMENT, room: Column | None = None) -> DataFrame:
    """``time`` (ISO, whole seconds, UTC) and ``value`` (point JSON) for rows with a date."""
    t = iso_utc(F.col("date"))
    rows = df.where(F.col("date").isNotNull())
    return rows.select(
        "*",
        t.alias("time"),
        point_json(
            F.lit(measurement),
            F.col(LABEL),
            room if room is not None else F.col(ROOM),
            {f: F.col(f) for f in FEATURES},
            t,
        ).alias("value"),
    )


def publish_readings(
    spark: SparkSession,
    folder: str,
    measurement: str = DEFAULT_MEASUREMENT,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict | None = None,
    topic_folder: str | None = None,
) -> DataFrame:
    """One point message per readings row with a date; repeated rows are published again.

    The messages are appended to the topic, keyed by room so that one room's
    points stay in order within a partition: to Kafka when ``kafka_options``
    are given, else to ``topic_folder`` (a fresh folder under the checkpoint
    root by default). A failed send fails the job.
    """
    frame = publish_frame(readings(spark, folder), measurement)
    publish(
        frame,
        topic,
        kafka_options=kafka_options,
        folder=None if kafka_options else (topic_folder or work_dir(spark, "published_readings")),
        key=ROOM,
    )
    return frame.select("seq", "time", "value")


def table_messages(
    table: DataFrame, tags: Sequence[str] = (LABEL,), time: str = "date", measurement: str = DEFAULT_MEASUREMENT
) -> DataFrame:
    """Each row with a time as a point message: ``tags`` as given, and every other column as a field.

    Adds ``_time`` and ``_value`` to the columns. Members carry their column's name; null and non-finite values are left
    out, and numbers read back to the same value. A tag or time that is no column fails before anything is read.
    """
    absent = [c for c in (*tags, time) if c not in table.columns]
    if absent:
        raise ValueError(f"no such columns: {', '.join(absent)}")

    def member(name: str) -> Column:
        kind, c = table.schema[name].dataType, F.col(f"`{name}`")
        return (finite_or_null(c) if isinstance(kind, (T.DoubleType, T.FloatType)) else c).alias(name)

    fields = [c for c in table.columns if c not in tags and c != time]
    stamp = iso_utc(F.col(f"`{time}`"))
    point = F.struct(
        F.lit(measurement).alias("measurement"), F.struct(*map(member, tags)).alias("tags"),
        F.struct(*map(member, fields)).alias("fields"), stamp.alias("time"),
    )
    return table.where(F.col(f"`{time}`").isNotNull()).select("*", stamp.alias("_time"), F.to_json(point).alias("_value"))


def publish_table(
    spark: SparkSession,
    folder: str,
    measurement: str = DEFAULT_MEASUREMENT,
    tags: Sequence[str] = (LABEL,),
    time: str = "date",
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict | None = None,
    topic_folder: str | None = None,
) -> DataFrame:
    """One point message per readings row with a time, tagged with the caller's columns, all others as fields."""
    frame = table_messages(readings(spark, folder), tags, time, measurement).withColumnRenamed("_value", "value")
    publish(
        frame, topic, kafka_options=kafka_options,
        folder=None if kafka_options else (topic_folder or work_dir(spark, "published_table")),
    )
    return frame.select("seq", F.col("_time").alias("time"), "value")


def feature_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, mean and spread of standardised values per feature."""
    models = stored_models(spark, folder)
    d = distinct_readings(readings(spark, folder), ["date", *FEATURES]).where(F.col("date").isNotNull())
    z = d.select(
        utc_day(F.col("date")).alias("day"),
        _stack(
            [
                (f, [F.when(is_finite(F.col(f)), (F.col(f) - F.lit(models.means[f])) / F.lit(models.scales[f]))])
                for f in FEATURES
            ],
            ["feature", "z"],
        ),
    ).where(F.col("z").isNotNull())
    return z.groupBy("day", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("z").alias("mean_z"),
        F.stddev_pop("z").alias("std_z"),
    )


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests to check the jobs above. ``DISTINCT ON (seq)`` keeps one copy of a
# repeated reading; ``AT TIME ZONE 'UTC'`` takes UTC wall-clock parts.
DISTINCT_READINGS_SQL = "SELECT DISTINCT ON (seq) * FROM readings"

VALIDATE_READINGS_SQL = f"""
SELECT seq,
  CASE WHEN Temperature IS NULL OR Humidity IS NULL OR Light IS NULL OR CO2 IS NULL
            OR HumidityRatio IS NULL THEN 'missing_feature'
       WHEN NOT (isfinite(Temperature) AND isfinite(Humidity) AND isfinite(Light)
                 AND isfinite(CO2) AND isfinite(HumidityRatio)) THEN 'non_finite_feature'
       WHEN Occupancy IS NULL THEN 'missing_label'
       WHEN Occupancy NOT IN (0, 1) THEN 'bad_label'
       WHEN date IS NULL THEN 'missing_date'
       ELSE 'valid' END AS verdict
FROM ({DISTINCT_READINGS_SQL})
"""

LABEL_BALANCE_BY_ROOM_SQL = f"""
SELECT room, count(*) AS readings,
       count(*) FILTER (WHERE Occupancy IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE Occupancy = 1) AS occupied,
       CASE WHEN count(*) FILTER (WHERE Occupancy IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE Occupancy = 1)
                 / count(*) FILTER (WHERE Occupancy IN (0, 1)) END AS occupied_share
FROM ({DISTINCT_READINGS_SQL}) GROUP BY room
"""

ROOM_DAILY_SUMMARY_SQL = f"""
SELECT room, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       avg(Temperature) FILTER (WHERE isfinite(Temperature)) AS mean_Temperature,
       avg(Humidity) FILTER (WHERE isfinite(Humidity)) AS mean_Humidity,
       avg(Light) FILTER (WHERE isfinite(Light)) AS mean_Light,
       avg(CO2) FILTER (WHERE isfinite(CO2)) AS mean_CO2,
       avg(HumidityRatio) FILTER (WHERE isfinite(HumidityRatio)) AS mean_HumidityRatio,
       count(*) FILTER (WHERE Occupancy IN (0, 1)) AS labelled,
       count(*) FILTER (WHERE Occupancy = 1) AS occupied
FROM ({DISTINCT_READINGS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

OCCUPANCY_RATE_BY_HOUR_SQL = f"""
SELECT CAST(isodow(date AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS labelled, count(*) FILTER (WHERE Occupancy = 1) AS occupied,
       count(*) FILTER (WHERE Occupancy = 1) / count(*) AS rate
FROM ({DISTINCT_READINGS_SQL}) WHERE date IS NOT NULL AND Occupancy IN (0, 1) GROUP BY ALL
"""

READINGS_QUALITY_BY_ROOM_SQL = f"""
WITH d AS ({DISTINCT_READINGS_SQL}),
cols AS (
  SELECT room, 'date' AS column_name, date IS NULL AS is_null, false AS non_finite FROM d
  UNION ALL SELECT room, 'Temperature', Temperature IS NULL, Temperature IS NOT NULL AND NOT isfinite(Temperature) FROM d
  UNION ALL SELECT room, 'Humidity', Humidity IS NULL, Humidity IS NOT NULL AND NOT isfinite(Humidity) FROM d
  UNION ALL SELECT room, 'Light', Light IS NULL, Light IS NOT NULL AND NOT isfinite(Light) FROM d
  UNION ALL SELECT room, 'CO2', CO2 IS NULL, CO2 IS NOT NULL AND NOT isfinite(CO2) FROM d
  UNION ALL SELECT room, 'HumidityRatio', HumidityRatio IS NULL, HumidityRatio IS NOT NULL AND NOT isfinite(HumidityRatio) FROM d
  UNION ALL SELECT room, 'Occupancy', Occupancy IS NULL, false FROM d
)
SELECT room, column_name, count(*) AS readings,
       count(*) FILTER (WHERE is_null) AS nulls, count(*) FILTER (WHERE non_finite) AS non_finite
FROM cols GROUP BY ALL
"""

READING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT room, date FROM readings WHERE date IS NOT NULL),
p AS (SELECT room, lag(date) OVER (PARTITION BY room ORDER BY date) AS gap_start, date AS gap_end FROM t)
SELECT room, gap_start, gap_end, CAST(trunc(epoch(gap_end) - epoch(gap_start)) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 1800
"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH d AS (SELECT seq, room, date FROM ({DISTINCT_READINGS_SQL}) WHERE date IS NOT NULL),
r AS (SELECT *, max(date) OVER (PARTITION BY room ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ref FROM d)
SELECT seq, room, date, CAST(trunc(epoch(ref) - epoch(date)) AS BIGINT) AS behind_seconds
FROM r WHERE epoch(ref) - epoch(date) > 3600
"""

FEATURE_DRIFT_BY_DAY_SQL = f"""
WITH d AS ({DISTINCT_READINGS_SQL}),
z AS (
  SELECT CAST(d.date AT TIME ZONE 'UTC' AS DATE) AS day, s.feature,
         (CASE s.feature WHEN 'Temperature' THEN Temperature WHEN 'Humidity' THEN Humidity
               WHEN 'Light' THEN Light WHEN 'CO2' THEN CO2 ELSE HumidityRatio END) AS x,
         s.mean, s.scale
  FROM d, scaler_params s WHERE d.date IS NOT NULL
)
SELECT day, feature, count(*) AS n, avg((x - mean) / scale) AS mean_z,
       stddev_pop((x - mean) / scale) AS std_z
FROM z WHERE isfinite(x) GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_READINGS_SQL})
           WHERE isfinite(Temperature) AND isfinite(Humidity) AND isfinite(Light)
             AND isfinite(CO2) AND isfinite(HumidityRatio))
SELECT 'Temperature' AS feature_a, 'Humidity' AS feature_b, count(*) AS n, corr(Temperature, Humidity) AS r FROM d
UNION ALL SELECT 'Temperature', 'Light', count(*), corr(Temperature, Light) FROM d
UNION ALL SELECT 'Temperature', 'CO2', count(*), corr(Temperature, CO2) FROM d
UNION ALL SELECT 'Temperature', 'HumidityRatio', count(*), corr(Temperature, HumidityRatio) FROM d
UNION ALL SELECT 'Humidity', 'Light', count(*), corr(Humidity, Light) FROM d
UNION ALL SELECT 'Humidity', 'CO2', count(*), corr(Humidity, CO2) FROM d
UNION ALL SELECT 'Humidity', 'HumidityRatio', count(*), corr(Humidity, HumidityRatio) FROM d
UNION ALL SELECT 'Light', 'CO2', count(*), corr(Light, CO2) FROM d
UNION ALL SELECT 'Light', 'HumidityRatio', count(*), corr(Light, HumidityRatio) FROM d
UNION ALL SELECT 'CO2', 'HumidityRatio', count(*), corr(CO2, HumidityRatio) FROM d
"""

DEDUPE_READINGS_SQL = """
SELECT seq, any_value(date) AS date, any_value(room) AS room, any_value(Temperature) AS Temperature,
       any_value(Humidity) AS Humidity, any_value(Light) AS Light, any_value(CO2) AS CO2,
       any_value(HumidityRatio) AS HumidityRatio, any_value(Occupancy) AS Occupancy, count(*) AS copies
FROM readings GROUP BY seq
"""
