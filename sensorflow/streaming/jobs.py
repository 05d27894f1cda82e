"""Structured Streaming jobs over the point topic.

``score_message_stream`` is the scoring service: it reads the topic from a
chosen starting offset, parses and judges every message, scores valid ones with
both models as native expressions, and writes every message once to a file
sink partitioned by verdict, measurement and UTC day: the scored points are the
``verdict=valid`` partitions, and invalid messages are quarantined beside them
with their raw value. The file sink and its checkpoint make a stop and restart
resume from the committed offsets without losing or repeating a row.

The monitoring streams keep running aggregates (per verdict, per room window,
per room, per model and label) in Spark's state store and write the complete
changed rows after each micro-batch, one folder per batch id.

Every job here runs with ``trigger(availableNow=True)`` by default: it consumes
what is on the topic in bounded micro-batches and stops, which is how a
scheduled job (and a test) drives it. Pass ``available_now=False`` to keep a
query running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import floor_seconds, utc_day
from sensorflow.functions.schema import FEATURES, PREDICTIONS, ROOM
from sensorflow.operators.models import OccupancyModels
from sensorflow.operators.scoring import score_messages

SCORED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "measurement",
    ROOM,
    "occupancy",
    "time",
    *FEATURES,
    *PREDICTIONS,
]

# The scoring sink: every message, partitioned by verdict, then measurement and
# UTC day. Scored points are the ``verdict=valid`` partitions; quarantined
# messages keep their raw value in the others.
JUDGED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField(ROOM, T.StringType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        *[T.StructField(p, T.LongType()) for p in PREDICTIONS],
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)
SINK_PARTITIONS = ("verdict", "measurement", "day")


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its outputs and checkpoints.

    Outputs go to ``<root>/<name>`` and checkpoints to ``<checkpoints>/<name>``
    (``<root>/_checkpoints`` unless given).
    """

    root: str
    checkpoints: str | None = None

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints or self.root + '/_checkpoints'}/{name}"


def judged_stream(messages: DataFrame, models: OccupancyModels) -> DataFrame:
    """Every message with its verdict; valid ones scored. Stateless and narrow."""
    return score_messages(messages, models, keep=("broker_time", "value"))


def sink_rows(judged: DataFrame) -> DataFrame:
    """Rows of the scoring sink: valid messages scored, others with their raw value."""
    valid = F.col("verdict") == "valid"
    return judged.select(
        "kafka_partition",
        "kafka_offset",
        ROOM,
        "occupancy",
        F.col("time_ts").alias("time"),
        *FEATURES,
        *PREDICTIONS,
        "broker_time",
        F.when(~valid, F.col("value")).alias("value"),
        "verdict",
        "measurement",
        F.when(valid, utc_day(F.col("time_ts"))).alias("day"),
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_scoring(
    messages: DataFrame,
    models: OccupancyModels,
    paths: StreamPaths,
    available_now: bool = True,
    interval: str = "30 seconds",
):
    """Start the scoring service: one query, one read of the topic, one exactly-once file sink.

    Returns the list of started queries (one).
    """
    judged = judged_stream(messages, models)
    query = _trigger(
        sink_rows(judged)
        .writeStream.format("parquet")
        .option("path", paths.output("judged"))
        .option("checkpointLocation", paths.checkpoint("judged"))
        .partitionBy(*SINK_PARTITIONS)
        .outputMode("append"),
        available_now,
        interval,
    ).start()
    return [query]


def read_judged(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything the scoring sink has committed (its log decides what is committed)."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(paths.output("judged"))


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Quarantined messages: verdict, partition, offset, broker time and raw value."""
    return read_judged(spark, paths).where(F.col("verdict") != "valid").select(
        "verdict", "kafka_partition", "kafka_offset", "broker_time", "value"
    )


def read_scored(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Committed scored points (the ``verdict=valid`` partitions of the sink)."""
    return read_judged(spark, paths).where(F.col("verdict") == "valid").select(*SCORED_COLUMNS)


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch: a retried batch overwrites its own folder only.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_aggregate(
    agg: DataFrame, paths: StreamPaths, name: str, available_now: bool = True, interval: str = "30 seconds"
):
    """Run a streaming aggregate in update mode, writing each batch's changed rows.

    Only the keys whose aggregate changed in a micro-batch are written, into a
    folder per batch id, so a batch costs what it changed, not the size of the
    whole result; :func:`read_latest` folds the changes into the current result.
    """
    return _trigger(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint(name))
        .foreachBatch(_write_changes(paths.output(name))),
        available_now,
        interval,
    ).start()


def read_latest(spark: SparkSession, paths: StreamPaths, name: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode aggregate: the latest written row per key.

    Keys may be null (null groups with null). Reading folds the per-batch
    changes with one hash aggregation keyed by the result's keys.
    """
    changes = spark.read.parquet(paths.output(name))
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def quarantine_counts(judged: DataFrame) -> DataFrame:
    return judged.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("messages"), F.max("broker_time").alias("last_broker_time")
    )


def occupancy_windows(judged: DataFrame, minutes: int = 15) -> DataFrame:
    """Scored valid messages per measurement, room and window of the point time.

    No watermark: a message counts in its window however late it arrives, so
    the state keeps every window. Long-running deployments that accept dropping
    very late data can add ``withWatermark("time", ...)`` upstream.
    """
    v = judged.where(F.col("verdict") == "valid")
    return v.groupBy(
        "measurement", ROOM, floor_seconds(F.col("time_ts"), minutes * 60).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum((F.col("linear_prediction") == 1).cast("long")).alias("linear_occupied"),
        F.sum((F.col("tree_prediction") == 1).cast("long")).alias("tree_occupied"),
        F.sum(F.coalesce(F.col("occupancy") == 1, F.lit(False)).cast("long")).alias("label_occupied"),
    )


def latest_room_state(judged: DataFrame) -> DataFrame:
    v = judged.where(F.col("verdict") == "valid")
    latest = F.max(
        F.struct(
            F.col("time_ts").alias("time"),
            F.col("broker_time"),
            F.col("kafka_partition"),
            F.col("kafka_offset"),
            F.col("occupancy"),
            F.col("linear_prediction"),
            F.col("tree_prediction"),
        )
    )
    return v.groupBy("measurement", ROOM).agg(latest.alias("s")).select(
        "measurement",
        ROOM,
        F.col("s.time").alias("time"),
        F.col("s.occupancy").alias("occupancy"),
        F.col("s.linear_prediction").alias("linear_prediction"),
        F.col("s.tree_prediction").alias("tree_prediction"),
        F.col("s.kafka_partition").alias("kafka_partition"),
        F.col("s.kafka_offset").alias("kafka_offset"),
    )


def confusion_stream(judged: DataFrame) -> DataFrame:
    v = judged.where((F.col("verdict") == "valid") & F.col("occupancy").isin(0.0, 1.0))
    long = v.select(
        F.col("occupancy").cast("int").alias("label"),
        F.inline(
            F.array(
                F.struct(F.lit("linear").alias("model"), F.col("linear_prediction").alias("prediction")),
                F.struct(F.lit("tree").alias("model"), F.col("tree_prediction").alias("prediction")),
            )
        ),
    )
    return long.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def complete_confusion(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """All eight (model, label, prediction) combinations, zero where none matched."""
    grid = spark.createDataFrame(
        [(m, lab, p) for m in ("linear", "tree") for lab in (0, 1) for p in (0, 1)],
        "model string, label int, prediction bigint",
    )
    return grid.join(counts, ["model", "label", "prediction"], "left").select(
        "model", "label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()



def start_append(df: DataFrame, paths: StreamPaths, name: str, available_now: bool = True,
                 interval: str = "30 seconds", partition_by: tuple[str, ...] = ()):
    """An append-mode file sink with its own checkpoint (exactly-once output)."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", paths.output(name))
        .option("checkpointLocation", paths.checkpoint(name))
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start()


def upload_streams(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted readings and rejected lines from a stream of CSV upload lines."""
    from sensorflow.sources import csv_uploads as cu
    from sensorflow.streaming.stateful import resolve_upload_shapes

    cleaned = cu.clean_lines(lines).select(
        "file_id", "line_no", "text", F.size(cu.line_cells(F.col("text"))).alias("width")
    )
    shaped = resolve_upload_shapes(cleaned)
    header = cu.line_cells(F.col("header_text"))
    return cu.type_lines(
        shaped.select(
            "file_id",
            "line_no",
            "text",
            header.alias("header"),
            cu.shape_of(header, F.col("first_width")).alias("shape"),
        )
    )
