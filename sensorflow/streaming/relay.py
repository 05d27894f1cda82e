"""A stream that scores point messages and passes them on, with their predictions, to a second topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import finite_or_null
from sensorflow.functions.schema import FEATURES, LABEL, PREDICTIONS, ROOM
from sensorflow.operators.models import OccupancyModels
from sensorflow.operators.scoring import score_messages
from sensorflow.streaming.jobs import StreamPaths

RELAYED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField(ROOM, T.StringType()),
        T.StructField("time", T.StringType()),
        *[T.StructField(p, T.LongType()) for p in PREDICTIONS],
        T.StructField("value", T.BinaryType()),
    ]
)


def scored_json() -> Column:
    """A scored message as JSON text: the point as it was read, its time unchanged, with both predictions as fields."""
    point = F.struct(
        "measurement",
        F.struct(finite_or_null(F.col("occupancy")).alias(LABEL), ROOM).alias("tags"),
        F.struct(*FEATURES, *PREDICTIONS).alias("fields"),
        "time",
    )
    return F.to_json(point)


def start_relay(
    messages: DataFrame, models: OccupancyModels, send: Callable[[DataFrame], None], paths: StreamPaths,
    available_now: bool = True, interval: str = "30 seconds",
):
    """Start a stream that scores messages and hands the valid ones to ``send``, one micro-batch at a time.

    ``send`` gets the columns ``value``, the JSON text, and ``room``, and must raise when a message cannot be sent: that
    fails the stream, and the next run sends the whole micro-batch again. So no message is lost, but after a failure
    some may be sent twice. Every message is also recorded below ``paths``, the invalid ones with their raw value.
    """

    def relay(batch: DataFrame, number: int) -> None:
        folder = f"{paths.output('relayed')}/batch_id={number}"
        judged = score_messages(batch, models, keep=("topic", "value"))
        value = F.when(F.col("verdict") == "valid", scored_json().cast("binary")).otherwise(F.col("value"))
        judged.withColumn("value", value).select(*RELAYED_SCHEMA.names).write.mode("overwrite").parquet(folder)
        recorded = batch.sparkSession.read.schema(RELAYED_SCHEMA).parquet(folder)
        send(recorded.where("verdict = 'valid'").select(F.col("value").cast("string").alias("value"), ROOM))

    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint("relayed")).foreachBatch(relay)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _recorded(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(RELAYED_SCHEMA).parquet(paths.output("relayed"))


def read_relayed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The messages that were passed on, each with the place of its source message."""
    valid = _recorded(spark, paths).where("verdict = 'valid'").withColumn("value", F.col("value").cast("string"))
    return valid.select("topic", "kafka_partition", "kafka_offset", "time", *PREDICTIONS, "value")


def read_refused(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The quarantine: messages that could not be scored, with the reason and their raw value."""
    return _recorded(spark, paths).where("verdict != 'valid'").select("topic", "kafka_partition", "kafka_offset", "verdict", "value")
