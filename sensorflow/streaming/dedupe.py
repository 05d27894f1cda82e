"""Dropping re-sent copies from the message stream, whatever the order in which messages arrive.

A late message can change what was decided before: it may be the earlier copy of one that was kept. So every message's
key is recorded, and each micro-batch decides anew the stretches of broker time that it reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.dedupe import judge_copies, keyed_messages
from sensorflow.streaming.jobs import StreamPaths, _trigger

ARRIVED_SCHEMA = "kafka_partition int, kafka_offset long, broker_time timestamp, value_key string, stretch long"
DECIDED_SCHEMA = "kafka_partition int, kafka_offset long, broker_time timestamp, kept boolean, stretch long"


def start_dedupe(
    messages: DataFrame,
    paths: StreamPaths,
    minutes: float = 10.0,
    stretch_minutes: float = 60.0,
    available_now: bool = True,
    interval: str = "30 seconds",
):
    """Start the deduplicating stream; :func:`read_kept` gives its current result.

    A micro-batch first appends its keys, then replaces the decisions of its own stretches of broker time and of those
    that follow them. A batch that is repeated after a failure adds second copies of the same keys, which count once.

    A stretch lasts ``stretch_minutes``, or ``minutes`` if that is longer, and is a folder of both tables: keep it short
    for a stream that runs on, so that a batch replaces little, and longer for one that catches up on months. All runs
    on the same ``paths`` need the same length. The driver holds the numbers of the stretches that one batch reaches.
    """
    width = int(max(stretch_minutes, minutes) * 60_000_000)
    arrived, decided = paths.output("arrived"), paths.output("decided")

    def decide(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stretch = F.floor(F.unix_micros("broker_time") / width).cast("long")
        keys = keyed_messages(batch).withColumn("stretch", stretch).persist()
        try:
            reached = {r.stretch for r in keys.select("stretch").distinct().collect()}
            keys.write.mode("append").partitionBy("stretch").parquet(arrived)
        finally:
            keys.unpersist()
        if not reached:
            return
        renewed = sorted(reached | {s + 1 for s in reached})
        needed = sorted({s - 1 for s in renewed} | set(renewed))
        seen = spark.read.schema(ARRIVED_SCHEMA).parquet(arrived).where(F.col("stretch").isin(needed))
        judged = judge_copies(seen.drop("stretch").distinct(), minutes).withColumn("stretch", stretch)
        # Dropped messages stay as rows, so a stretch never becomes empty and is always replaced.
        renewed_rows = judged.where(F.col("stretch").isin(renewed)).hint("rebalance", F.col("stretch"))
        writer = renewed_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("stretch").parquet(decided)

    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint("dedupe")).foreachBatch(decide)
    return _trigger(writer, available_now, interval).start()


def read_kept(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The messages kept so far: ``kafka_partition``, ``kafka_offset`` and ``broker_time``."""
    decided = spark.read.schema(DECIDED_SCHEMA).parquet(paths.output("decided"))
    return decided.where("kept").select("kafka_partition", "kafka_offset", "broker_time")
