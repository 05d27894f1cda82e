"""The point topic: reading it as a batch or a stream, and publishing to it.

Downstream code sees the topic with stable column names
(``topic, kafka_partition, kafka_offset, broker_time, msg_key, value``),
whichever transport carries it:

* Kafka, through Spark's Kafka connector when it is on the classpath
  (``kafka_options`` carries ``kafka.bootstrap.servers`` and ``subscribe``);
* a folder of Parquet files holding those columns, which is how tests and
  offline replays feed the same jobs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.messages import decode_text
from sensorflow.functions.schema import MESSAGES_SCHEMA
from sensorflow.sources.tables import read_stream_table


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the topic's stable names."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    table: str | None = "messages",
    starting_offsets: Mapping[int, int] | str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream, from Kafka or from a folder of Parquet files.

    With a folder, ``table`` names the topic files (``None``: every Parquet
    file, as :func:`publish` writes them). ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a map from partition
    to the first offset to read. With a folder transport, a map filters rows
    below the start offsets of their partition; partitions it does not list are
    read whole.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        if isinstance(starting_offsets, str):
            reader = reader.option("startingOffsets", starting_offsets)
        else:
            topic = kafka_options.get("subscribe", "")
            reader = reader.option(
                "startingOffsets",
                json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}}),
            )
        return from_kafka_columns(reader.load())
    if folder is None:
        raise ValueError("give kafka_options or a folder of topic files")
    df = read_stream_table(spark, folder, table, max_files_per_trigger, schema=MESSAGES_SCHEMA)
    if not isinstance(starting_offsets, str) and starting_offsets:
        cond = ~F.col("kafka_partition").isin([int(p) for p in starting_offsets])
        for p, o in starting_offsets.items():
            cond = cond | ((F.col("kafka_partition") == p) & (F.col("kafka_offset") >= o))
        df = df.where(cond)
    return df


def replay_range(
    messages: DataFrame, ranges: Mapping[int, tuple[int, int]] | None = None
) -> DataFrame:
    """Messages with ``start <= offset < end`` per listed partition, decoded to text.

    An empty or missing map reads every partition whole. The filter is a plain
    predicate on partition and offset, so it prunes Parquet row groups (and maps
    onto Kafka's ``startingOffsets``/``endingOffsets`` for a batch Kafka read).
    """
    if ranges:
        cond = F.lit(False)
        for p, (start, end) in ranges.items():
            cond = cond | (
                (F.col("kafka_partition") == p)
                & (F.col("kafka_offset") >= start)
                & (F.col("kafka_offset") < end)
            )
        messages = messages.where(cond)
    return messages.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        decode_text(F.col("msg_key")).alias("key_text"),
        decode_text(F.col("value")).alias("text"),
    )


def record_offsets(replayed: DataFrame, path: str) -> DataFrame:
    """Write the last offset read per partition, so the next run can start after it.

    Offsets recorded at ``path`` before stay, unless this run read further.
    """
    spark = replayed.sparkSession
    last = replayed.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last_offset"))
    try:
        stored = spark.read.parquet(path).select("kafka_partition", "last_offset").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = []
    earlier = spark.createDataFrame([tuple(r) for r in stored], last.schema)
    last = last.unionAll(earlier).groupBy("kafka_partition").agg(F.max("last_offset").alias("last_offset"))
    last.coalesce(1).write.mode("overwrite").parquet(path)
    return last


def next_start_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    """Start offsets (last read + 1) per partition from a previous :func:`record_offsets`."""
    return {
        int(r["kafka_partition"]): int(r["last_offset"]) + 1
        for r in spark.read.parquet(path).collect()
    }


def publish(
    df: DataFrame,
    topic: str,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    key: str | None = None,
) -> None:
    """Append rows with a ``value`` text column to the topic.

    Kafka sends are retried by the producer (``kafka.retries``); a send that
    still fails fails the job instead of being dropped. The folder transport
    appends Parquet files in the topic's layout; its offsets go on after the
    largest one in the folder, so a reader that resumes by offset misses none.
    One job at a time may publish to a folder.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if key is not None:
        cols.append(F.col(key).cast("binary").alias("key"))
    if kafka_options is not None:
        (
            df.select(*cols)
            .write.format("kafka")
            .options(**kafka_options)
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("give kafka_options or a folder for the topic")
    try:
        stored = df.sparkSession.read.schema(MESSAGES_SCHEMA).parquet(folder)
        last = stored.agg(F.max("kafka_offset")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    # The lower 33 bits of the id number the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out = df.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("kafka_partition"),
        (row + F.lit(0 if last is None else last + 1)).alias("kafka_offset"),
        F.current_timestamp().alias("broker_time"),
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )
    out.to(MESSAGES_SCHEMA).write.mode("append").parquet(folder)


def kafka_offset_options(topic: str, ranges: Mapping[int, tuple[int, int]]) -> dict[str, str]:
    """``startingOffsets``/``endingOffsets`` JSON for a batch Kafka read of offset ranges.

    Each range is ``(start inclusive, end exclusive)``, as Kafka's batch source reads them.
    """
    return {
        "startingOffsets": json.dumps({topic: {str(p): int(a) for p, (a, _) in ranges.items()}}),
        "endingOffsets": json.dumps({topic: {str(p): int(b) for p, (_, b) in ranges.items()}}),
    }


def read_topic_batch(
    spark: SparkSession,
    kafka_options: Mapping[str, str],
    ranges: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """A bounded batch read of the topic from Kafka, whole or for the given offset ranges.

    Offsets are handed to the source, so only the requested ranges are fetched
    from the brokers; the result has the topic's stable column names.
    """
    reader = spark.read.format("kafka").options(**kafka_options)
    if ranges:
        reader = reader.options(**kafka_offset_options(kafka_options["subscribe"], ranges))
    else:
        reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
    return from_kafka_columns(reader.load())
