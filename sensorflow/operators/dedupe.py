"""Removing repeated rows: readings repeated by overlapping exports, re-sent messages.

Both are hash aggregations with map-side partial aggregation, so a key repeated
many times (one hot reading or one message re-sent thousands of times) is
collapsed on the map side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_readings(readings: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``seq`` with ``seq`` and the given columns (all columns when ``None``).

    Rows sharing a seq are full copies, so ``distinct()`` over the seq and the
    columns a job reads is the same as one row per seq; it runs as a hash
    aggregation on the map and reduce side and lets the scan read only those
    columns. (Keeping arbitrary columns per key with ``dropDuplicates`` would
    fall back to a sort-based aggregation as soon as one is a string.)
    """
    cols = list(readings.columns) if columns is None else ["seq", *[c for c in columns if c != "seq"]]
    return readings.select(*cols).distinct()


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per seq with all its columns and ``copies``, the rows that carried it."""
    cols = [c for c in readings.columns if c != "seq"]
    return readings.groupBy("seq").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols],
        F.count(F.lit(1)).alias("copies"),
    ).select("seq", *cols, "copies")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """First copy of each distinct non-null value: earliest broker_time, partition, offset.

    Bytes compare exactly. ``copies`` counts the rows carrying the value.
    """
    first = F.min(F.struct("broker_time", "kafka_partition", "kafka_offset"))
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("_first.kafka_partition").alias("kafka_partition"),
            F.col("_first.kafka_offset").alias("kafka_offset"),
            F.col("_first.broker_time").alias("broker_time"),
            "copies",
        )
    )


def value_key(value):
    """A fixed-size key for message bytes: SHA-256 and length (no decoding).

    Grouping by the key instead of the bytes keeps long values out of shuffles;
    equal keys mean equal bytes short of a SHA-256 collision.
    """
    return F.when(value.isNotNull(), F.concat_ws(":", F.sha2(value, 256), F.length(value).cast("string")))


def keyed_messages(messages: DataFrame) -> DataFrame:
    """What the ten-minute rule needs of each message: its place, its broker time and the key of its value."""
    return messages.select("kafka_partition", "kafka_offset", "broker_time", value_key(F.col("value")).alias("value_key"))


def judge_copies(keyed: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Each row of :func:`keyed_messages` with ``kept`` in place of its key.

    Broker order is (broker_time, kafka_partition, kafka_offset). A message is
    dropped when the previous message in broker order with the same non-null
    value bytes has a broker_time at most ``minutes`` before its own (kept or
    not). Null values are kept.

    Only the immediately previous copy matters, and it can lie only in the same
    ``minutes``-wide time bucket or the one before. So the window runs per
    (value, bucket), and each bucket's first row looks up the previous bucket's
    last copy in a per-bucket summary: a hot value never lands whole in one task.
    """
    width = int(minutes * 60 * 1_000_000)
    order = F.struct("broker_time", "kafka_partition", "kafka_offset")
    place = ["kafka_partition", "kafka_offset", "broker_time"]
    nulls = keyed.where(F.col("value_key").isNull()).select(*place, F.lit(True).alias("kept"))
    vals = keyed.where(F.col("value_key").isNotNull()).select(
        *place, F.col("value_key").alias("_k"), F.floor(F.unix_micros("broker_time") / width).alias("_b")
    )
    last = vals.groupBy("_k", "_b").agg(F.max(order).alias("_last")).select(
        "_k", (F.col("_b") + 1).alias("_b"), F.col("_last.broker_time").alias("_prev_bucket")
    )
    w = Window.partitionBy("_k", "_b").orderBy("broker_time", "kafka_partition", "kafka_offset")
    judged = (
        vals.withColumn("_prev", F.lag("broker_time").over(w))
        .join(last, ["_k", "_b"], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prev_bucket"))
    )
    limit = F.col("broker_time") - F.make_dt_interval(secs=F.lit(minutes * 60.0))
    kept = F.col("_prev").isNull() | (F.col("_prev") < limit)
    return judged.select(*place, kept.alias("kept")).unionByName(nulls)


def dedupe_within(messages: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Messages kept when copies within ``minutes`` of broker time are dropped (see :func:`judge_copies`)."""
    return judge_copies(keyed_messages(messages), minutes).where("kept").drop("kept")
