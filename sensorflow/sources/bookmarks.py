"""How far a consumer has read each topic partition.

Bookmarks are only ever added: the largest offset recorded for a topic and partition counts. So recording one twice, or an
older one later, does no harm.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOOKMARK = ("topic", "kafka_partition", "last_offset")
SCHEMA = "topic string, kafka_partition int, last_offset long"


def read_bookmarks(spark: SparkSession, path: str) -> DataFrame:
    """Every bookmark recorded at ``path``; none when nothing was."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def latest(bookmarks: DataFrame) -> DataFrame:
    """The bookmark of each topic and partition: the largest offset recorded for both together."""
    return bookmarks.groupBy("topic", "kafka_partition").agg(F.max("last_offset").alias("last_offset"))


def unread(messages: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Messages after their partition's bookmark, and all of partitions without one."""
    # One row a partition of the topic, so that Spark sends them to the messages.
    marks = latest(bookmarks).withColumnRenamed("last_offset", "_last")
    after = F.col("_last").isNull() | (F.col("kafka_offset") > F.col("_last"))
    return messages.join(marks, ["topic", "kafka_partition"], "left").where(after).select(*messages.columns)


def record(read: DataFrame, path: str) -> None:
    """Add the largest offset that ``read`` holds of each topic and partition."""
    last = latest(read.select("topic", "kafka_partition", F.col("kafka_offset").alias("last_offset")))
    last.select(F.col("topic"), F.col("kafka_partition").cast("int"), F.col("last_offset").cast("long")).coalesce(1).write.mode(
        "append"
    ).parquet(path)
