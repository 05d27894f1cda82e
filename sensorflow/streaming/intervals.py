"""Occupied intervals that follow the message stream, whatever the order in which messages arrive.

A late message may extend, split, join, close or reopen intervals. So each point's state is kept by UTC day, and a
micro-batch finds the runs of equal states anew for the days that it reaches. Runs that touch the border of their day are
joined with those of the days around when the intervals are read; there are at most two of them a room and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import utc_day
from sensorflow.functions.schema import ROOM
from sensorflow.operators.models import OccupancyModels
from sensorflow.operators.scoring import score_messages
from sensorflow.operators.versioned import VersionedTable
from sensorflow.session import work_dir
from sensorflow.streaming.jobs import StreamPaths, _trigger

KEYS = ("measurement", ROOM)
_POINT = "measurement string, room string, time timestamp, arrival struct<broker_time: timestamp, kafka_partition: int, kafka_offset: bigint>, state int, day date"
_RUN = "measurement string, room string, state int, start_time timestamp, end_time timestamp, points long, first boolean, next_start timestamp, day date"


def _tables(spark: SparkSession, paths: StreamPaths) -> tuple[VersionedTable, VersionedTable]:
    tables = [(paths.output("states"), _POINT), (paths.output("runs"), _RUN)]
    return tuple(VersionedTable(spark, path, T.StructType.fromDDL(schema), ["day"], KEYS) for path, schema in tables)


def runs_by_day(states: DataFrame) -> DataFrame:
    """Maximal runs of points with equal ``state`` per measurement, room and day, in the columns of the runs table.

    ``first`` marks a day's first run; ``next_start`` is when the day's next run starts, null for its last.
    """
    of_day = Window.partitionBy(*KEYS, "day").orderBy("time")
    before = F.lag("state").over(of_day)
    marked = states.withColumn("_new", (before.isNull() | (before != F.col("state"))).cast("int"))
    numbered = marked.withColumn("_run", F.sum("_new").over(of_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*KEYS, "day", "_run", "state").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("points")
    )
    following = F.lead("start_time").over(Window.partitionBy(*KEYS, "day").orderBy("_run"))
    return runs.withColumn("first", F.col("_run") == 1).withColumn("next_start", following).drop("_run")


def start_intervals(
    messages: DataFrame, models: OccupancyModels, paths: StreamPaths, model: str = "tree", available_now: bool = True,
    interval: str = "5 minutes",
):
    """Start the stream that keeps occupied intervals; :func:`read_intervals` gives their present state.

    Of messages with equal measurement, room and time, the last by broker time, partition and offset counts. A batch that
    is repeated after a failure changes nothing. All runs on the same ``paths`` need the same ``model``.
    """
    if model not in ("tree", "linear"):
        raise ValueError("model must be 'tree' or 'linear'")

    def update(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        states, runs = _tables(spark, paths)
        scored = score_messages(batch, models, keep=("broker_time",)).where("verdict = 'valid'")
        arrival = F.struct("broker_time", "kafka_partition", "kafka_offset").alias("arrival")
        new = scored.select(
            *KEYS, F.col("time_ts").alias("time"), arrival, F.col(f"{model}_prediction").cast("int").alias("state"),
            utc_day(F.col("time_ts")).alias("day"),
        )
        staging = work_dir(spark, "interval_batch")
        new.write.parquet(staging)
        new = spark.read.schema(new.schema).parquet(staging)
        reached = new.select("day").distinct()
        if reached.isEmpty():
            return
        both = states.read(reached).unionByName(new)
        latest = both.groupBy(*KEYS, "time", "day").agg(F.max(F.struct("arrival", "state")).alias("_last"))
        states.replace(latest.select(*KEYS, "time", "day", "_last.*"), reached)
        runs.replace(runs_by_day(states.read(reached)), reached)

    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint("intervals")).foreachBatch(update)
    return _trigger(writer, available_now, interval).start()


def read_intervals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Occupied intervals of every room: start, end, points, and the time of the next, empty point that closed each."""
    runs = _tables(spark, paths)[1].read()
    columns = [*KEYS, "start_time", "end_time", "points", F.col("next_start").alias("closed_time")]
    inner = ~F.col("first") & F.col("next_start").isNotNull()
    inside = runs.where(inner & (F.col("state") == 1)).select(*columns)

    # Runs at the borders of days: a day's first one goes on with the run before it, if that has the same state.
    of_room = Window.partitionBy(*KEYS).orderBy("start_time")
    goes_on = F.col("first") & (F.lag("state").over(of_room) == F.col("state")) & F.lag("next_start").over(of_room).isNull()
    borders = runs.where(~inner).withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    closed = F.coalesce("next_start", F.lead("start_time").over(of_room))
    joined = borders.withColumn("_run", F.sum("_new").over(of_room)).withColumn("_closed", closed)
    across = joined.where("state = 1").groupBy(*KEYS, "_run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("points").alias("points"),
        F.max_by("_closed", "start_time").alias("closed_time"),
    )
    return inside.unionByName(across.drop("_run"))
