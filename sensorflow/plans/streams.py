"""Streaming jobs run to completion over the topic table of a data folder.

Each job reads ``messages`` as a stream (one micro-batch per file, so a folder
that receives new topic files feeds the next run), keeps its checkpoint and
output in a fresh folder under the shared checkpoint root, runs until the
available input is consumed, and returns the committed result as a batch frame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sensorflow.functions.messages import judge_messages
from sensorflow.operators.models import load_models
from sensorflow.session import use_utc, work_dir
from sensorflow.sources.topic import publish, read_topic_stream
from sensorflow.streaming import jobs
from sensorflow.streaming.dedupe import read_kept, start_dedupe
from sensorflow.streaming.intervals import read_intervals, start_intervals
from sensorflow.streaming.relay import read_relayed, start_relay


def _setup(spark: SparkSession, folder: str, name: str, starting_offsets=None):
    use_utc(spark)
    models = load_models(spark, folder)
    stream = read_topic_stream(spark, folder=folder, starting_offsets=starting_offsets or "earliest")
    return models, stream, jobs.StreamPaths(work_dir(spark, name))


def score_message_stream(
    spark: SparkSession, folder: str, starting_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """Scored valid messages of the topic read as a stream from ``starting_offsets`` (earliest by default)."""
    models, stream, paths = _setup(spark, folder, "score_message_stream", starting_offsets)
    jobs.await_all(jobs.start_scoring(stream, models, paths))
    return jobs.read_scored(spark, paths)


def _aggregate(spark: SparkSession, folder: str, name: str, build, keys: list[str]) -> DataFrame:
    models, stream, paths = _setup(spark, folder, name)
    judged = jobs.judged_stream(stream, models)
    jobs.await_all([jobs.start_aggregate(build(judged), paths, name)])
    return jobs.read_latest(spark, paths, name, keys)


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and latest broker time of topic messages per verdict."""
    use_utc(spark)
    judged = judge_messages(read_topic_stream(spark, folder=folder), keep=("broker_time",))
    name, paths = "quarantine_counts", jobs.StreamPaths(work_dir(spark, "stream_quarantine_counts"))
    jobs.await_all([jobs.start_aggregate(jobs.quarantine_counts(judged), paths, name)])
    return jobs.read_latest(spark, paths, name, ["verdict"])


def room_occupancy_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages per measurement, room and 15-minute window, and how many each model and the
    label call occupied.
    """
    return _aggregate(
        spark, folder, "room_occupancy_windows", jobs.occupancy_windows, ["measurement", "room", "window_start"]
    )


def stream_latest_room_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement and room, the latest scored message: time, label tag, both predictions,
    partition and offset.
    """
    return _aggregate(spark, folder, "stream_latest_room_state", jobs.latest_room_state, ["measurement", "room"])


def stream_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per model, label tag and prediction over labelled scored messages; all eight
    combinations.
    """
    counts = _aggregate(
        spark, folder, "stream_confusion_counts", jobs.confusion_stream, ["model", "label", "prediction"]
    )
    return jobs.complete_confusion(spark, counts)


def stream_occupancy_intervals(spark: SparkSession, folder: str, model: str = "tree") -> DataFrame:
    """Occupied intervals per measurement and room, kept up to date as scored messages arrive in any order."""
    models, stream, paths = _setup(spark, folder, "stream_occupancy_intervals")
    jobs.await_all([start_intervals(stream, models, paths, model)])
    return read_intervals(spark, paths)


def relay_scored_messages(
    spark: SparkSession, folder: str, topic: str = "scored-points", kafka_options: Mapping[str, str] | None = None,
    topic_folder: str | None = None,
) -> DataFrame:
    """Score the topic as a stream and publish every scored point, keyed by room, on a second topic.

    That is a Kafka topic when ``kafka_options`` are given, else ``topic_folder``.
    """
    models, stream, paths = _setup(spark, folder, "relay_scored_messages")
    target = None if kafka_options else topic_folder or work_dir(spark, "scored_topic")
    jobs.await_all([start_relay(stream, models, lambda df: publish(df, topic, kafka_options, target, key="room"), paths)])
    return read_relayed(spark, paths)


def stream_dedupe_messages(spark: SparkSession, folder: str, minutes: float = 10.0) -> DataFrame:
    """Messages kept when copies within ``minutes`` of broker time are dropped, in whatever order they arrive."""
    use_utc(spark)
    stream = read_topic_stream(spark, folder=folder)
    paths = jobs.StreamPaths(work_dir(spark, "stream_dedupe_messages"))
    jobs.await_all([start_dedupe(stream, paths, minutes, stretch_minutes=24 * 60)])
    return read_kept(spark, paths)


def stream_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines read as a stream into typed readings; rejected lines are quarantined."""
    from sensorflow.functions.schema import CSV_LINES_SCHEMA
    from sensorflow.sources.tables import read_stream_table

    use_utc(spark)
    lines = read_stream_table(spark, folder, "csv_lines", schema=CSV_LINES_SCHEMA)
    paths = jobs.StreamPaths(work_dir(spark, "stream_csv_uploads"))
    accepted, rejected = jobs.upload_streams(lines)
    jobs.await_all(
        [jobs.start_append(accepted, paths, "readings"), jobs.start_append(rejected, paths, "quarantine")]
    )
    return spark.read.schema(accepted.schema).parquet(paths.output("readings"))
