"""Streaming jobs: equal to the batch result however the topic is cut into files,
and a restart on the same checkpoint neither loses nor repeats rows."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from sensorflow.operators.models import load_models
from sensorflow.sources.topic import read_topic_stream
from sensorflow.streaming import jobs


def _split_topic(src_folder, topic_folder, parts):
    table = pq.read_table(f"{src_folder}/messages.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(topic_folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{topic_folder}/messages-{i}.parquet")
    return table


def _run_scoring(spark, topic_folder, models, paths):
    stream = read_topic_stream(spark, folder=topic_folder, max_files_per_trigger=1)
    jobs.await_all(jobs.start_scoring(stream, models, paths))
    return jobs.read_scored(spark, paths)


def test_monitor_streams_equal_batch(spark, scratch, sf001):
    models = load_models(spark, sf001)
    topic = f"{scratch}/topic"
    _split_topic(sf001, topic, 3)
    paths = jobs.StreamPaths(f"{scratch}/out")
    stream = read_topic_stream(spark, folder=topic, max_files_per_trigger=1)
    judged = jobs.judged_stream(stream, models)
    builders = {
        "counts": (jobs.quarantine_counts, ["verdict"]),
        "windows": (jobs.occupancy_windows, ["measurement", "room", "window_start"]),
        "latest": (jobs.latest_room_state, ["measurement", "room"]),
        "confusion": (jobs.confusion_stream, ["model", "label", "prediction"]),
    }
    queries = [jobs.start_aggregate(build(judged), paths, name) for name, (build, _) in builders.items()]
    jobs.await_all(queries)
    batch_judged = jobs.judged_stream(spark.read.parquet(f"{sf001}/messages.parquet"), models)
    for name, (build, key) in builders.items():
        want = build(batch_judged).toPandas()
        assert_same(jobs.read_latest(spark, paths, name, key), want, key)
    # A restart on the same checkpoints changes nothing.
    more = [jobs.start_aggregate(build(judged), paths, name) for name, (build, _) in builders.items()]
    jobs.await_all(more)
    for name, (build, key) in builders.items():
        assert_same(jobs.read_latest(spark, paths, name, key), build(batch_judged).toPandas(), key)


def brute_force_dedupe(rows, minutes=10.0):
    """Kept (partition, offset) under the ten-minute rule, by sorting in plain Python."""
    order = sorted(rows, key=lambda r: (r["broker_time"], r["kafka_partition"], r["kafka_offset"]))
    last = {}
    kept = set()
    for r in order:
        v = r["value"]
        if v is None:
            kept.add((r["kafka_partition"], r["kafka_offset"]))
            continue
        prev = last.get(v)
        if prev is None or (r["broker_time"] - prev).total_seconds() > minutes * 60:
            kept.add((r["kafka_partition"], r["kafka_offset"]))
        last[v] = r["broker_time"]
    return kept


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dedupe_within_ten_minutes(spark, scratch, folder_name):
    from sensorflow.operators.dedupe import dedupe_within
    from sensorflow.streaming.dedupe import read_kept, start_dedupe

    folder = f"{os.environ['TEST_DATA_DIR']}/{folder_name}"
    rows = pq.read_table(f"{folder}/messages.parquet").to_pylist()
    want = brute_force_dedupe(rows)
    batch = {(r[0], r[1]) for r in dedupe_within(spark.read.parquet(f"{folder}/messages.parquet")).collect()}
    assert batch == want
    topic = f"{scratch}/topic"
    _split_topic(folder, topic, 1)
    paths = jobs.StreamPaths(f"{scratch}/out")
    stream = read_topic_stream(spark, folder=topic)
    jobs.await_all([start_dedupe(stream, paths)])
    assert {(r[0], r[1]) for r in read_kept(spark, paths).collect()} == want


def test_dedupe_of_messages_that_arrive_out_of_order(spark, scratch):
    """One file a micro-batch, not in order of time, with a stop between; made-up values near the ends of hours."""
    import datetime as dt

    from sensorflow.functions.schema import MESSAGES_SCHEMA
    from sensorflow.streaming.dedupe import read_kept, start_dedupe

    start = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    sent = [(0, b"a"), (-4, b"a"), (-11, b"a"), (-130, b"b"), (-135, None), (-136, None), (3, b"c"), (-5, b"c"), (-300, b"a")]
    rows = [
        {"topic": "t", "kafka_partition": 0, "kafka_offset": i, "broker_time": start + dt.timedelta(minutes=m), "msg_key": None, "value": v}
        for i, (m, v) in enumerate(sent)
    ]
    topic, paths = f"{scratch}/topic", jobs.StreamPaths(f"{scratch}/out")
    for some in (rows[:4], rows[4:]):
        for row in some:
            spark.createDataFrame([row], MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        stream = read_topic_stream(spark, folder=topic, table=None, max_files_per_trigger=1)
        jobs.await_all([start_dedupe(stream, paths)])
    got = read_kept(spark, paths).collect()
    assert len(got) == len({(r[0], r[1]) for r in got})
    assert {(r[0], r[1]) for r in got} == brute_force_dedupe(rows)


def test_publish_then_stream_score_equals_batch_scores(spark, scratch, sf001):
    from collections import Counter

    from sensorflow.plans import readings as rd
    from sensorflow.plans import scoring as sc

    topic = f"{scratch}/topic"
    published = rd.publish_readings(spark, sf001, topic_folder=topic)
    assert spark.read.parquet(topic).count() == published.count()
    models = load_models(spark, sf001)
    paths = jobs.StreamPaths(f"{scratch}/out")
    stream = read_topic_stream(spark, folder=topic, table=None)
    jobs.await_all(jobs.start_scoring(stream, models, paths))
    got = Counter(
        (r["room"], r["time"], r["linear_prediction"], r["tree_prediction"])
        for r in jobs.read_scored(spark, paths).collect()
    )
    readings = spark.read.parquet(f"{sf001}/readings.parquet").where("date IS NOT NULL")
    scores = sc.score_readings(spark, sf001).select("seq", "linear_prediction", "tree_prediction")
    joined = readings.join(scores, "seq").where("linear_prediction IS NOT NULL").select(
        "room", F.date_trunc("second", "date").alias("time"), "linear_prediction", "tree_prediction"
    )
    want = Counter(tuple(r) for r in joined.collect())
    assert got == want
