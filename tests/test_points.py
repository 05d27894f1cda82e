"""Point shaping helpers and topic offset bookkeeping."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow.functions import points as pt
from sensorflow.sources.topic import next_start_offsets, record_offsets, replay_range

UTC = dt.timezone.utc


def test_shape_flatten_and_attach(spark):
    # Made-up readings for the test, one with a fractional second and one without a label.
    rows = [
        (1, dt.datetime(2024, 1, 1, 8, 0, 0, 750000, tzinfo=UTC), "r1", 20.0, 25.0, 0.0, 440.0, 0.0036, 1),
        (2, None, "r 2", float("nan"), None, 1.0, 2.0, 3.0, None),
    ]
    df = spark.createDataFrame(
        rows,
        "seq bigint, date timestamp, room string, Temperature double, Humidity double, Light double, "
        "CO2 double, HumidityRatio double, Occupancy int",
    )
    points = pt.readings_to_points(df, "lab").orderBy("seq").collect()
    assert points[0]["time"] == dt.datetime(2024, 1, 1, 8, 0, 0)
    assert points[0]["tags"]["Occupancy"] == 1.0 and points[1]["tags"]["Occupancy"] is None
    assert points[1]["time"] is None and points[1]["fields"]["Temperature"] != points[1]["fields"]["Temperature"]
    assert list(points[0]["fields"].asDict()) == ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]

    generic = pt.to_points(pt.drop_source_time(df), "lab", tags=["room"], keep=["seq"], time=F.lit(None).cast("timestamp"))
    assert generic.schema["fields"].dataType.names == ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "Occupancy"]
    with pytest.raises(ValueError):
        pt.to_points(df, tags=["nope"])

    flat = pt.unpack_points(pt.attach_fields(pt.readings_to_points(df), linear_prediction=F.lit(1).cast("long")))
    assert "linear_prediction" in flat.columns and "room" in flat.columns
    stamped = df.select(pt.stamp_time().alias("t")).collect()
    assert all(r["t"].microsecond == 0 for r in stamped)


def test_replay_records_offsets_for_the_next_run(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    first = msgs.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("o")).collect()
    ranges = {r["kafka_partition"]: (r["o"], r["o"] + 100) for r in first}
    replayed = replay_range(msgs, ranges)
    assert replayed.count() == msgs.join(
        spark.createDataFrame([(p, a, b) for p, (a, b) in ranges.items()], "kafka_partition int, a bigint, b bigint"),
        "kafka_partition",
    ).where("kafka_offset >= a AND kafka_offset < b").count()
    record_offsets(replayed, f"{scratch}/offsets")
    nxt = next_start_offsets(spark, f"{scratch}/offsets")
    last = {r["kafka_partition"]: r["m"] for r in replayed.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("m")).collect()}
    assert nxt == {p: m + 1 for p, m in last.items()}
