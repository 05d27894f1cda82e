"""Point store, line protocol and publishing jobs."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from helpers import duck

from sensorflow.functions.schema import FEATURES, POINT_WRITES_SCHEMA
from sensorflow.plans import readings as rd

UTC = dt.timezone.utc


def _writes(spark, rows):
    return spark.createDataFrame(rows, POINT_WRITES_SCHEMA)


def test_publish_readings_round_trip(spark, sf001):
    got = rd.publish_readings(spark, sf001).collect()
    raw = pq.read_table(f"{sf001}/readings.parquet").to_pylist()
    with_date = [r for r in raw if r["date"] is not None]
    assert len(got) == len(with_date)
    by_seq = {r["seq"]: r for r in with_date}
    for g in got:
        r = by_seq[g["seq"]]
        doc = json.loads(g["value"])
        assert doc["measurement"] == "occupancy"
        assert doc["time"] == g["time"] == r["date"].astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        assert doc["tags"].get("room") == r["room"]
        assert doc["tags"].get("Occupancy") == (None if r["Occupancy"] is None else float(r["Occupancy"]))
        for f in FEATURES:
            v = r[f]
            if v is None or not math.isfinite(v):
                assert f not in doc["fields"]
            else:
                assert doc["fields"][f] == v
