"""Streams over tables that are folders of files give what they give over single files."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sensorflow.plans import streams

TABLES = ("messages", "linear_weights", "model_meta", "scaler_params", "tree_nodes")
JOBS = [
    "relay_scored_messages",
    "room_occupancy_windows",
    "stream_confusion_counts",
    "stream_dedupe_messages",
    "stream_latest_room_state",
    "stream_quarantine_counts",
]


@pytest.mark.parametrize("job", JOBS)
def test_stream_over_a_folder_of_files(spark, scratch, sf0001, job):
    for name in TABLES:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        os.makedirs(f"{scratch}/{name}.parquet")
        half = -(-table.num_rows // 2)
        for i in range(2):
            pq.write_table(table.slice(i * half, half), f"{scratch}/{name}.parquet/part-{i}.parquet")
    run = getattr(streams, job)
    want = Counter(map(str, run(spark, sf0001).collect()))
    assert want and Counter(map(str, run(spark, str(scratch)).collect())) == want
