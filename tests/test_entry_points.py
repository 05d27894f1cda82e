"""Command-line entry points and the chunked line sender."""

import glob
import os

import pyarrow.parquet as pq
from sensorflow.operators.models import validate_model_tables


def file_sender(folder):
    """A sender factory that writes each chunk as one file, standing in for a store's write call."""

    def factory():
        import uuid

        def send(chunk):
            with open(f"{folder}/{uuid.uuid4().hex}.txt", "w") as f:
                f.write("\n".join(chunk))

        return send

    return factory


def test_kafka_offset_options():
    from sensorflow.sources.topic import kafka_offset_options

    opts = kafka_offset_options("points", {0: (10, 20), 3: (5, 7)})
    assert opts == {
        "startingOffsets": '{"points": {"0": 10, "3": 5}}',
        "endingOffsets": '{"points": {"0": 20, "3": 7}}',
    }


class _Response:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False
