"""Passing scored messages on, and retraining on the store's history, against plain readers."""

import json
import math

import numpy as np
import pytest
from sensorflow.operators.models import load_models
from sensorflow.plans.retraining import retrain_from_store
from sensorflow.plans.streams import relay_scored_messages
from sensorflow.sources.topic import read_topic_stream
from sensorflow.streaming.jobs import StreamPaths, await_all
from sensorflow.streaming.relay import read_refused, read_relayed, start_relay


def test_a_failed_send_stops_the_relay_and_is_made_up_for(spark, sf0001, scratch):
    models, paths, sent = load_models(spark, sf0001), StreamPaths(f"{scratch}/out"), []

    def broken(batch):
        raise ConnectionError("no broker")

    with pytest.raises(Exception, match="no broker"):
        await_all([start_relay(read_topic_stream(spark, folder=sf0001), models, broken, paths)])
    for _ in range(2):  # the second run finds nothing new
        await_all([start_relay(read_topic_stream(spark, folder=sf0001), models, lambda b: sent.extend(b.collect()), paths)])
    relayed, refused = read_relayed(spark, paths), read_refused(spark, paths)
    assert sorted(r.value for r in sent) == sorted(r.value for r in relayed.collect())
    assert relayed.count() + refused.count() == spark.read.parquet(f"{sf0001}/messages.parquet").count()


def logistic(x, y):
    """Newton's method on the penalised loss; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0
