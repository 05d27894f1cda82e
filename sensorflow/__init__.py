"""sensorflow: room-occupancy classification on Spark.

The package turns sensor readings into tagged time-series points, publishes and
parses them as topic messages, fits a feature scaler, a logistic regression and
a depth-limited decision tree, scores tables and streams with the stored models
using native Spark expressions, and keeps a point store that merges writes of
the same point identity.

Layout:

* ``sensorflow.functions``  column expressions (parsing, encoding, scoring maths)
* ``sensorflow.sources``    readers and writers: tables, topic, CSV uploads, point store
* ``sensorflow.operators``  DataFrame -> DataFrame operators (dedupe, merge, fit, score)
* ``sensorflow.plans``      complete jobs over a folder of tables, one per report or task
* ``sensorflow.streaming``  Structured Streaming jobs over the topic and CSV uploads
"""

from sensorflow.functions.schema import FEATURES, LABEL

__all__ = ["FEATURES", "LABEL"]
