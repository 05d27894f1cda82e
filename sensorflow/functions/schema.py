"""Names and schemas shared by every job.

The occupancy preset: five sensor features in the model's order, the label that
travels as a tag, and the point envelope carried on the topic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Model feature order; the scaler, the weights and the tree all bind by these names.
FEATURES: tuple[str, ...] = ("Temperature", "Humidity", "Light", "CO2", "HumidityRatio")
LABEL = "Occupancy"
ROOM = "room"
PREDICTIONS: tuple[str, ...] = ("linear_prediction", "tree_prediction")
DEFAULT_MEASUREMENT = "occupancy"

# Field names of a stored point in byte order, the order line protocol writes them.
STORE_FIELDS: tuple[str, ...] = tuple(sorted(FEATURES + PREDICTIONS))

CORRUPT_COLUMN = "_corrupt_record"

# The envelope of one point message as read off the topic.
POINT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField(
            "tags",
            T.StructType(
                [T.StructField(LABEL, T.DoubleType()), T.StructField(ROOM, T.StringType())]
            ),
        ),
        T.StructField(
            "fields", T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES])
        ),
        T.StructField("time", T.StringType()),
    ]
)

# The topic as a consumer receives it (Kafka's columns under stable names).
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField(ROOM, T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField(LABEL, T.IntegerType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

STORE_FIELDS_TYPE = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(p, T.LongType()) for p in PREDICTIONS]
)

POINT_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("measurement", T.StringType()),
        T.StructField(
            "tags",
            T.StructType(
                [T.StructField(LABEL, T.DoubleType()), T.StructField(ROOM, T.StringType())]
            ),
        ),
        T.StructField("fields", STORE_FIELDS_TYPE),
        T.StructField("time", T.TimestampType()),
    ]
)
