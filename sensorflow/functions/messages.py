"""Point messages: decode, parse, judge and encode.

A message value is the UTF-8 text of one point object, either standard JSON or
the single-quoted form that Python's ``str(dict)`` produces. Parsing runs in the
JVM with ``from_json`` against the declared point schema. That reader stops after
the first object and turns numbers into text where text is declared. So the value
is read as the only element of an array with a member after it, which trailing text
breaks. Text that holds a closing bracket could close that array itself; it is read
again as the value of a member, since no text can close both. The kinds of members
are read from another, untyped parse where a regular expression finds a doubtful one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import finite_or_null, is_finite
from sensorflow.functions.schema import CORRUPT_COLUMN, FEATURES, LABEL, POINT_MESSAGE_SCHEMA, ROOM

_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("points", T.ArrayType(POINT_MESSAGE_SCHEMA)),
        T.StructField("end", T.BooleanType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StructType([T.StructField("measurement", T.StringType())])),
        T.StructField("end", T.BooleanType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}

KIND_READ_OPTIONS = {k: v for k, v in JSON_READ_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

_NUMERIC_MEMBERS = "|".join(FEATURES + (LABEL,))
_TEXT_MEMBERS = "measurement|time|" + ROOM
_TEXT_PATHS = ("measurement", "time", f"tags.{ROOM}")
_NUMERIC_PATHS = (f"tags.{LABEL}", *[f"fields.{f}" for f in FEATURES])
# The members that are read, of any kind.
_KINDS_SCHEMA = (
    f"measurement variant, time variant, tags struct<{ROOM}: variant, {LABEL}: variant>, "
    f"fields struct<{', '.join(f'{f}: variant' for f in FEATURES)}>"
)
# A numeric member given as a quoted string ('0.0', "NaN"): the wrong kind, if it is one that is read.
_QUOTED_NUMBER = rf"""(['"])({_NUMERIC_MEMBERS})\1\s*:\s*['"]"""
# A text member given as a number, boolean, object or array: likewise.
_UNQUOTED_TEXT = rf"""(['"])({_TEXT_MEMBERS})\1\s*:\s*(?!['"\s]|null\s*[,}}])"""
# Non-numeric tokens beyond NaN, Infinity and -Infinity.
_EXTRA_NON_NUMERIC = r""":\s*(\+Infinity|[+-]INF|[+-]NaN)\s*[,}\]]"""
# One object: the trimmed text starts with '{' and ends with '}'.
_ONE_OBJECT = r"""^\s*\{[\s\S]*\}\s*$"""

# ISO-8601 instant with an optional fraction and a zone designator.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Verdicts in the order they are checked; the first that applies wins.
VERDICTS = (
    "empty",
    "malformed",
    "missing_measurement",
    "bad_time",
    "missing_feature",
    "non_finite_feature",
    "valid",
)

def decode_text(value: Column) -> Column:
    """Message bytes as text, or null when the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_instant(text: Column) -> Column:
    """An ISO instant with ``Z`` or ``+hh:mm``; null when absent, malformed or impossible."""
    return F.when(text.rlike(_ISO_INSTANT), F.try_to_timestamp(text))


def _wrong_kind() -> Column:
    """Whether a member of ``_kinds`` holds text in place of a number, or anything else in place of text."""

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.col(f"_kinds.{path}")), F.lit("VOID"))

    wrong = F.lit(False)
    for path in _TEXT_PATHS:
        wrong = wrong | ~kind(path).isin("STRING", "VOID")
    for path in _NUMERIC_PATHS:
        wrong = wrong | (kind(path) == "STRING")
    return wrong


def parse_point_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message into the point envelope, flagging unreadable ones.

    Output: ``kafka_partition, kafka_offset`` plus ``keep`` columns, then
    ``malformed, measurement, room, occupancy, <features>, time, time_ts`` and
    ``empty`` (null or zero-length value). Every parsed column is null for an
    empty or malformed message.
    """
    raw = F.col("value").cast("string")
    empty = F.col("value").isNull() | (F.length(F.col("value")) == 0)
    staged = messages.select(
        "kafka_partition",
        "kafka_offset",
        *keep,
        empty.alias("empty"),
        F.is_valid_utf8(raw).alias("_utf8"),
        raw.alias("_raw"),
    )
    raw_c = F.col("_raw")
    # A name written with an escape is found by neither expression.
    doubtful = F.col("_utf8") & (raw_c.rlike(_QUOTED_NUMBER) | raw_c.rlike(_UNQUOTED_TEXT) | raw_c.contains("\\"))
    as_member = F.when(
        F.col("_utf8") & raw_c.contains("]"), F.concat(F.lit('{"point":'), raw_c, F.lit(',"end":true}'))
    )
    wrapped = F.when(F.col("_utf8"), F.concat(F.lit('{"points":['), raw_c, F.lit('],"end":true}')))
    staged = staged.select(
        "*",
        F.from_json(wrapped, _PARSE_SCHEMA, JSON_READ_OPTIONS).alias("_w"),
        F.when(doubtful, F.from_json(raw_c, _KINDS_SCHEMA, KIND_READ_OPTIONS)).alias("_kinds"),
        F.from_json(as_member, _MEMBER_SCHEMA, JSON_READ_OPTIONS).alias("_m"),
    ).withColumn("_p", F.try_element_at("_w.points", F.lit(1)))
    malformed = ~F.col("empty") & (
        ~F.col("_utf8")
        | F.col("_p").isNull()
        | F.col(f"_w.{CORRUPT_COLUMN}").isNotNull()
        | F.col("_w.end").isNull()
        | (F.size("_w.points") != 1)
        | (F.col("_m").isNotNull() & (F.col(f"_m.{CORRUPT_COLUMN}").isNotNull() | F.col("_m.end").isNull()))
        | ~raw_c.rlike(_ONE_OBJECT)
        | _wrong_kind()
        | raw_c.rlike(_EXTRA_NON_NUMERIC)
    )
    staged = staged.withColumn("malformed", F.coalesce(malformed, F.lit(False)))
    ok = ~F.col("empty") & ~F.col("malformed")

    def read(path: str) -> Column:
        return F.when(ok, F.col(f"_p.{path}"))

    time_text = read("time")
    out = [
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        *[F.col(k) for k in keep],
        F.col("empty"),
        F.col("malformed"),
        read("measurement").alias("measurement"),
        read(f"tags.{ROOM}").alias(ROOM),
        read(f"tags.{LABEL}").alias("occupancy"),
        *[read(f"fields.{f}").alias(f) for f in FEATURES],
        time_text.alias("time"),
        parse_instant(time_text).alias("time_ts"),
    ]
    # The parsed row leaves through a one-element ``inline`` (a Generate node).
    # A later filter on these columns (say, verdict = 'valid') then stays above
    # the parse; pushed below a plain projection it would inline ``from_json``
    # and the checks once per column it reads.
    return staged.select(F.inline(F.array(F.struct(*out))))


def verdict(parsed_cols: dict[str, Column] | None = None) -> Column:
    """The first reason a parsed message cannot be scored, else ``'valid'``."""
    c = parsed_cols or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    missing = F.lit(False)
    non_finite = F.lit(False)
    for f in FEATURES:
        missing = missing | col(f).isNull()
        non_finite = non_finite | ~is_finite(col(f))
    return (
        F.when(col("empty"), "empty")
        .when(col("malformed"), "malformed")
        .when(col("measurement").isNull() | (col("measurement") == ""), "missing_measurement")
        .when(col("time_ts").isNull(), "bad_time")
        .when(missing, "missing_feature")
        .when(non_finite, "non_finite_feature")
        .otherwise("valid")
    )


def judge_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed messages with a ``verdict`` column."""
    return parse_point_messages(messages, keep).withColumn("verdict", verdict())


def point_json(
    measurement: Column, occupancy: Column, room: Column, features: dict[str, Column], time: Column
) -> Column:
    """Standard JSON text of one point.

    Null members are omitted (``to_json`` drops null struct fields), and so are
    non-finite feature values, which JSON cannot carry.
    """
    return F.to_json(
        F.struct(
            measurement.alias("measurement"),
            F.struct(occupancy.cast("double").alias(LABEL), room.alias(ROOM)).alias("tags"),
            F.struct(*[finite_or_null(features[f]).alias(f) for f in FEATURES]).alias("fields"),
            time.alias("time"),
        )
    )
