"""Shaping rows into tagged time-series points and back.

A point is ``measurement`` + ``tags`` struct + ``fields`` struct + ``time``.
Tags and fields are generated from the caller's column lists; the occupancy
preset uses the label and room as tags and the five features as fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.columns import whole_seconds
from sensorflow.functions.schema import DEFAULT_MEASUREMENT, FEATURES, LABEL, ROOM


def drop_source_time(df: DataFrame, column: str = "date") -> DataFrame:
    """Drop the recorded-time column when present (a no-op otherwise)."""
    return df.drop(column)


def stamp_time(time: Column | None = None) -> Column:
    """Point time in whole seconds: the given column, or the wall clock when ``None``.

    The wall clock is one value per query or micro-batch, so a bulk load stamped
    that way collapses to one point per tag set; pass a recorded time instead.
    """
    return whole_seconds(time if time is not None else F.current_timestamp())


def to_points(
    df: DataFrame,
    measurement: str | Column = DEFAULT_MEASUREMENT,
    tags: Sequence[str] = (LABEL, ROOM),
    fields: Sequence[str] | None = None,
    time: Column | None = None,
    keep: Sequence[str] = (),
    tag_casts: dict[str, str] | None = None,
) -> DataFrame:
    """Split columns into named tags and fields under a measurement name.

    ``fields`` defaults to every remaining column (except ``keep`` and the time
    source) in input order. Unknown tag names fail when the plan is built.
    ``tag_casts`` defaults to carrying the label as a double, as the wire does.
    """
    missing = [t for t in tags if t not in df.columns]
    if missing:
        raise ValueError(f"unknown tag columns: {missing}")
    casts = {LABEL: "double"} if tag_casts is None else tag_casts
    if fields is None:
        skip = set(tags) | set(keep) | {"date"}
        fields = [c for c in df.columns if c not in skip]
    m = F.lit(measurement) if isinstance(measurement, str) else measurement
    tag_cols = [
        (F.col(t).cast(casts[t]) if t in casts else F.col(t)).alias(t) for t in tags
    ]
    return df.select(
        *keep,
        m.alias("measurement"),
        F.struct(*tag_cols).alias("tags"),
        F.struct(*[F.col(f) for f in fields]).alias("fields"),
        stamp_time(time).alias("time"),
    )


def readings_to_points(readings: DataFrame, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """The occupancy preset: ``seq`` beside the envelope, the recorded time as point time."""
    return to_points(
        readings,
        measurement=measurement,
        tags=(LABEL, ROOM),
        fields=list(FEATURES),
        time=F.col("date"),
        keep=("seq",),
    )


def unpack_points(df: DataFrame, prefix_tags: bool = False) -> DataFrame:
    """Flatten ``tags`` and ``fields`` into top-level columns."""
    other = [c for c in df.columns if c not in ("tags", "fields")]
    tag_names = df.schema["tags"].dataType.names
    field_names = df.schema["fields"].dataType.names
    return df.select(
        *other,
        *[F.col(f"tags.{t}").alias(f"tag_{t}" if prefix_tags else t) for t in tag_names],
        *[F.col(f"fields.{f}").alias(f) for f in field_names],
    )


def attach_fields(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace members of the ``fields`` struct, keeping everything else."""
    fields = F.col("fields")
    for name, expr in exprs.items():
        fields = fields.withField(name, expr)
    return df.withColumn("fields", fields)
