"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_stream_table(
    spark: SparkSession,
    folder: str,
    name: str | None,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """The files of table ``name`` in ``folder`` read as a stream.

    A table is a file, a folder of files, or several of both: every file that later appears as or in
    ``<name>.parquet`` or ``<name>-*.parquet`` (anywhere in ``folder`` when ``name`` is ``None``) arrives as new input.
    The schema is declared (or taken from the table when not given), never inferred per file.
    """
    if schema is None:
        schema = spark.read.parquet(table_path(folder, name)).schema

    def files(path: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    everything = files(folder)  # fails when there is no such folder, which a pattern does not
    return files(f"{folder.rstrip('/')}/{name}*.parquet") if name else everything
