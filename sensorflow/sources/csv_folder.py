"""Reading a folder of CSV files whose headers differ.

Each file names its columns in a header line, in any order. Some put a row number, without a header cell, before each row:
their first data row has one cell more than the header. Files of any size are read line by line, split over many tasks;
only the header and the first data row of a file decide how all of its lines are read. Nothing is inferred: a cell
matches the declared type of its column, or its line is at fault.

Quoted cells may hold commas and doubled quotes, but no line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions.columns import finite_or_null
from sensorflow.functions.schema import FEATURES, LABEL, ROOM
from sensorflow.session import work_dir

BOM = "\ufeff"
# A comma and the cell after it: a whole quoted one, or anything up to the next comma.
_CELL = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def cells(line: Column) -> Column:
    """The cells of a CSV line, without their quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.transform(
        quoted,
        lambda c: F.when(c.rlike(r'^"[\s\S]*"$') & (F.length(c) > 1), F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path`` (a folder, or a pattern): ``file``, ``line_no`` from 1, and ``text``.

    Line ends and a leading byte-order mark are left out. Tasks read pieces of files; a piece's lines are numbered from
    the count of those in the pieces before it.
    """
    staging = work_dir(spark, "csv_lines")
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", "\r$", "").alias("text"),
    )
    read.write.parquet(staging)  # row ids hold for this one reading only
    lines = spark.read.schema(read.schema).parquet(staging)
    pieces = lines.groupBy("file", "piece").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("file", "piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    numbered = lines.join(starts, ["file", "piece"]).select("file", (F.col("start") + F.col("id")).alias("line_no"), "text")
    return numbered.withColumn("text", F.when(F.col("line_no") == 1, F.ltrim("text", F.lit(BOM))).otherwise(F.col("text")))


def read_readings(spark: SparkSession, path: str, dated: bool = False, labelled: bool = False) -> DataFrame:
    """Every data row of the CSV files at ``path`` as a typed reading, with the ``reason`` if it cannot be used.

    Columns: file, line_no, text, reason, date, room, the five features and Occupancy. The reasons are ``cells`` (more or
    fewer than the header has), ``feature`` (absent, or no finite decimal number), ``date`` (no yyyy-MM-dd HH:mm:ss, if
    ``dated``) and ``label`` (neither 0, 1, empty nor NA; if ``labelled``, neither 0 nor 1). An empty or NA room is null;
    other rooms are kept as they are. Empty lines are no rows, and files without data rows give none.
    """
    lines = read_lines(spark, path)
    rows = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    headers = lines.where("line_no = 1").select("file", cells(F.col("text")).alias("header"))
    first = rows.groupBy("file").agg(F.min_by(F.size(cells(F.col("text"))), "line_no").alias("width"))
    numbered = (F.col("width") == F.size("header") + 1).cast("int")
    shapes = headers.join(first, "file").select("file", "header", numbered.alias("numbered"))
    split = rows.join(shapes, "file").select("*", cells(F.col("text")).alias("cells"))

    def cell(name: str) -> Column:
        at = F.array_position("header", name)
        value = F.when(at > 0, F.try_element_at("cells", (at + F.col("numbered")).cast("int")))
        return F.when(~value.isin("", "NA"), value)

    date = F.when(cell("date").rlike(_DATE_TIME), F.try_to_timestamp(cell("date"), F.lit("yyyy-MM-dd HH:mm:ss")))
    numbers = {f: F.when(cell(f).rlike(_DECIMAL), finite_or_null(cell(f).try_cast("double"))) for f in FEATURES}
    label = F.when(cell(LABEL).isin("0", "1"), cell(LABEL).cast("int"))
    unread = F.lit(False)
    for value in numbers.values():
        unread = unread | value.isNull()
    reason = F.when(F.size("cells") != F.size("header") + F.col("numbered"), "cells").when(unread, "feature")
    if dated:
        reason = reason.when(date.isNull(), "date")
    reason = reason.when(label.isNull() & (F.lit(labelled) | cell(LABEL).isNotNull()), "label")
    columns = {"date": date, ROOM: cell(ROOM), **numbers, LABEL: label}
    # Typed rows leave through a one-element ``inline``, so that later filters do not parse again.
    read = F.struct("file", "line_no", "text", reason.alias("reason"), *[c.alias(n) for n, c in columns.items()])
    return split.select(F.inline(F.array(read)))


def staged_readings(spark: SparkSession, path: str, quarantine: str, dated: bool = False, labelled: bool = False) -> DataFrame:
    """The usable rows of :func:`read_readings`; the others are added to ``quarantine`` with file, line and reason.

    Files are parsed once: both outputs read the rows from a table below the checkpoint folder.
    """
    staging = work_dir(spark, "csv_readings")
    judged = read_readings(spark, path, dated, labelled)
    judged.write.parquet(staging)
    judged = spark.read.schema(judged.schema).parquet(staging)
    judged.where("reason IS NOT NULL").select("file", "line_no", "reason", "text").write.mode("append").parquet(quarantine)
    return judged.where("reason IS NULL").drop("reason", "text")
