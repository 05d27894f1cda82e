"""Small helpers shared by the text operators: the word pattern, staged tables, Arrow batches."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "[ \t-\r]+"
#: A word: a run of anything else.
WORD = "[^ \t-\r]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of the folder's ``documents`` table, every row."""
    return read_table(spark, folder, "documents").select(*columns)


def words(text: Column) -> Column:
    """The words of a text in order; none when the text is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def text_key() -> Column:
    """Names the text of a row by its content; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table below the shared checkpoint folder and read back.

    Cuts the lineage: later steps read the files, whichever executors are lost meanwhile.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: the fold a document belongs to (-1 for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
