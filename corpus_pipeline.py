"""Prepare the documents table for training: clean, deduplicate, decontaminate, mix and write token ids.

Each stage gets all rows that the one before it kept, from the Parquet table in which they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.benchmark_leaks import benchmark_leaks
from sensorflow.llm.line_quality import clean_lines
from sensorflow.llm.near_duplicates import without_near_duplicates
from sensorflow.llm.source_mix import mix_sources
from sensorflow.llm.tables import WORD, staged, text_key, tokenizer_path
from sensorflow.llm.token_files import read_token_files, write_token_files
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their failed lines."""
    columns = docs.columns
    cleaned = clean_lines(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    # Ids may be null or repeat, so that the search names each document by id and text.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").alias("id"), text_key().alias("text")))
    found = benchmark_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    found = found.select(F.col("doc_id.id").alias("_id"), F.col("doc_id.text").alias("_text")).distinct()
    leaked = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key.text") == F.col("_text"))
    return keyed.join(found, leaked, "left_anti").select(*docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, or up to three times."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "source", "text")  # an id may repeat
    counted = mix_sources(docs.select("doc_id", "source", size.alias("size"), key.alias("_key")))
    copies = counted.where("copies > 0").groupBy("_key").agg(F.max("copies").alias("_copies"))
    taken = docs.withColumn("_key", key).join(copies, "_key")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token files, and what they hold: place, length and checksum of each document's ids."""
    path = work_dir(spark, "pipeline_tokens")
    write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source weights", source_weights),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, each stage's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
