"""Groups of near-duplicate documents by weighted MinHash of their five-word shingles.

Exact copies count once. Texts that agree in a band of their signatures share a bucket. Texts with too many shingles that
no other text has are similar to none and drop out. Whole texts are compared in three rounds, for any data:

1. Each text with the one that leads most of its buckets. This joins a group of copies without pairing it up.
2. Where a bucket still holds several classes, each text with a few others of its buckets, those whose sketches, two bits
   of each signature component, differ least from its own. This joins a group of near copies by about as many comparisons
   as it has texts.
3. All other pairs that may be similar by their sketches and by the shingles that they can share, if their classes still
   differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.bag_minhash import bag, band_keys, shingles, signatures
from sensorflow.llm.components import components
from sensorflow.llm.tables import documents, staged, text_key
from sensorflow.llm.wordhash import mix, word_blocks

#: 32 bands of 8 components: texts of similarity 0.8 share a bucket with probability 0.997, of 0.3 with 0.002.
BANDS, ROWS = 32, 8
#: How many others of each of its buckets a text meets before all pairs of classes do.
NEXT = 4
#: Members of a large bucket that meet in one task.
BLOCK = 2048
#: Bytes of text whose words are hashed at a time.
PIECE = 1 << 18


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of each component of 64-bit multiples, as integers: first all lower bits, then all upper ones."""
    bits = mix(signature.view(np.uint32).astype(np.uint64))
    planes = [np.packbits((bits >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=1) for i in range(2)]
    return np.concatenate(planes, axis=1).view(np.int64)


def most_differences(similarity: float) -> int:
    """In how many components the sketches of texts of that similarity differ at most, but for one pair in 700."""
    n, p = BANDS * ROWS, 0.75 * (1 - similarity)
    return math.ceil(n * p + 3 * math.sqrt(n * p * (1 - p)))


def _differences(a: Column, b: Column) -> Column:
    half = BANDS * ROWS // 64
    total = F.lit(0)
    for i in range(half):
        total = total + F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[half + i].bitwiseXOR(b[half + i])))
    return total


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, marks = [], []
        for block in word_blocks(batch.column(2), size=PIECE):
            hashes, at = shingles(block)
            signature = signatures(hashes, at, BANDS * ROWS)
            words = np.diff(at).tolist()
            keys += [row if n else [] for row, n in zip(band_keys(signature, ROWS).tolist(), words)]
            marks += sketches(signature).tolist()
        lists = [pa.array(column, pa.list_(pa.int64())) for column in (keys, marks)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["doc_id", "key", "bands", "sketch"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles in the form in which pairs are compared."""
    for batch in batches:
        found = []
        for block in word_blocks(batch.column(1), size=PIECE):
            hashes, at = shingles(block)
            found += [bag(part).tobytes() for part in np.split(hashes, at[1:-1])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["node", "bag"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each element of each text's bag."""
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            nodes, bags = batch.column(0)[i : i + 64], batch.column(1)[i : i + 64]
            parts = [np.frombuffer(one.as_buffer(), dtype=np.int32) for one in bags]
            texts = np.repeat(nodes.to_numpy(), [len(part) for part in parts])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)), pa.array(texts)], names=["element", "node"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The overlap of each pair's shingles, ``bag_a`` and ``bag_b``."""
    for batch in batches:
        found = []
        for pair in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(side.as_buffer(), dtype=np.uint32) for side in pair)
            both = np.concatenate((a, b))
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(shared / (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["a", "b", "overlap"])


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id in its group), ``node`` and ``root`` for each row of ``docs``.

    ``node`` names the text and ``root`` the group, also where ids are null or repeat.

    Documents belong together when their texts are equal or a chain of texts links them, each similar to the next: the
    multisets of their five-word shingles, A-Z in lower case, overlap by ``similarity`` or more. A text of fewer words is
    one shingle. Texts without words, null counting as empty, only match equal ones. Null ids come after all others
    and name a class only when it has no other. Repeated rows are copies of each other.
    """
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    ids = docs.schema["doc_id"].dataType.simpleString()
    signed = staged(keyed.mapInArrow(_signed, f"doc_id {ids}, key binary, bands array<long>, sketch array<long>"), "near_signatures")
    # A text's rows all have the same bands and sketch. Short numbers name the texts from here on.
    texts = signed.groupBy("key").agg(F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
    texts = staged(texts.withColumn("node", F.monotonically_increasing_id()), "near_texts")

    members = texts.select("node", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.min("node").alias("_r"), F.max("node").alias("_s")).where("_r != _s").select("band")
    buckets = staged(members.join(several, "band"), "near_buckets")
    # Only texts with company are compared as a whole.
    company = texts.join(buckets.select("node").distinct(), "node", "left_semi").select("key", "node")
    whole = keyed.select("key", "text").join(company, "key").groupBy("node").agg(F.any_value("text").alias("text"))
    whole = staged(whole.mapInArrow(_bags, "node long, bag binary"), "near_whole")

    # What no other text has bounds a text's similarity to any of them.
    own = whole.mapInArrow(_elements, "element int, node long").groupBy("element")
    own = own.agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy("node").agg(F.sum("n").alias("own"))
    sizes = whole.select("node", (F.octet_length("bag") / 4).cast("int").alias("size")).join(own, "node", "left")
    sizes = sizes.withColumn("common", (F.col("size") - F.coalesce("own", F.lit(0))).cast("int")).drop("own")
    sizes = sizes.where(F.col("common") / F.col("size") >= similarity).join(texts.select("node", "sketch"), "node")
    members = staged(buckets.join(sizes, "node").withColumnRenamed("node", "a"), "near_members")

    def compared(pairs: DataFrame) -> DataFrame:
        left = whole.select(F.col("node").alias("a"), F.col("bag").alias("bag_a"))
        right = whole.select(F.col("node").alias("b"), F.col("bag").alias("bag_b"))
        joined = pairs.join(left, "a").join(right, "b").select("a", "b", "bag_a", "bag_b")
        found = staged(joined.mapInArrow(_compared, "a long, b long, overlap double"), "near_overlaps")
        return found.where(F.col("overlap") >= similarity).select("a", "b")

    def members_apart(classes: DataFrame) -> DataFrame:
        """Members of buckets that hold several classes; a large bucket's are dealt over several tasks."""
        rooted = members.join(classes.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a", "left")
        rooted = rooted.withColumn("root_a", F.coalesce("root_a", "a"))
        mixed = rooted.groupBy("band").agg(F.min("root_a").alias("_r"), F.max("root_a").alias("_s"), F.count(F.lit(1)).alias("n"))
        return rooted.join(mixed.where("_r != _s").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "band")

    member = F.struct(F.col("a").alias("b"), F.col("root_a").alias("root"), "sketch", "size", "common")

    def may_be_similar(other: Column) -> Column:
        """Whether the row's text and the ``other`` member are of different classes that a link could join."""
        least = F.least("common", other["common"])
        bound = least / (F.col("size") + other["size"] - least) >= similarity
        return (F.col("root_a") != other["root"]) & bound & (_differences(F.col("sketch"), other["sketch"]) <= most_differences(similarity))

    leads = members.groupBy("band").agg(F.min("a").alias("b"))
    shared = members.select("a", "band").join(leads, "band").where("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    led = compared(shared.groupBy("a").agg(F.max(F.struct("n", "b"))["b"].alias("b")))
    # A text leads only later ones. Following it to its own leader is enough to tell most classes apart here.
    further = led.select(F.col("a").alias("b"), F.col("b").alias("further"))
    classes = led.join(further, "b", "left").select(F.col("a").alias("node"), F.coalesce("further", "b").alias("root"))

    row = Window.partitionBy("band", F.pmod(F.hash("a"), F.col("blocks"))).orderBy(F.xxhash64("a"))
    next_ones = F.filter(F.array(*[F.lead(member, i).over(row) for i in range(1, NEXT + 1)]), F.isnotnull)
    around = members_apart(classes).withColumn("next", next_ones).select("a", "sketch", F.explode(F.filter("next", may_be_similar)).alias("other"))
    nearest = F.struct(_differences(F.col("sketch"), F.col("other.sketch")).alias("differences"), "other.b")
    around = around.groupBy("a").agg(F.slice(F.sort_array(F.collect_set(nearest)), 1, NEXT).alias("found"))
    classes = components(led.unionAll(compared(around.select("a", F.explode("found.b").alias("b")))), "near_classes")

    left = staged(members_apart(classes).join(texts.select(F.col("node").alias("a"), "bands"), "a"), "near_apart")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    right = left.select("band", member.alias("other"), F.col("bands").alias("others"), every.alias("block"))
    met = left.withColumn("block", F.pmod(F.hash("a"), F.col("blocks"))).join(right, ["band", "block"])
    # Each pair once, in the first band that it shares.
    met = met.where("root_a < other.root").where(may_be_similar(F.col("other")))
    met = met.where(F.array_min(F.array_intersect("bands", "others")) == F.col("band"))
    known = classes.select(F.col("node").alias("a"), F.col("root").alias("b"))
    classes = components(known.unionAll(compared(met.select("a", "other.b"))), "near_classes")

    named = texts.select("key", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = signed.select("doc_id", "key").join(named, "key")
    names = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "root").select("doc_id", "class_id", F.col("key").alias("node"), "root")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id; all columns stay."""
    groups = near_duplicates(docs, similarity)
    # Ids may be null or repeat, so that only the root names a group. Null ids come last.
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_first_id"), F.col("first.node").alias("_first_text"))
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    keyed = docs.select(text_key().alias("_key"), F.col("doc_id").alias("_id"), row.alias("_row"))
    same = (F.col("_key") == F.col("_first_text")) & F.col("_id").eqNullSafe(F.col("_first_id"))
    kept = keyed.join(first, same).dropDuplicates(["_key"])
    return kept.select(*[F.col(f"_row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder, "doc_id", "text")).select("doc_id", "class_id")
