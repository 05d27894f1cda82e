"""Token files: documents as subword ids, each compressed by itself with one shared dictionary.

A token file is a Parquet table with one row per block of about a megabyte:

* ``shard``, ``block``: the block's place; shards hold ascending document ids, blocks follow within a shard,
* ``start``, ``n_tokens``: ids in the shard before the block, and in it,
* ``first_id``, ``last_id``: the range of document ids, on which Parquet can skip blocks,
* ``dictionary``: sha256 of the dictionary, ``width``: bytes per id,
* ``payload``: the compressed documents one after another,
* ``entries``: document id, ids before it in the block, its number of ids, and offset and length in ``payload``.

A document is read by inflating its own bytes only. The dictionary lies beside the blocks in a table of one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from sensorflow.llm.subwords import encoder
from sensorflow.llm.tables import documents, tokenizer_path
from sensorflow.session import work_dir

BLOCK_BYTES = 1 << 20
_ENTRY = StructType([StructField(c, LongType()) for c in ("doc_id", "before", "n_tokens", "offset", "length")])
BLOCK = StructType(
    [StructField("shard", IntegerType()), StructField("block", IntegerType())]
    + [StructField(c, LongType()) for c in ("start", "n_tokens", "first_id", "last_id")]
    + [StructField("dictionary", StringType()), StructField("width", IntegerType())]
    + [StructField("payload", BinaryType()), StructField("entries", ArrayType(_ENTRY))]
)
FOUND = StructType(
    [StructField("shard", IntegerType())]
    + [StructField(c, LongType()) for c in ("doc_id", "within", "n_tokens")]
    + [StructField("ids", BinaryType())]
)


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int, samples: int, size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes from about ``samples`` short texts picked by their id's hash.

    The dictionary serves short documents, so texts over 8,192 characters don't shape it. It changes how well
    documents compress, never what is read back. Too few texts to train on serve as the dictionary themselves.
    """
    every = max(1, docs.count() // samples)
    picked = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & (F.length("text") <= 8192))
    tokens = encoder(vocabulary)
    texts = [r.text for r in picked.select("text").limit(2 * samples).toLocalIterator()]
    arrays = [np.append(ids, tokens.dtype.type(end_id)).tobytes() for ids in tokens.encode(pa.array(texts, pa.string()))]
    if len(arrays) >= 100:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    return b"".join(arrays)[-size:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, samples: int = 2000, dictionary_bytes: int = 65536
) -> None:
    """Encode ``text`` of every row, append ``end_id``, and write the ids to ``path`` in ascending ``doc_id`` order.

    A null or empty text becomes the end id alone. Null ids come last. Rows that repeat an id are all kept, next to
    each other, ordered by a hash of their text. Columns other than the two are not written.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    raw = train_dictionary(docs, vocabulary, end_id, samples, dictionary_bytes)
    digest = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(digest, bytearray(raw))], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw), write_content_size=True)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        payload, entries, size, count = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = [e["doc_id"] for e in entries if e["doc_id"] is not None]
            cells = {"shard": shard, "block": block, "start": start, "n_tokens": count}
            cells |= {"first_id": min(ids, default=None), "last_id": max(ids, default=None), "dictionary": digest}
            cells |= {"width": tokens.dtype.itemsize, "payload": b"".join(payload), "entries": entries}
            return pa.RecordBatch.from_pylist([cells], schema=to_arrow_schema(BLOCK))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1))):
                ids = np.append(ids, tokens.dtype.type(end_id))
                frame = squeeze.compress(ids.tobytes())
                entries.append({"doc_id": doc_id, "before": count, "n_tokens": len(ids), "offset": size, "length": len(frame)})
                payload.append(frame)
                size, count = size + len(frame), count + len(ids)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, start = block + 1, start + count
                    payload, entries, size, count = [], [], 0, 0
        if entries:
            yield row()

    text_hash = F.xxhash64("text")
    (
        docs.repartitionByRange(F.col("doc_id").asc_nulls_last(), text_hash)
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), text_hash)
        .mapInArrow(blocks, BLOCK)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers.

    Fails when the dictionary beside the blocks is not the one they were written with.
    """
    row = spark.read.parquet(f"{path}/dictionary").first()
    digest, raw = row["dictionary"], bytes(row["content"])
    if hashlib.sha256(raw).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(raw))
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                if b["dictionary"] != digest:
                    raise ValueError(f"block {b['block']} of shard {b['shard']} needs dictionary {b['dictionary']}")
                rows = []
                for e in b["entries"]:
                    frame = b["payload"][e["offset"] : e["offset"] + e["length"]]
                    ids = np.frombuffer(reader.decompress(frame), dtype=f"<u{b['width']}").astype("<u4").tobytes()
                    place = {"shard": b["shard"], "doc_id": e["doc_id"], "within": b["start"] + e["before"]}
                    rows.append(place | {"n_tokens": e["n_tokens"], "ids": ids})
                yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(FOUND))

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, that is per task of the writing job.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    found = blocks.mapInArrow(inflate, FOUND)
    return found.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids"
    )


def token_ids(spark: SparkSession, folder: str, path: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files (below the checkpoint folder unless ``path`` is given) and read them back:
    place, length and checksum of each document's ids."""
    path = path or work_dir(spark, "token_files")
    write_token_files(documents(spark, folder, "doc_id", "text"), path, tokenizer_path("word_bpe_49k.json", tokenizers))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
