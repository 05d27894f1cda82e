"""Hard negatives from embeddings, by searching length buckets coordinate by coordinate.

An inner product is at least t only if the lengths allow it: |q| |p| >= t. Where they do, each coordinate of p can only
lie in a range that follows from t, from |q| and from the longest vector of p's bucket. So every task keeps its vectors
in buckets by falling length, with a sorted list for each coordinate. A search passes over short buckets, looks up the
ranges of the anchor's largest coordinates, and computes exact products for the vectors found in all of them.

Vectors are whole numbers and products exact. Buckets hold one class each, so that positives are searched in an anchor's
own class only, and negatives in the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import staged
from sensorflow.sources.tables import read_table

#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Vectors in a bucket at most, and shortest to longest length within one.
BUCKET, SPREAD = 2048, 0.9
#: Vectors that a task searches at a time.
SEGMENT = 1 << 16
#: Anchors searched together; they go to every task, and bound what is broadcast.
ANCHORS = 1 << 14
PRODUCTS = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


class Bucket:
    """Vectors of one class and similar length, with a sorted list of each coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.longest = ids, vectors, float(lengths.max(initial=0))
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def at_least(self, anchor: np.ndarray, length: float, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of all vectors whose product with the anchor is ``bound`` or more, and perhaps some others."""
        if length * self.longest * (1 + 1e-9) < bound:
            return self.ids[:0], self.ids[:0]
        inside = None
        if bound > 0:
            # With unit vectors a and b, a.b >= t and b's coordinate x at a's y: x*y + sqrt(1-x*x) sqrt(1-y*y) >= t.
            # Shorter vectors lie inside the ball of the longest, where the same limits hold.
            t = min(1.0, bound / (length * self.longest))
            focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
            y = anchor[focus] / length
            middle, reach = t * y, np.sqrt(np.maximum(0.0, (1 - t * t) * (1 - y * y)))
            low = np.where(y <= -t, -1.0, middle - reach) * self.longest - 1e-6 * self.longest - 1
            high = np.where(y >= t, 1.0, middle + reach) * self.longest + 1e-6 * self.longest + 1
            ranges = []
            for f, lo, hi in zip(focus, low, high):
                values = self.sorted[:, f]
                ranges.append((np.searchsorted(values, lo), np.searchsorted(values, hi, "right"), f))
            ranges.sort(key=lambda r: r[1] - r[0])
            if ranges[0][1] - ranges[0][0] < len(self.ids) // 2:
                hits = np.zeros(len(self.ids), dtype=np.int8)
                for start, end, f in ranges:
                    hits[self.order[start:end, f]] += 1
                inside = np.flatnonzero(hits == len(ranges))
        if inside is None:
            return self.ids, self.vectors @ anchor
        return self.ids[inside], self.vectors[inside] @ anchor


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    if len(ids) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        reach = scores >= kth
        ids, scores = ids[reach], scores[reach]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict[int, list[Bucket]]:
    """The vectors in buckets by falling length, for each class."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    made: dict[int, list[Bucket]] = {}
    order = np.lexsort((ids, -lengths, labels))
    start = 0
    while start < len(order):
        label, longest = labels[order[start]], lengths[order[start]]
        rows = order[start : start + BUCKET]
        same = (labels[rows] == label) & (lengths[rows] >= SPREAD * longest)
        rows = rows[: len(rows) if same.all() else int(np.argmin(same))]
        made.setdefault(int(label), []).append(Bucket(ids[rows], vectors[rows], lengths[rows]))
        start += len(rows)
    return made


def first_bounds(ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """For each anchor a product that at least ``k`` other rows of its class reach: those of the other anchors do."""
    bounds = np.full(len(ids), -(2**62))
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        for start in range(0, len(own), 256) if len(own) > k else ():
            some = own[start : start + 256]
            products = matrix[some] @ matrix[own].T
            products[np.arange(len(some)), np.arange(start, start + len(some))] = -np.inf
            bounds[some] = np.partition(products, len(own) - k, axis=1)[:, len(own) - k]
    return bounds


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as one array of doubles, in which products below 2**53 are exact."""
    lists, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(lists), width))
    places = np.arange(len(values)) - np.repeat(np.cumsum(lists) - lists, lists)
    out[np.repeat(np.arange(len(lists)), lists), places] = values
    return out


def _segments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[dict[int, list[Bucket]]]:
    waiting, held = [], 0

    def bucketed() -> dict[int, list[Bucket]]:
        ids, labels, vectors = (pa.concat_arrays([b.column(i) for b in waiting]) for i in range(3))
        return buckets(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width))

    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= SEGMENT:
            yield bucketed()
            waiting, held = [], 0
    if held:
        yield bucketed()


def _top(df: DataFrame, keys: list[str], score: str, id_: str, k: int) -> DataFrame:
    """The first ``k`` rows of each key by falling score, then id, with their ``rank``.

    Some tasks' rows are ranked first, so that no single task meets those of all.
    """
    order = [F.col(score).desc(), F.col(id_)]
    for more in (["_part"], []):
        ranked = df.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64))) if more else df
        window = Window.partitionBy(*keys, *more).orderBy(*order)
        df = ranked.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).drop("_part")
    return df


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` rows of other classes that score ``low`` to ``high`` percent of it.

    ``vectors`` has ``id`` (bigint, unique), ``label`` and ``vector``, an array of whole numbers; ``anchors`` are some of
    its rows. A row's score is its inner product with the anchor. The positives are the anchor's best rows of its own
    class; equal scores rank by id. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a null in the vector, take no part. Shorter vectors count as filled up with
    zeros. Rows that repeat an id are rows of their own, but an anchor that repeats is searched once, and is no positive
    of itself. Other columns are not read, and empty tables give no rows. A hundred times the largest squared length must
    stay below 2**53, so that products are exact.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        columns = F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")
        return df.where(whole).select(*columns)

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    # A range of one class and similar lengths for each task; ids spread copies of one vector.
    rows = staged(usable(vectors).withColumn("_l", length).repartitionByRange("label", F.desc("_l"), "id").drop("_l"), "negative_vectors")
    width, longest = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(length), F.lit(0.0))).first()
    if longest >= 2.0**53 / max(100, low, high):
        raise ValueError("products of these vectors are not exact; scale them down")
    chosen = staged(usable(anchors).repartitionByRange("id"), "negative_anchors")
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    last = None
    while True:
        block = chosen if last is None else chosen.where(F.col("id") > last)
        block = block.orderBy("id").limit(ANCHORS).toArrow()
        if not len(block):
            return found
        last = block["id"][-1].as_py()
        found = found.unionAll(_mine_block(rows, block, width, positives, negatives, low, high))


def _mine_block(rows: DataFrame, block: pa.Table, width: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    spark = rows.sparkSession
    ids, first = np.unique(block["id"].to_numpy(), return_index=True)
    labels = block["label"].to_numpy()[first]
    matrix = _matrix(pa.concat_arrays(block["vector"].chunks), width)[first]
    own = spark.sparkContext.broadcast((ids, labels, matrix, np.sqrt((matrix**2).sum(axis=1))))
    start = spark.sparkContext.broadcast(first_bounds(ids, labels, matrix, positives))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, lengths = own.value
        bounds = start.value.copy()
        for held in _segments(batches, width):
            out = []
            for a in range(len(ids)):
                top, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
                for bucket in held.get(int(labels[a]), ()):
                    more, products = bucket.at_least(matrix[a], lengths[a], bounds[a])
                    others = more != ids[a]
                    top, scores = best(np.concatenate([top, more[others]]), np.concatenate([scores, products[others]]), positives)
                    if len(top) == positives:
                        bounds[a] = max(bounds[a], scores[-1])
                out.append((np.full(len(top), ids[a]), top, scores.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "positive_id", "positive_score"])

    pairs = rows.mapInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    pairs = _top(pairs, ["anchor_id"], "positive_score", "positive_id", positives)
    # A few for each anchor of the block.
    pairs = pairs.select("anchor_id", "positive_id", "positive_score").distinct().orderBy("anchor_id").toArrow()
    wanted = spark.sparkContext.broadcast(tuple(pairs[c].to_numpy() for c in pairs.column_names))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, lengths = own.value
        anchor_ids, positive_ids, positive_scores = wanted.value
        starts, ends = np.searchsorted(anchor_ids, ids), np.searchsorted(anchor_ids, ids, "right")
        kth: dict[int, int] = {}
        for held in _segments(batches, width):
            out = []
            for a in range(len(ids)):
                # A pair's bounds: low * positive <= 100 * negative <= high * positive.
                tops = {
                    p: (np.zeros(0, dtype=np.int64), np.zeros(0))
                    for p in range(starts[a], ends[a]) if low * positive_scores[p] <= high * positive_scores[p]
                }
                if not tops:
                    continue
                least = {p: max(-(-low * int(positive_scores[p]) // 100), kth.get(p, -(2**62))) for p in tops}
                for label, group in held.items():
                    if label == labels[a]:
                        continue
                    for bucket in group:
                        more, products = bucket.at_least(matrix[a], lengths[a], min(least.values()))
                        if not len(more):
                            continue
                        for p, (top, scores) in tops.items():
                            fits = (products >= least[p]) & (100 * products <= high * positive_scores[p])
                            if fits.any():
                                tops[p] = top, scores = best(np.concatenate([top, more[fits]]), np.concatenate([scores, products[fits]]), negatives)
                                if len(top) == negatives:
                                    least[p] = kth[p] = max(least[p], int(scores[-1]))
                for p, (top, scores) in tops.items():
                    n = len(top)
                    out.append((np.full(n, ids[a]), np.full(n, positive_ids[p]), np.full(n, positive_scores[p]), top, scores.astype(np.int64)))
            if out:
                names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)

    mined = _top(rows.mapInArrow(find_negatives, PRODUCTS), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored on components of 1/256; labels of every seventh are one too high."""
    table = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    rows = table.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return mine_hard_negatives(rows, rows.where("id % 100 = 0"))
