"""Ranked lexical search with the best position algorithm.

Every term has a list of the documents that hold it, by falling impact on their score. The lists of a query are read from
the top. Each document met there is looked up in all lists at once, and each list remembers its best position: up to
where all of its documents have been seen, in whichever list. No unseen document can score above the impacts that follow
the best positions, added up, so the search stops as soon as that sum is strictly below the kth best score.

The documents are read once, into the counts of the queries' terms that each one holds. Each task then searches its own
documents, and the best of all tasks are ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import staged
from sensorflow.sources.tables import read_table

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case.
_SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Queries searched together: this many terms bound the vocabulary that goes to every task.
BLOCK_TERMS = 200_000
#: Counts of terms that one task searches at a time, about 20 bytes each.
SEGMENT = 1_000_000
#: Bytes of a text that are split into terms at a time.
PIECE = 1 << 20


def term_counts(text: bytes | None) -> tuple[Counter, int]:
    """How often each term occurs in a UTF-8 text, and how many terms it has in all."""
    found, total, at = Counter(), 0, 0
    text = text or b""
    while at < len(text):
        # A piece ends where a term does.
        border = _SEPARATOR.search(text, at + PIECE)
        end = border.start() if border else len(text)
        terms = text[at:end].translate(_TERM_BYTES).split()
        found.update(terms)
        total += len(terms)
        at = end
    return found, total


class ImpactLists:
    """Some documents' impact lists. ``docs``, ``terms`` and ``impacts`` hold one entry for each term of a document."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        self.n_docs = n_docs
        order = np.lexsort((docs, terms))  # each term's documents by place, for direct access
        self.docs, self.impacts = docs[order], impacts[order]
        self.ends = np.searchsorted(terms[order], np.arange(n_terms + 1))
        ranked = np.lexsort((-impacts, terms))
        self.ranked_docs, self.ranked_impacts = docs[ranked], impacts[ranked]

    def scores(self, docs: np.ndarray, terms: list[int]) -> np.ndarray:
        """The documents' whole scores, by direct access to every list."""
        total = np.zeros(len(docs), dtype=np.int64)
        for t in terms:
            own = self.docs[self.ends[t] : self.ends[t + 1]]
            at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            total += np.where(own[at] == docs, self.impacts[self.ends[t] + at], 0)
        return total

    def best(self, terms: list[int], k: int, ids: np.ndarray, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, equal scores by ``ids``; all of them reach ``floor``.

        The lists are read in blocks of positions that double in length.
        """
        terms = [t for t in terms if self.ends[t] < self.ends[t + 1]]
        seen = np.zeros(self.n_docs, dtype=bool)
        top, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        best = {t: int(self.ends[t]) for t in terms}
        depth, step = 0, 2 * k
        while best:
            read = [self.ranked_docs[self.ends[t] + depth : min(self.ends[t] + depth + step, self.ends[t + 1])] for t in best]
            new = np.unique(np.concatenate(read))
            new = new[~seen[new]]
            seen[new] = True
            found = self.scores(new, terms)
            top, scores = np.concatenate([top, new]), np.concatenate([scores, found])
            reached = scores >= max(floor, 1)
            top, scores = top[reached], scores[reached]
            order = np.lexsort((ids[top], -scores))[:k]
            top, scores = top[order], scores[order]
            depth, step = depth + step, 2 * step
            threshold = 0
            for t in list(best):
                end = int(self.ends[t + 1])
                while best[t] < end:  # skip the documents that were seen, here or in other lists
                    ahead = seen[self.ranked_docs[best[t] : min(best[t] + 1024, end)]]
                    first = int(np.argmin(ahead))
                    if not ahead[first]:
                        best[t] += first
                        break
                    best[t] += len(ahead)
                if best[t] == end:
                    del best[t]
                else:
                    threshold += int(self.ranked_impacts[best[t]])
            if threshold < max(floor, 1) or (len(scores) == k and threshold < scores[-1]):
                break
        return top, scores


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with at least one term: their length in terms, and the counts of those in the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"doc_id {_type(docs, 'doc_id')}, n long, terms array<int>, counts array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = known.value
        for batch in batches:
            kept, lengths, terms, counts = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                found, n = term_counts(text.as_py())
                if n:
                    both = sorted((places[t], c) for t, c in found.items() if t in places)
                    kept.append(i)
                    lengths.append(n)
                    terms.append([t for t, _ in both])
                    counts.append([c for _, c in both])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()),
                    pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "terms", "counts"],
            )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``): item_id, rank, doc_id, score.

    With N documents that hold a term, L terms in them, n of these in a document, df documents with a term and tf its
    occurrences in one, a document scores w * (10^9 tf div (1000 tf + 20 m)) for each term of the item, added up, where
    w = floor(1000 ln((2 N + 2) / (2 df + 1))) and m = 50 + 50 n N div L, in 64-bit integers. Only scores above 0
    count. Equal scores rank by doc_id, null first.

    Null and empty texts have no terms: such documents are never found and such items find nothing. Rows that repeat a
    doc_id are documents of their own, rows that repeat an item_id are searched as one item with the terms of all. Empty
    tables give no rows. Other columns are not read. Items are searched in blocks of at most ``BLOCK_TERMS`` terms,
    or one item if it has more.
    """
    spark = docs.sparkSession
    texts = items.where("length(text) > 0").groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    schema = f"item_id {_type(items, 'item_id')}, rank int, doc_id {_type(docs, 'doc_id')}, score long"
    found = spark.createDataFrame([], schema)
    block, room = [], BLOCK_TERMS
    for item_id, text in texts.select("item_id", F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        terms = list(term_counts(bytes(text))[0])
        if block and len(terms) > room:
            found = found.unionAll(_search_block(docs, block, k, schema))
            block, room = [], BLOCK_TERMS
        block.append((item_id, terms))
        room -= len(terms)
    return found.unionAll(_search_block(docs, block, k, schema)) if block else found


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _search_block(docs: DataFrame, items: list[tuple], k: int, schema: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    queries = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms] for _, terms in items]
    counted = staged(_counted(docs, vocabulary), "search_counts")
    n_docs, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    # One row for each term of the items, whatever the number of documents.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = spark.sparkContext.broadcast((queries, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        floors = [0] * len(queries)

        def searched(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids, n, lists, counts = (pa.concat_arrays([b.column(i) for b in waiting]) for i in range(4))
            places = np.argsort(pc.sort_indices(ids, null_placement="at_start").to_numpy(), kind="stable")
            terms, tf = lists.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
            doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            m = 50 + (50 * n.to_numpy() * n_docs) // length
            impacts = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[doc]))
            index = ImpactLists(doc, terms, impacts, len(ids), len(weights))
            out_item, out_doc, out_score = [], [], []
            for i, query in enumerate(queries):
                top, scores = index.best(query, k, places, floors[i])
                if len(scores) == k:
                    floors[i] = int(scores[-1])
                out_item.append(np.full(len(top), i))
                out_doc.append(top)
                out_score.append(scores)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(out_item), pa.int32()), ids.take(pa.array(np.concatenate(out_doc), pa.int64())),
                    pa.array(np.concatenate(out_score), pa.int64()),
                ],
                ["item", "doc_id", "score"],
            )

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column(2).flatten()) + len(batch)
            if held >= SEGMENT:
                yield searched(waiting)
                waiting, held = [], 0
        if held:
            yield searched(waiting)

    tops = counted.mapInArrow(rank, f"item int, doc_id {_type(docs, 'doc_id')}, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    # Some tasks' best are ranked first, so that no single task meets those of all.
    tops = tops.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64)))
    tops = tops.withColumn("rank", F.row_number().over(Window.partitionBy("item", "_part").orderBy(*order))).where(F.col("rank") <= k)
    tops = tops.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item int, {schema.split(', ')[0]}")
    return tops.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return search(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        read_table(spark, folder, "benchmark").select("item_id", "text"),
    )
