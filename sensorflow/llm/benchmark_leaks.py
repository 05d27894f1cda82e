"""Benchmark passages in documents, found in a latent space and confirmed word by word.

Passages are TF-IDF vectors over the words of the benchmark. A randomised singular value decomposition, summed up over
the corpus in Spark, gives a space of few dimensions in which paraphrases lie close together. Passages near an item
there are candidates; the longest common subsequence of words decides, with the item's answer in doubtful cases.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sensorflow.llm.tables import documents, staged
from sensorflow.llm.wordhash import Block, word_blocks
from sensorflow.sources.tables import read_table

WINDOW, STRIDE = 32, 8


def windows(at: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of passages of 32 words, one every ``stride`` words, the last one at the text's end.

    A shorter text is one passage, a text without words none.
    """
    sizes = np.diff(at)
    n = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // stride)), 0)
    text = np.repeat(np.arange(len(sizes)), n)
    start = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * stride
    start = np.maximum(at[text], np.minimum(start, at[text + 1] - WINDOW))
    return start, np.minimum(start + WINDOW, at[text + 1]), text


@dataclass
class LatentSpace:
    """``terms``: hashes of the benchmark's words, sorted; ``idf`` and ``vectors`` of each, the last row for foreign words."""

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def numbers(self, block: Block) -> np.ndarray:
        """The term number of each word, the number of terms for a foreign one."""
        at = np.minimum(np.searchsorted(self.terms, block.hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == block.hashes, at, len(self.terms))

    def energy(self, numbers: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Squared TF-IDF weight that each passage has in words of the benchmark."""
        sums = np.concatenate(([0.0], np.cumsum(self.idf[numbers] ** 2)))
        return sums[end] - sums[start]

    def passages(self, numbers: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Term numbers of each passage, one row each, filled up with the foreign word."""
        places = start[:, None] + np.arange(WINDOW)
        inside = places < end[:, None]
        return np.where(inside, numbers[np.minimum(places, len(numbers) - 1)], len(self.terms))

    def place(self, passages: np.ndarray) -> np.ndarray:
        """Unit vectors of passages in the latent space."""
        out = np.zeros((len(passages), self.vectors.shape[1]), dtype=np.float32)
        for column in passages.T:
            out += self.vectors[column]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def term_numbers(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``docs`` with ``words``: the numbers of each text's terms in order, the number of all terms for a foreign word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in word_blocks(batch.column(1), cut=True):
                numbers = LatentSpace(terms, terms, terms).numbers(block).astype(np.min_scalar_type(len(terms)))
                found += [part.tobytes() for part in np.split(numbers, block.at[1:-1])]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "words"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").mapInArrow(read, f"doc_id {ids}, text string, words binary"), "leak_terms")


def _runs(column: pa.Array, terms: int, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of :func:`term_numbers`, about ``size`` words at a time: the first text, all numbers, where each begins."""
    column, kind = column.cast(pa.large_binary()), np.min_scalar_type(terms)
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    numbers, at, first = np.frombuffer(column.buffers()[2] or b"", dtype=kind), bounds // kind.itemsize, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, numbers[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def document_frequencies(words: DataFrame, terms: int) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms + 1, dtype=np.int64)
        for batch in batches:
            for _, numbers, at in _runs(batch.column(0), terms):
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                known = numbers < terms
                pairs = np.unique(text[known] * terms + numbers[known])
                seen += np.bincount(pairs % terms, minlength=terms + 1)
            seen[-1] += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["term", "n"])

    # One row per word of the benchmark comes back.
    counts = np.zeros(terms + 1, dtype=np.int64)
    for r in words.select("words").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r["term"]] = r["n"]
    return counts[:-1], int(counts[-1])


def latent_space(docs: DataFrame, items: pa.Array, dimensions: int, seed: int = 5) -> tuple[LatentSpace, DataFrame]:
    """Fit the space to all passages of the benchmark and of ``docs``; also gives the documents with their term numbers.

    The right singular vectors come from two rounds of A'A applied to a random basis. Each task sums up its passages and
    Spark the tasks' sums; one matrix of terms by dimensions a round reaches the driver.
    """
    blocks = list(word_blocks(items, cut=True))
    terms = np.unique(np.concatenate([b.hashes for b in blocks]))
    words = term_numbers(docs, terms)
    frequency, total = document_frequencies(words, len(terms))
    idf = np.append(np.log((total + 1) / (frequency + 1)) + 0.01, 0.0)
    space = LatentSpace(terms, idf, np.zeros((len(terms) + 1, 1)))
    k = min(dimensions, len(terms))
    columns = [f"w{i}" for i in range(k)]

    def applied(texts: Iterator[tuple[np.ndarray, np.ndarray]], weighted: np.ndarray) -> np.ndarray:
        sums = np.zeros(weighted.shape)
        for numbers, at in texts:
            start, end, _ = windows(at, WINDOW)
            for i in range(0, len(start), 4096):
                some = space.passages(numbers, start[i : i + 4096], end[i : i + 4096])
                left = np.zeros((len(some), k), dtype=np.float32)
                for column in some.T:
                    left += weighted[column]
                order = np.argsort(some, axis=None, kind="stable")
                flat = some.reshape(-1)[order]
                flat = flat[: np.searchsorted(flat, len(terms))]  # foreign words weigh nothing
                if len(flat):
                    first, rows = np.flatnonzero(np.append(True, flat[1:] != flat[:-1])), order[: len(flat)] // WINDOW
                    # NumPy sums runs of a row several times faster than runs of rows.
                    sums[flat[first]] += np.stack([np.add.reduceat(x[rows], first) for x in left.T.copy()], axis=1)
        return sums * idf[:, None]

    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(terms) + 1, k)))[0]
    for _ in range(2):
        weighted = (basis * idf[:, None]).astype(np.float32)

        def part(batches: Iterator[pa.RecordBatch], weighted: np.ndarray = weighted) -> Iterator[pa.RecordBatch]:
            sums = applied((run[1:] for batch in batches for run in _runs(batch.column(0), len(terms))), weighted)
            found = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums[found].T.copy())], names=["term", *columns])

        parts = words.select("words").mapInArrow(part, "term long, " + ", ".join(f"{c} double" for c in columns))
        summed = parts.groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        product = applied(((space.numbers(b), b.at) for b in blocks), weighted)
        product[summed["term"].to_numpy()] += np.stack([summed[c].to_numpy() for c in columns], axis=1)
        # Tasks end in any order, which changes the last digits of their sum.
        basis = np.linalg.qr(product.astype(np.float32).astype(np.float64))[0]
    basis[-1] = 0.0
    return LatentSpace(terms, idf, (basis * idf[:, None]).astype(np.float32)), words


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence: a bit per word of ``a`` that no longer adds to it."""
    where: dict[str, int] = defaultdict(int)
    for i, w in enumerate(a):
        where[w] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def plain_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def answer(text: str) -> list[str]:
    """The words of an item's last sentence, where its answer stands."""
    return plain_words(re.split(r"[.?!:\n]+\s*", text.strip(" .?!:\n"))[-1])


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.3,
    share: float = 0.6,
    dimensions: int = 64,
    items_at_once: int = 5000,
) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain items of ``benchmark`` (``item_id``, ``text``).

    One row per document and item: ``similarity`` (cosine of the nearest passage), ``matched`` (share of the item's words
    that the document has in the same order close by) and ``answered`` (the same for its last sentence). An item
    counts from 0.8 matched; from ``share`` on, if the answer is there to 0.8 too. Every passage of every document is
    compared with all items, ``items_at_once`` of which, with their words, go to the tasks at a time.

    Items and texts that are null or have no words match nothing. Repeated rows give repeated results; an item given
    twice is found twice. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    ids, names = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {ids}, item_id {names}, similarity double, matched double, answered double"
    found = docs.sparkSession.createDataFrame([], schema)
    items: list = []
    for row in benchmark.where("text RLIKE '[^ \\t-\\r]'").select("item_id", "text").toLocalIterator():
        items.append(row)
        if len(items) == items_at_once:
            found = found.unionByName(_leaks(docs, items, schema, cosine, share, dimensions))
            items = []
    return found.unionByName(_leaks(docs, items, schema, cosine, share, dimensions)) if items else found


def _leaks(docs: DataFrame, items: list, schema: str, cosine: float, share: float, dimensions: int) -> DataFrame:
    texts = pa.array([r["text"] for r in items])
    space, numbered = latent_space(docs, texts, dimensions)
    owner, places, energies, terms = [], [], [], []
    for block in word_blocks(texts, cut=True):
        start, end, text = windows(block.at, WINDOW // 2)
        numbers = space.numbers(block)
        owner.append(text + block.first)
        terms.append(space.passages(numbers, start, end))
        places.append(space.place(terms[-1]))
        energies.append(space.energy(numbers, start, end))
    owner, places, energies, terms = map(np.concatenate, (owner, places, energies, terms))
    # To hold enough of an item, a passage needs half its weight in words of the benchmark. Nearly all have less.
    least = 0.5 * energies
    weights = space.idf[terms] ** 2

    def shared(passages: np.ndarray, item_passages: np.ndarray) -> np.ndarray:
        """The share of each item passage's weight whose words are in the passage beside it."""
        out = np.empty(len(passages))
        for i in range(0, len(out), 4096):
            q = item_passages[i : i + 4096]
            both = (terms[q][:, :, None] == passages[i : i + 4096][:, None, :]).any(axis=2)
            out[i : i + 4096] = (both * weights[q]).sum(axis=1) / energies[q]
        return out
    names = [r["item_id"] for r in items]
    wanted = [(plain_words(r["text"]), answer(r["text"])) for r in items]

    def confirmed(item: int, spots: list[int], block: Block) -> tuple[float, float] | None:
        words, last = wanted[item]
        for spot in spots:
            # Around the passage, as far as the item can reach. Marks count as words of a block, hence twice.
            a = max(0, spot - 2 * len(words))
            b = min(int(block.at[1]), spot + WINDOW + 2 * len(words))
            near = plain_words(block.data[block.starts[a] : block.ends[b - 1]].tobytes().decode())
            matched = common_subsequence(words, near) / max(1, len(words))
            answered = common_subsequence(last, near) / max(1, len(last))
            if matched >= 0.8 or matched >= share and answered >= 0.8:
                return matched, answered
        return None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, numbers, at in _runs(batch.column(2), len(space.terms)):
                start, end, text = windows(at)
                energy = space.energy(numbers, start, end)
                heavy = np.flatnonzero(energy >= least.min())
                near: dict[tuple[int, int], list[tuple[float, int]]] = defaultdict(list)
                for i in range(0, len(heavy), 8192):
                    some = heavy[i : i + 8192]
                    passages = space.passages(numbers, start[some], end[some])
                    cosines = space.place(passages) @ places.T
                    w, q = np.nonzero((cosines >= cosine) & (energy[some][:, None] >= least))
                    sure = shared(passages[w], q) >= share / 2
                    for w, q in zip(w[sure], q[sure]):
                        near[int(text[some[w]]), int(owner[q])].append((-float(cosines[w, q]), int(start[some[w]] - at[text[some[w]]])))
                blocks = {i: next(word_blocks(batch.column(1)[first + i : first + i + 1], cut=True)) for i in {i for i, _ in near}}
                for (i, item), spots in near.items():
                    spots.sort()
                    if shares := confirmed(item, [s for _, s in spots], blocks[i]):
                        out.append((batch.column(0)[first + i].as_py(), names[item], -spots[0][0], *shares))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)],
                names=["doc_id", "item_id", "similarity", "matched", "answered"],
            )

    kinds = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema).types
    return numbered.mapInArrow(search, schema)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return benchmark_leaks(documents(spark, folder, "doc_id", "text"), read_table(spark, folder, "benchmark"))
