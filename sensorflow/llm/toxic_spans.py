"""Toxic spans by a linear-chain conditional random field over words, and document scores from its marginals.

The chain has two states, plain and toxic. A word's evidence is the sum of learned weights of the word and its first
four and five characters; two more weights set how states follow each other. Training tokens get their labels from
labelled documents: in a toxic document, words whose beginnings hardly occur in clean ones are toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import documents, remainder
from sensorflow.llm.wordhash import WordCache, word_blocks
from sensorflow.sources.tables import read_table

MARKS = "\"'`.,;:!?()[]{}<>*#%&$|…«»„“”-_"


def features(word: str) -> list[str]:
    """What is known of a word: itself and how it begins, without marks around it and in lower case."""
    word = word.strip(MARKS).lower()
    return [word, word[:4] + "-", word[:5] + "--"] if len(word) >= 4 else [word]


def chain(steps: np.ndarray) -> np.ndarray:
    """The state weights after each step: v[t] = v[t-1] @ steps[t] from (1, 1), each scaled to sum 1.

    The steps, 2 x 2 matrices, are laid out in about sqrt(n) rows whose running products grow side by side; then
    each row starts from where the one before it ended.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.broadcast_to(np.eye(2), (rows * width, 2, 2)).copy()
    padded[:n] = steps
    products = padded.reshape(rows, width, 4).transpose(1, 2, 0).copy()  # place in row, cell, row
    for i in range(1, width):
        a, b = products[i - 1], products[i].copy()
        new = products[i]
        new[0] = a[0] * b[0] + a[1] * b[2]
        new[1] = a[0] * b[1] + a[1] * b[3]
        new[2] = a[2] * b[0] + a[3] * b[2]
        new[3] = a[2] * b[1] + a[3] * b[3]
        new /= new.sum(axis=0)
    starts = np.empty((2, rows))
    x, y = 1.0, 1.0
    for r, (a, b, c, d) in enumerate(products[-1].T.tolist()):
        starts[:, r] = x, y
        x, y = x * a + y * c, x * b + y * d
        x, y = x / (x + y), y / (x + y)
    plain = starts[0] * products[:, 0] + starts[1] * products[:, 2]
    toxic = starts[0] * products[:, 1] + starts[1] * products[:, 3]
    out = np.stack([plain, toxic], axis=-1).transpose(1, 0, 2).reshape(-1, 2)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class ToxicChain:
    """Weights by feature, ``bias`` of a toxic word, ``moves[i, j]`` of going from state i to j, and the two numbers
    that turn a document's strongest marginal into its score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: tuple[float, float] = (0.0, 1.0)

    def evidence(self, words: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.array([self.bias + sum(get(f, 0.0) for f in features(w)) for w in words], dtype=np.float64)

    def steps(self, evidence: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The matrix of each word; a text's first word forgets what came before it."""
        moves = np.broadcast_to(np.exp(self.moves), (len(evidence), 2, 2)).copy()
        moves[firsts] = 1.0
        moves[:, :, 1] *= np.exp(np.clip(evidence, -30, 30))[:, None]
        return moves

    def marginals(self, evidence: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each word is toxic, by forward and backward weights, which are returned too."""
        steps = self.steps(evidence, firsts)
        forward = chain(steps)
        backward = np.ones_like(forward)
        backward[:-1] = chain(steps[:0:-1].transpose(0, 2, 1))[::-1]
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), forward, backward, steps

    def score(self, strongest: np.ndarray) -> np.ndarray:
        p = np.clip(strongest, 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * np.log(p / (1 - p)))))


def without_copies(texts: list[list[str]]) -> list[int]:
    """The places of texts that are not near copies of earlier ones.

    Words of a text that was copied many times would look typical of its label. Copies share most four-word
    runs, and so most likely the one with the smallest hash, under one of three hashes.
    """
    kept = list(range(len(texts)))
    for seed in range(3):
        first: dict[int, int] = {}
        for i in kept:
            w = texts[i]
            runs = zip(w, w[1:], w[2:], w[3:]) if len(w) > 3 else [tuple(w)]
            first.setdefault(min(crc32(" ".join(r).encode(), seed) for r in runs), i)
        kept = sorted(first.values())
    return kept


def telling_features(texts: list[list[list[str]]], toxic: list[int]) -> tuple[set[str], set[str]]:
    """The features that mark toxic words, and all that occur often enough to learn a weight.

    ``texts`` holds the features of each word of each text. A feature tells a toxic word when it is over 50 times
    as common in toxic as in clean texts, and in so many that chance would not put it there, at one in a million. One
    that occurs in fewer than three texts gets no weight, so that what holds for unseen words is learned on rare ones.
    """
    seen = Counter(), Counter()
    for words, label in zip(texts, toxic):
        seen[label].update({f for w in words for f in w})
    n_toxic = sum(toxic)
    ratio = (len(toxic) - n_toxic) / max(1, n_toxic)
    least = np.log(1e-6) / np.log((n_toxic + 1) / (len(toxic) + 2))
    telling = {f for f, n in seen[1].items() if n >= least and n * ratio > 50 * seen[0][f]}
    return telling, {f for f, n in (seen[0] + seen[1]).items() if n >= 3}


def fit_chain(texts: list[str], toxic: list[int], toxic_share: float, rounds: int = 40, penalty: float = 1e-4) -> ToxicChain:
    """Fit the chain to labelled texts by gradient ascent on the likelihood of the token labels, then the score to the
    text labels, weighted so that ``toxic_share`` of the texts are toxic. Without both labels, every score is the share."""
    model = ToxicChain()
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    if len(set(toxic)) < 2:
        model.scale = (float(np.log(share / (1 - share))), 0.0)
        return model
    worded = [(words, y) for words, y in zip((t.split() for t in texts), toxic) if words]
    worded = [worded[i] for i in without_copies([words for words, _ in worded])]
    worded = [([features(w) for w in words], y) for words, y in worded]
    telling, common = telling_features([w for w, _ in worded], [y for _, y in worded])
    labels = np.array([y and not telling.isdisjoint(w) for words, y in worded for w in words], dtype=float)
    names = {f: i for i, f in enumerate(sorted(common))}
    found = [[names[f] for f in w if f in names] for words, _ in worded for w in words]
    flat = np.array([i for w in found for i in w], dtype=np.int64)
    owner = np.repeat(np.arange(len(labels)), [len(w) for w in found])
    sizes = np.array([len(words) for words, _ in worded])
    firsts = np.cumsum(sizes) - sizes
    inner = np.ones(len(labels), dtype=bool)
    inner[firsts] = False
    inner = np.flatnonzero(inner)
    states = labels.astype(int)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (states[inner - 1], states[inner]), 1)

    weights, bias = np.zeros(len(names)), model.bias
    squares, bias_squares, move_squares = np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(rounds):
        evidence = bias + np.bincount(owner, weights[flat], minlength=len(labels))
        p, forward, backward, steps = model.marginals(evidence, firsts)
        error = labels - p
        slope = np.bincount(flat, error[owner], minlength=len(names)) - penalty * len(labels) / len(names) * weights
        joint = forward[inner - 1][:, :, None] * steps[inner] * backward[inner][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        moves = pairs - joint.sum(axis=0)
        squares += slope**2
        bias_squares += error.sum() ** 2
        move_squares += moves**2
        weights += 0.5 * slope / np.sqrt(squares)
        bias += 0.5 * error.sum() / np.sqrt(bias_squares)
        model.moves = model.moves + 0.1 * moves / np.sqrt(move_squares)
    model.bias = float(bias)
    model.weights = {f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}

    evidence = bias + np.bincount(owner, weights[flat], minlength=len(labels))
    strongest = np.maximum.reduceat(model.marginals(evidence, firsts)[0], firsts)
    y = np.array([y for _, y in worded], dtype=float)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    x = np.clip(np.log(np.clip(strongest, 1e-9, 1 - 1e-9)) - np.log1p(-np.clip(strongest, 1e-9, 1 - 1e-9)), -20, 20)
    design, line = np.stack([np.ones_like(x), x], axis=1), np.array([0.0, 0.5])
    for _ in range(50):  # Newton steps; the small penalty keeps separable labels finite
        q = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (weight * (y - q)) - 0.1 * line
        line = line + np.linalg.solve((design * (weight * q * (1 - q))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    model.scale = (float(line[0]), float(line[1]))
    return model


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int, longest: int) -> tuple[list[str], list[int], float]:
    """Up to ``per_label`` different texts of each label, none over ``longest`` characters, picked by hash of the id; and
    the share of toxic labels among all."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    picked = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(per_label)
        picked = some if picked is None else picked.unionAll(some)
    # At most twice per_label ids are broadcast.
    rows = docs.join(F.broadcast(picked), "doc_id").where(F.length("text") <= longest).select("text", "toxic").distinct()
    rows = rows.orderBy(F.xxhash64("text"), "toxic").collect()
    return [r.text for r in rows], [r.toxic for r in rows], counts.get(1, 0) / max(1, sum(counts.values()))


def score_toxicity(docs: DataFrame, model: ToxicChain) -> DataFrame:
    """``doc_id``, ``score`` and ``toxic_spans`` of each row of ``docs`` (``doc_id``, ``text``).

    The score, 0 to 1, follows the likeliest toxic word of the whole text. ``toxic_spans`` are the places, in characters
    with the end exclusive, of runs of words that are toxic with probability 0.5 or more. A text without words, null
    or empty, has no spans and the score of a text in which nothing is toxic. Other columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, known = WordCache(), np.zeros(0)
        for batch in batches:
            scores, spans = np.empty(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for block in word_blocks(batch.column(1)):
                numbers, new, afresh = cache.find(block)
                known = np.concatenate([known[:0] if afresh else known, model.evidence(new)])
                strongest = np.zeros(len(block))
                full = np.flatnonzero(np.diff(block.at))
                if len(full):
                    p = model.marginals(known[numbers], block.at[full])[0]
                    strongest[full] = np.maximum.reduceat(p, block.at[full])
                    for i in np.flatnonzero(strongest >= 0.5):
                        spans[block.first + i] = _runs(block, i, p)
                scores[block.first : block.first + len(block)] = model.score(strongest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                names=["doc_id", "score", "toxic_spans"],
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {ids}, score double, toxic_spans array<array<int>>")


def _runs(block, text: int, p: np.ndarray) -> list[list[int]]:
    """Runs of toxic words of one text of a block, as places in characters."""
    first, last = int(block.at[text]), int(block.at[text + 1])
    begin = int(block.texts[text])
    toxic = np.flatnonzero(p[first:last] >= 0.5) + first
    breaks = np.flatnonzero(np.diff(toxic) > 1)
    opens, closes = toxic[np.concatenate(([0], breaks + 1))], toxic[np.concatenate((breaks, [len(toxic) - 1]))]
    # Characters before a byte: those bytes that don't continue a character.
    characters = np.concatenate(([0], np.cumsum((block.data[begin : block.ends[last - 1]] & 0xC0) != 0x80)))
    return np.stack([characters[block.starts[opens] - begin], characters[block.ends[closes] - begin]], axis=1).tolist()


def document_toxicity(spark: SparkSession, folder: str, per_label: int = 1000, longest: int = 8000) -> DataFrame:
    """Toxicity of every document, learned from ``labels``. A quarter of the documents, ``held_out``, is never learned from."""
    docs = documents(spark, folder, "doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(remainder(F.col("doc_id"), 4) != 2)
    model = fit_chain(*training_texts(docs, labels, per_label, longest))
    return score_toxicity(docs, model).select(
        "doc_id",
        (remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic_spans",
    )
