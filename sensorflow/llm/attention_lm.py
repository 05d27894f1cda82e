"""A small causal self-attention model over subword ids, and how likely it finds each text.

All ids are leaves of a binary tree, frequent ones near its root. Attention over the ids before predicts each turn on the
way to the next id, so that every id of the vocabulary has a probability of its own in each context. Without context the
turns follow the counts over the training texts. Tasks train side by side on their own texts from common weights, which
are averaged after each round; over the rounds every id of the training texts is predicted once. For scoring, windows
overlap by half and every id is scored in one of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.subwords import encoder
from sensorflow.llm.tables import documents, remainder, staged, tokenizer_path
from sensorflow.llm.wordhash import ragged, word_blocks

WIDTH, CONTEXT = 8, 16
#: Inner nodes nearest the root, which most ways pass; their turns are computed as one matrix.
TOP = 64
#: Words whose counts go to every task; the counts of all others are joined.
FREQUENT = 1 << 18
#: Stands for the end of a text among the hashes of words.
END = 1


def _turned(a: np.ndarray) -> np.ndarray:
    """Each matrix transposed and laid out anew, which NumPy multiplies several times faster."""
    return np.ascontiguousarray(a.transpose(0, 2, 1))


def _sums(a: np.ndarray) -> np.ndarray:
    return (a @ np.ones(a.shape[-1], dtype=a.dtype))[..., None]


def _shares(a: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Softmax over the last axis, of what is ``seen``. Limits keep the powers finite."""
    a = np.exp(np.clip(a, -40, 40))
    if seen is not None:
        a *= seen
    a /= _sums(a)
    return a


class Turns:
    """The Huffman tree of ids by their ``counts``, add-one smoothed, and the way from its root to each id.

    At each of the heaviest ``TOP`` inner nodes, which are the last ones, id i turns to side ``top[i]``, 1 or -1, or does not
    pass (0). Then it takes ``lengths[i]`` turns from ``starts[i]`` on: at inner node ``node``, to ``side``. ``odds`` has the
    log odds of side 1 at each inner node by the counts alone.
    """

    def __init__(self, counts: np.ndarray):
        size = len(counts)
        parent, side = np.zeros(2 * size - 1, dtype=np.int64), np.full(2 * size - 1, -1, dtype=np.float32)
        self.odds = np.zeros(size - 1, dtype=np.float32)
        heap = [(n + 1.0, i) for i, n in enumerate(counts.tolist())]
        heapq.heapify(heap)
        for new in range(size, 2 * size - 1):
            (light, i), (heavy, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = new
            side[j] = 1
            self.odds[new - size] = np.log(heavy / light)
            heapq.heappush(heap, (light + heavy, new))
        ids = at = np.arange(size)
        steps = []
        while len(ids):  # from all ids towards the root at once
            steps.append((ids, parent[at] - size, side[at]))
            up = parent[at] < 2 * size - 2
            ids, at = ids[up], parent[at][up]
        of, node, turn = (np.concatenate(part) for part in zip(*steps))
        upper = node - max(0, size - 1 - TOP)
        self.top = np.zeros((size, min(TOP, size - 1)), dtype=np.int8)
        self.top[of[upper >= 0], upper[upper >= 0]] = turn[upper >= 0]
        of, node, turn = (part[upper < 0] for part in (of, node, turn))
        order = np.argsort(of, kind="stable")
        self.node, self.side = node[order], turn[order]
        self.lengths = np.bincount(of, minlength=size)
        self.starts = np.cumsum(self.lengths) - self.lengths


class Attention:
    """One head of causal attention over the ids that ``turns`` leads to, with a residual; predicts the turns."""

    def __init__(self, turns: Turns, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"places": (CONTEXT, WIDTH)} | {name: (WIDTH, WIDTH) for name in ("query", "key", "value")}
        shapes["ids"] = (len(turns.lengths), WIDTH)
        self.weights = {k: (rng.normal(size=s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        self.weights["nodes"] = np.zeros((len(turns.odds), WIDTH), dtype=np.float32)
        self.turns = turns
        self.seen = np.tril(np.ones((CONTEXT, CONTEXT), dtype=np.float32))

    def attend(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """What is known after each place of each window (windows x CONTEXT), with what ``gradients`` needs."""
        w = self.weights
        x = w["ids"].take(ids, axis=0) + w["places"]
        q, k, v = ((x.reshape(-1, WIDTH) @ w[name]).reshape(x.shape) for name in ("query", "key", "value"))
        a = _shares(q @ _turned(k) / np.float32(np.sqrt(WIDTH)), self.seen)
        return x + a @ v, x, q, k, v, a

    def _first_turns(self, h: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sides and log odds at the top nodes on the way to the ``targets``, one for each row of ``h``."""
        odds = h @ self.weights["nodes"][-TOP:].T + self.turns.odds[-TOP:]
        return self.turns.top.take(targets, axis=0).astype(h.dtype), np.clip(odds, -40, 40)

    def _more_turns(self, h: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """All other turns on the way: the row of ``h``, node, side, what is known there, log odds."""
        t, n = self.turns, self.turns.lengths.take(targets)
        at = ragged(t.starts.take(targets), n)
        node, row = t.node.take(at), np.repeat(np.arange(len(n)), n)
        known = h.take(row, axis=0)
        odds = (known * self.weights["nodes"].take(node, axis=0)) @ np.ones(WIDTH, dtype=h.dtype) + t.odds.take(node)
        return row, node, t.side.take(at), known, np.clip(odds, -40, 40)

    def log_likelihood(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probability of each target after what its row of ``h`` knows; all ids' probabilities add up to 1."""
        side, odds = self._first_turns(h, targets)
        first = _sums(np.log(1 + np.exp(-side * odds)) * np.abs(side))[:, 0]
        row, _, side, _, odds = self._more_turns(h, targets)
        return -first - np.bincount(row, np.log(1 + np.exp(-side * odds)), minlength=len(h))

    def gradients(self, ids: np.ndarray, targets: np.ndarray, real: np.ndarray) -> dict[str, tuple]:
        """Of the mean negative log likelihood of ``targets`` where ``real``: the rows of each weight, their slopes."""
        w = self.weights
        h, x, q, k, v, a = self.attend(ids)
        place = np.flatnonzero(real)
        known, targets, share = h.reshape(-1, WIDTH).take(place, axis=0), targets.ravel().take(place), h.dtype.type(1 / len(place))
        side, odds = self._first_turns(known, targets)
        first = -share * side / (1 + np.exp(side * odds))
        row, node, side, there, odds = self._more_turns(known, targets)
        more = np.repeat(-share * side / (1 + np.exp(side * odds)), WIDTH).reshape(-1, WIDTH)
        lower, slopes = _by_row(node, more * there, len(w["nodes"]))
        upper = np.arange(len(w["nodes"]) - first.shape[1], len(w["nodes"]))
        dh = np.zeros_like(h)
        dh.reshape(-1, WIDTH)[place] = first @ w["nodes"][-TOP:] + _sums_by(row, more * w["nodes"].take(node, axis=0), len(place))
        da = dh @ _turned(v)
        ds = a * (da - _sums(da * a)) / np.float32(np.sqrt(WIDTH))
        dq, dk, dv = ds @ k, _turned(ds) @ q, _turned(a) @ dh
        dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        flat = x.reshape(-1, WIDTH)
        every = slice(None)
        return {
            "ids": _by_row(ids.ravel(), dx.reshape(-1, WIDTH), len(w["ids"])),
            "nodes": (np.concatenate((lower, upper)), np.concatenate((slopes, first.T @ known))),
            "places": (every, dx.sum(axis=0)),
            "query": (every, flat.T @ dq.reshape(-1, WIDTH)),
            "key": (every, flat.T @ dk.reshape(-1, WIDTH)),
            "value": (every, flat.T @ dv.reshape(-1, WIDTH)),
        }


def _sums_by(number: np.ndarray, slopes: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(number, column, minlength=size) for column in np.ascontiguousarray(slopes.T)], axis=1)


def _by_row(rows: np.ndarray, slopes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, of ``size`` there are, and the sum of each one's slopes."""
    used = np.flatnonzero(np.bincount(rows, minlength=size))
    spot = np.empty(size, dtype=np.int64)
    spot[used] = np.arange(len(used))
    return used, _sums_by(spot.take(rows), slopes, len(used)).astype(slopes.dtype)


def windows(ids: np.ndarray, at: np.ndarray, start_id: int, step: int = CONTEXT // 2) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts ``ids[at[i]:at[i+1]]``: inputs, targets, which targets count here, and the window's text.

    A window begins every ``step`` ids. The first one of a text counts all its targets, later ones those that no window
    before has reached.
    """
    sizes = np.diff(at)
    n = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - CONTEXT) // step)), 0)
    text = np.repeat(np.arange(len(sizes)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    place = (number * step)[:, None] + np.arange(CONTEXT)
    inside = place < sizes[text][:, None]
    spot = np.minimum(at[text][:, None] + place, max(0, len(ids) - 1))
    targets = np.where(inside, ids[spot], start_id)
    inputs = np.where(inside & (place > 0), ids[np.maximum(spot - 1, 0)], start_id)
    counted = inside & ((number == 0)[:, None] | (np.arange(CONTEXT) >= CONTEXT - step))
    return inputs, targets, counted, text


#: Bytes of text that a task turns into arrays at a time; these take many times that memory.
PIECE = 1 << 18
#: Texts that a task encodes before it passes them on.
TEXTS = 1024


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, A-Z in lower case and named by its ``hash``, occurs in all texts; ``END`` once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b.hashes for b in word_blocks(batch.column(0), size=PIECE)]
            words, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), [])
            words, n = np.append(words.view(np.int64), END), np.append(n, batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["hash", "n"])

    return docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: str, vocabulary: str, rounds: int = 2) -> DataFrame:
    """Score every text by the attention model and by the words' counts.

    ``docs`` has ``doc_id``, ``text`` and the boolean column named ``training``, whose whole texts are learned from; the
    attention's weights are averaged ``rounds`` times on the way. Adds ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (add-one unigram, log10) and ``score`` (the model's
    log10 probability of the text). Null and empty texts hold the end alone. Repeated rows score alike.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = staged(word_counts(docs.where("training")), "lm_word_counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow()
    hashes = np.asarray(top["hash"]).view(np.uint64)
    order = np.argsort(hashes)
    hashes, logs = hashes[order], np.log10(np.asarray(top["n"])[order] + 1.0)
    end_log = counts.where(F.col("hash") == END).select(F.log10(F.col("n") + 1)).first()
    end_log = end_log[0] if end_log else 0.0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, row = encoder(vocabulary), TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            n, known, base, rare = [], [], [], []
            for block in word_blocks(batch.column(1), size=PIECE):
                at = np.minimum(np.searchsorted(hashes, block.hashes), max(0, len(hashes) - 1))
                hit = hashes[at] == block.hashes if len(hashes) else np.zeros(len(at), dtype=bool)
                sums = np.concatenate(([0.0], np.cumsum(np.where(hit, logs[at] if len(logs) else 0.0, 0.0))))
                hits = np.concatenate(([0], np.cumsum(hit)))
                n += np.diff(block.at).tolist()
                known += np.diff(hits[block.at]).tolist()
                base += np.diff(sums[block.at]).tolist()
                rest = block.hashes[~hit].view(np.int64)
                rare += [x.tolist() for x in np.split(rest, (block.at - hits[block.at])[1:-1])]
            end = np.array([tokens.size], dtype="<u4")
            ids = [np.concatenate((x.astype("<u4"), end)).astype("<u4").tobytes() for x in tokens.encode(batch.column(1))]
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            columns = [rows, batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(known, pa.int64())]
            columns += [pa.array(base, pa.float64()), pa.array(rare, pa.list_(pa.int64())), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "training", "n", "known", "base", "rare", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "training boolean, n long, known long, base double, rare array<long>, ids binary"
    texts = staged(docs.mapInArrow(read, f"row long, doc_id {kind}, {columns}"), "lm_texts")
    model = fit_attention(texts.where("training").select("row", "ids"), vocabulary, rounds)
    start_id = len(model.weights["ids"]) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, ids, at in _runs(batch.column(1)):
                inputs, targets, counted, text = windows(ids, at, start_id)
                for i in range(0, len(text), 512):
                    part, use = slice(i, i + 512), counted[i : i + 512]
                    found = model.log_likelihood(model.attend(inputs[part])[0][use], targets[part][use])
                    of = np.repeat(text[part], use.sum(axis=1))
                    out[first : first + len(at) - 1] += np.bincount(of, found / np.log(10), minlength=len(at) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=["row", "score"])

    scores = texts.select("row", "ids").mapInArrow(score, "row long, score double")
    rare = texts.select("row", F.explode("rare").alias("hash")).join(counts, "hash").groupBy("row")
    rare = rare.agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"))
    n_tokens, end_known = F.col("n") + 1, int(end_log > 0)
    return (
        texts.select("row", "doc_id", "n", "known", "base")
        .join(scores, "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("known") + F.coalesce("more", F.lit(0)) + end_known).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("add", F.lit(0.0)) + end_log - n_tokens * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
            "score",
        )
    )


def _runs(column: pa.Array, size: int = 1 << 16) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of consecutive texts joined, about ``size`` at a time: the first text, the ids, where each text begins."""
    texts, first, total = [], 0, 0
    for i, raw in enumerate(column):
        texts.append(np.frombuffer(raw.as_py(), dtype="<u4").astype(np.int64))
        total += len(texts[-1])
        if total >= size or i == len(column) - 1:
            yield first, np.concatenate(texts), np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            texts, first, total = [], i + 1, 0


def fit_attention(texts: DataFrame, vocabulary: str, rounds: int) -> Attention:
    """Count the ids of all ``texts`` (``row``, ``ids``) and train the attention on them, each window in one of the rounds.

    The weights are rows of a table, two for each id of the vocabulary and a few more. Spark averages what the tasks
    learned, a row by how often a task used it.
    """
    size = encoder(vocabulary).size + 2  # the end and the start of a text

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for _, ids, _ in _runs(batch.column(0)):
                seen += np.bincount(ids, minlength=size)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["id", "n"])

    counts = np.zeros(size)
    found = texts.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for r in found.collect():  # at most one row per id of the vocabulary
        counts[r["id"]] = r["n"]
    model = Attention(Turns(counts))
    columns = [f"w{i}" for i in range(WIDTH)]
    for round_ in range(rounds):

        def train(batches: Iterator[pa.RecordBatch], model: Attention = model, first: int = round_) -> Iterator[pa.RecordBatch]:
            mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
            square = {k: np.zeros_like(v) for k, v in model.weights.items()}
            used = {k: np.zeros(len(v), dtype=np.int64) for k, v in model.weights.items()}
            steps = 0
            for batch in batches:
                for _, ids, at in _runs(batch.column(1)):
                    inputs, targets, real, _ = windows(ids, at, size - 1, CONTEXT)
                    for i in range(first, len(inputs), 256 * rounds):
                        use = slice(i, i + 256 * rounds, rounds)
                        slopes = model.gradients(inputs[use], targets[use], real[use])
                        steps += 1
                        for k, (rows, g) in slopes.items():  # Adam
                            mean[k][rows] = m = 0.9 * mean[k][rows] + 0.1 * g
                            square[k][rows] = v = 0.99 * square[k][rows] + 0.01 * g * g
                            size_ = np.sqrt(v / (1 - 0.99**steps)) + 1e-8
                            model.weights[k][rows] -= (0.01 / (1 - 0.9**steps) * m / size_).astype(np.float32)
                            used[k][rows] += 1
            n = np.concatenate(list(used.values()))
            at = np.flatnonzero(n)
            flat = np.concatenate(list(model.weights.values()))[at] * n[at, None].astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at]), *map(pa.array, flat.T)], names=["place", "n", *columns])

        parts = texts.select("row", "ids").mapInArrow(train, "place long, n long, " + ", ".join(f"{c} double" for c in columns))
        learned = parts.groupBy("place").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in columns]).toArrow()
        flat = np.concatenate(list(model.weights.values()))
        flat[learned["place"].to_numpy()] = np.stack([learned[c].to_numpy() for c in columns], axis=1)
        ends = np.cumsum([len(w) for w in model.weights.values()])[:-1]
        model.weights = dict(zip(model.weights, np.split(flat, ends)))
    return model


def document_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Likelihood of every document under a model that six sevenths of them train; the others are ``held_out``."""
    fold = remainder(F.col("doc_id"), 7)
    docs = documents(spark, folder, "doc_id", "text").withColumn("learn", fold != 2)
    scored = score_texts(docs, "learn", tokenizer_path("word_bpe_49k.json", tokenizers))
    return scored.select("doc_id", (fold == 2).alias("held_out"), *scored.columns[1:])
