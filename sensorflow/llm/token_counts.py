"""Token counts under a unigram vocabulary, computed on a trie of the distinct words.

Words that begin alike share a path of the trie. The best segmentation of a prefix does not depend on what follows,
so its score is computed once, at the trie's node; where a word ends, the node's number of tokens is the word's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import documents, tokenizer_path
from sensorflow.llm.wordhash import WordCache, word_blocks

#: Stands before each word in the vocabulary.
START = "▁"

_counters: dict[str, "UnigramCounter"] = {}


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary with a log probability each.

    The file ranks its pieces but has no frequencies; they are taken to follow Zipf's law: 1 / (rank + 2.7).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in sorted(plain, key=lambda i: (-model.get_score(i), i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces)}


class UnigramCounter:
    """Counts the tokens of words: those of the likeliest way to put a word together from pieces.

    A character that no piece covers costs its UTF-8 bytes, each a token less likely than any piece.
    Of equally likely ways the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.byte = min(pieces.values(), default=0.0) - 10.0
        self.longest: dict[str, int] = {}  # by last character, so that few substrings are looked up
        for piece in pieces:
            self.longest[piece[-1]] = max(self.longest.get(piece[-1], 0), len(piece))
        self.cache = WordCache()
        self.known = np.zeros(0, dtype=np.int64)

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each word. Sorted words are the leaves of their trie from left to right; ``path`` holds score
        and count at each node from the root to the last leaf, and each word keeps what it shares with that."""
        get, longest, byte = self.pieces.get, self.longest.get, self.byte
        counts = [0] * len(words)
        path: list[tuple[float, int]] = [(0.0, 0)]
        before = ""
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = START + words[k]
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                n = len(last.encode())
                score, tokens = path[end - 1][0] + n * byte, path[end - 1][1] + n
                for start in range(max(0, end - longest(last, 0)), end):
                    p = get(word[start:end])
                    if p is not None:
                        s, t = path[start]
                        if s + p > score or s + p == score and t + 1 < tokens:
                            score, tokens = s + p, t + 1
                path.append((score, tokens))
            counts[k] = path[-1][1]
            before = word
        return counts

    def texts(self, column: pa.Array) -> Iterator[tuple[int, int]]:
        """Words and tokens of each text."""
        for block in word_blocks(column, lower=False):
            numbers, new, afresh = self.cache.find(block)
            known = self.known[:0] if afresh else self.known
            self.known = np.concatenate([known, np.array(self.count(new), dtype=np.int64)])
            sums = np.concatenate(([0], np.cumsum(self.known[numbers])))
            yield from zip(np.diff(block.at).tolist(), np.diff(sums[block.at]).tolist())


def counter(path: str) -> UnigramCounter:
    """This process's counter for a vocabulary file, made at its first use."""
    if path not in _counters:
        _counters[path] = UnigramCounter(read_pieces(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space. Null and empty texts have no tokens. Repeated rows are counted
    alike; other columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            found = np.array(list(tokens.texts(batch.column(1))), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["doc_id", "n_words", "n_tokens"]
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {ids}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and its tokens per word."""
    found = count_tokens(documents(spark, folder, "doc_id", "text"), tokenizer_path("piece_bpe_32k.model", tokenizers))
    return found.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))
