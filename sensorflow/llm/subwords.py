"""Subword ids of texts, asked of the tokenizers library once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sensorflow.llm.wordhash import WordCache, ragged, word_blocks

_encoders: dict[str, "SubwordEncoder"] = {}
_SEPARATOR = " \0 "
#: Bytes of text whose words are looked up at a time; their arrays take up to 60 times that memory.
PIECE = 1 << 18


class SubwordEncoder:
    """Encodes the words of a text one by one and joins their ids.

    That equals encoding the text when the vocabulary splits at white space and between letters and punctuation,
    as the word-end vocabularies do. Texts that may hold a special token's string are encoded whole.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; the library's own threads would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.special = [t.content[:2].encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self._plain("AZ az") == self._plain("az az")
        self.separator = self._plain(_SEPARATOR)
        self.cache = WordCache()
        self._clear()

    def _clear(self) -> None:
        self.ids = np.zeros(0, dtype=self.dtype)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words. Many go to the library as one text, a separator's id between them."""
        runs, lengths = [self.ids], [self.lengths]
        for i in range(0, len(words), 5000):
            some = words[i : i + 5000]
            ids = np.array(self._plain(_SEPARATOR.join(some)), dtype=self.dtype)
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(self.separator) == 1 and len(cuts) == len(some) - 1:
                lengths.append(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
                runs.append(np.delete(ids, cuts))
            else:
                each = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                lengths.append(np.array([len(e) for e in each]))
                runs.append(np.array([x for e in each for x in e], dtype=self.dtype))
        self.ids, self.lengths = np.concatenate(runs), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens added; none for a null."""
        for block in word_blocks(texts, lower=self.lower, cut=True, size=PIECE):
            numbers, new, afresh = self.cache.find(block)
            if afresh:
                self._clear()
            if new:
                self._learn(new)
            lengths = self.lengths[numbers]
            ids = self.ids[ragged(self.starts[numbers], lengths)]
            at = np.concatenate(([0], np.cumsum(lengths)))[block.at]
            data = block.data.tobytes()
            odd = any(s in data for s in self.special)
            for i in range(len(block)):
                text = texts[block.first + i].as_py() if odd else None
                if text and any(s in text.encode() for s in self.special):
                    yield np.array(self._plain(text), dtype=self.dtype)
                else:
                    yield ids[at[i] : at[i + 1]]


def encoder(path: str) -> SubwordEncoder:
    """This process's encoder for a vocabulary file, made at its first use."""
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]
