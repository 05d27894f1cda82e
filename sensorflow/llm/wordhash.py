"""Words of Arrow text columns as arrays of 64-bit hashes, without a Python string for each word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: 1: ASCII letters, 2: comma and full stop; a word may be cut where the two meet.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[[ord(","), ord(".")]] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts of a column: ``first`` is their first row; text i has the bytes ``texts[i]:texts[i+1]`` of
    ``data`` and the words ``at[i]:at[i+1]``."""

    first: int
    texts: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode()


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), _BASE))))


def word_blocks(column: pa.Array, lower: bool = True, cut: bool = False, size: int = 1 << 21) -> Iterator[Block]:
    """The words of each text, runs of anything but ASCII white space, in blocks of about ``size`` bytes.

    ``lower``: A-Z hash as a-z. ``cut``: commas and full stops next to an ASCII letter are words of their own.
    Null texts have no words. A text is never split, so a block holds at least one whole text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        data = everything[bounds[first] : bounds[last]]
        texts = bounds[first : last + 1] - bounds[first]
        yield _split(first, data, texts, lower, cut)
        first = last


def _split(first: int, data: np.ndarray, texts: np.ndarray, lower: bool, cut: bool) -> Block:
    none = np.zeros(0, dtype=np.int64)
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return Block(first, texts, np.zeros(len(texts), dtype=np.int64), none.astype(np.uint64), none, none, data)
    opens = np.ones(len(data), dtype=bool)
    opens[1:] = _SPACE[data[:-1]]
    opens[texts[:-1][texts[:-1] < len(data)]] = True
    if cut:
        kind = _KIND[data]
        opens[1:] |= (kind[1:] + kind[:-1]) == 3
    begins = np.flatnonzero(opens[inside])
    lengths = np.diff(begins, append=len(inside))
    letters = data[inside]
    powers = _powers(int(lengths.max()))
    places = np.arange(len(inside)) - np.repeat(begins, lengths)
    values = _BYTE[_LOWER[letters] if lower else letters] * powers[places]
    hashes = mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64))
    starts = inside[begins]
    return Block(first, texts, np.searchsorted(starts, texts), hashes, starts, starts + lengths, data)


class WordCache:
    """Numbers the different words a process meets; what is computed for a word is kept under its number.

    Holds up to ``limit`` words, then starts afresh.
    """

    def __init__(self, limit: int = 1_500_000):
        self.limit = limit
        self.reset()

    def reset(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.numbers = np.zeros(0, dtype=np.int64)

    def find(self, block: Block) -> tuple[np.ndarray, list[str], bool]:
        """A number for each word of the block, the words that got new numbers (in their order), and whether
        all earlier numbers are void."""
        keys, where, back = np.unique(block.hashes, return_index=True, return_inverse=True)
        afresh = len(self.keys) > 0 and len(self.keys) + len(keys) > self.limit
        if afresh:
            self.reset()
        at = np.searchsorted(self.keys, keys)
        found = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        found[inside] = self.keys[at[inside]] == keys[inside]
        numbers = np.empty(len(keys), dtype=np.int64)
        numbers[found] = self.numbers[at[found]]
        new = np.flatnonzero(~found)
        numbers[new] = len(self.keys) + np.arange(len(new))
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        text, starts, ends = block.data.tobytes(), block.starts[where[new]].tolist(), block.ends[where[new]].tolist()
        return numbers[back], [text[s:e].decode() for s, e in zip(starts, ends)], afresh


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0]+1, ... of all runs, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
