"""Weighted MinHash signatures of multisets, in the manner of BagMinHash.

Each element owns independent Poisson processes over the weight intervals (0, 1], (1, 2], (2, 4], (4, 8] ... A point of a
process has a time, a weight level within the interval and a component of the signature. An element of weight w shows
the points at levels up to w, and a component holds the earliest time shown to it. Two multisets agree in a component
with the probability of their weighted Jaccard similarity. Points come in order of time, so an element is done once
its time passes all components: most need a single point.
"""

from __future__ import annotations

import numpy as np

from sensorflow.llm.wordhash import Block, mix

SHINGLE = 5
_FACTORS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0xD1B54A32D192ED03)


def shingles(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's runs begin. A shorter text with words is one run."""
    counts = np.diff(block.at)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(n)))
    first = np.arange(at[-1]) + np.repeat(block.at[:-1] - at[:-1], n)
    last = np.repeat(block.at[1:], n)
    total = np.zeros(len(first), dtype=np.uint64)
    for i in range(size):
        inside = first + i < last
        total[inside] += block.hashes[first[inside] + i] * _FACTORS[i]
    return mix(total), at


def signatures(keys: np.ndarray, at: np.ndarray, components: int = 256) -> np.ndarray:
    """One row of ``components`` times for each text; text i is the multiset ``keys[at[i]:at[i+1]]``.

    ``components`` is a power of two up to 256. Texts without elements keep infinite times.
    """
    texts = len(at) - 1
    text = np.repeat(np.arange(texts), np.diff(at))
    # Equal elements of a text become one with a weight.
    _, where, weight = np.unique(keys ^ mix(text.astype(np.uint64) + _STEP), return_index=True, return_counts=True)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, weight = np.repeat(text[where], levels), np.repeat(weight, levels)
    seed = mix(np.repeat(keys[where], levels) + level.astype(np.uint64) * _STEP)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(below, 1)
    time, drawn = np.zeros(len(seed)), 0

    best = np.full(texts * components, np.inf)
    while len(seed):
        points = int(min(64, max(1, 65536 // len(seed))))  # few processes left: several points of each at once
        # A point's draw depends on its number only, so that a text has one signature, whatever texts are around it.
        draw = mix(seed[:, None] + np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP)
        drawn += points
        steps = -np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53) / width[:, None]
        times = time[:, None] + np.cumsum(steps, axis=1)
        time = times[:, -1]
        place = mix(draw)
        component = (place & np.uint64(components - 1)).astype(np.int64)
        shown = below[:, None] + 1 + ((place >> np.uint64(8)) % width[:, None].astype(np.uint64)).astype(np.int64) <= weight[:, None]
        np.minimum.at(best, (text[:, None] * components + component)[shown], times[shown])
        go_on = time <= best.reshape(texts, components).max(axis=1)[text]
        seed, time, text, weight, below, width = (x[go_on] for x in (seed, time, text, weight, below, width))
    # Single precision hides the last digits, in which processors may differ.
    return best.reshape(texts, components).astype(np.float32)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` components of each signature."""
    bits = signature.view(np.uint32).astype(np.uint64).reshape(len(signature), -1, rows)
    joined = (mix(bits + np.uint64(1)) * _FACTORS[:rows]).sum(axis=2, dtype=np.uint64)
    return mix(joined + np.arange(joined.shape[1], dtype=np.uint64) * _STEP).view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    left, n = np.unique(a, return_counts=True)
    right, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(1, len(a) + len(b) - shared)


def bag(keys: np.ndarray) -> np.ndarray:
    """A multiset of hashes as an ordered set of 32-bit ones: repeats of an element become elements of their own."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    repeat = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    return np.unique((mix(keys + repeat.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32))
