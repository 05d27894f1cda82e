"""Secret scanning through layers of encoding.

A worklist starts with the text itself. Each layer is scanned, then unwrapped: percent escapes, Unicode escapes,
base64 runs, also over several lines, and what those hold compressed. New layers join the list until none is left; a layer seen before is
skipped, which ends cycles. Every character of a layer knows the place in the text it came from, so that a find in
any depth is reported as a span of the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import itertools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm.tables import documents

KINDS = ("assign", "access", "hex")
WORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 runs on lines of their own, or with text only before the first and after the last.
LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
PIECE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: A compressed layer is inflated up to this many bytes; larger ones count as oversized.
MAX_LAYER = 1 << 26

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


@dataclass
class Layer:
    """A text and, for each of its characters, where it starts and ends in the scanned text. None: the same places."""

    text: str
    starts: list[int] | None = None
    ends: list[int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return min(self.starts[start:end]), max(self.ends[start:end])


def find_secrets(text: str) -> list[Span]:
    """Secrets in plain sight, leftmost and non-overlapping per kind."""
    found = []
    low = text.lower()
    if any(w in low for w in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _readable(raw: bytes) -> str | None:
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c.isspace() for c in text) else None


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match decoded. ``decode`` gives the match's characters with their places in it."""
    parts, starts, ends, last = [], [], [], 0
    for m in pattern.finditer(layer.text):
        chars = decode(m[0])
        if chars is None:
            continue
        for i in range(last, m.start()):
            s, e = layer.span(i, i + 1)
            starts.append(s)
            ends.append(e)
        parts.append(layer.text[last : m.start()])
        for c, a, b in chars:
            s, e = layer.span(m.start() + a, m.start() + b)
            parts.append(c)
            starts.append(s)
            ends.append(e)
        last = m.end()
    if not parts:
        return None
    for i in range(last, len(layer.text)):
        s, e = layer.span(i, i + 1)
        starts.append(s)
        ends.append(e)
    return Layer("".join(parts) + layer.text[last:], starts, ends)


def _percent(run: str) -> list[tuple[str, int, int]]:
    """Bytes that are no UTF-8 stand as replacement characters, so that they hide nothing around them."""
    out, at = [], 0
    for c in bytes.fromhex(run.replace("%", "")).decode(errors="surrogateescape"):
        invalid = 0xDC80 <= ord(c) <= 0xDCFF
        n = 3 if invalid else 3 * len(c.encode())
        out.append(("\ufffd" if invalid else c, at, at + n))
        at += n
    return out


def _escapes(run: str) -> list[tuple[str, int, int]]:
    """Codes that are no character stand as replacement characters."""
    out, at = [], 0
    while at < len(run):
        n = {"u": 6, "U": 10, "x": 4}[run[at + 1]]
        code = int(run[at + 2 : at + n], 16)
        if 0xD800 <= code < 0xDC00 and run[at + 6 : at + 8] == "\\u":  # a pair of surrogates is one character
            low = int(run[at + 8 : at + 12], 16)
            if 0xDC00 <= low < 0xE000:
                code, n = 0x10000 + ((code - 0xD800) << 10) + low - 0xDC00, 12
        out.append(("\ufffd" if code > 0x10FFFF or 0xD800 <= code < 0xE000 else chr(code), at, at + n))
        at += n
    return out


def _inflated(raw: bytes, limit: int) -> tuple[bytes | None, bool, bool]:
    """What gzip, zlib or bzip2 data hold, whether that is more than ``limit`` bytes, and whether the data are complete."""
    if raw[:3] == b"BZh":
        reader = bz2.BZ2Decompressor()
    elif raw[:2] == b"\x1f\x8b" or len(raw) > 2 and raw[0] == 0x78 and (raw[0] * 256 + raw[1]) % 31 == 0:
        reader = zlib.decompressobj(47)
    else:
        return None, False, False
    try:
        out = reader.decompress(raw, limit + 1)
    except (OSError, zlib.error):
        return None, False, False
    return (None, True, False) if len(out) > limit else (out, False, reader.eof)


def _wrapped(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines, as start and end, of each base64 run that may go on over line ends.

    All lines but the last are full: equally long, or the first begins after other text and ends in the same column.
    Whether that text, or what follows the last full line, belongs to the run shows only when it is decoded, so
    each reading is given, those with the first line before the others and those with the last line after.
    """
    for m in LINES.finditer(text):
        lines = [p.span() for p in PIECE.finditer(text, m.start(), m.end())]
        sizes = [end - start for start, end in lines]
        columns = [end - text.rfind("\n", 0, start) for start, end in lines]
        first = 0
        while first < len(lines):
            last = first + 1
            while last < len(lines) and sizes[last] == sizes[first]:
                last += 1
            if sizes[first] >= 16:
                begins = [first]
                if first and sizes[first - 1] < sizes[first] and columns[first - 1] == columns[first]:
                    begins.insert(0, first - 1)
                # A word after the run can be as long as its lines.
                ends = [last - 1, last] if last - first > 1 else [last]
                if last < len(lines) and sizes[last] < sizes[first]:
                    ends.append(last + 1)
                yield from (lines[a:b] for a in begins for b in ends if b - a > 1)
            first = last


def unwrap(layer: Layer, limit: int = MAX_LAYER) -> tuple[list[Layer], int]:
    """The layers directly below this one, and how many were too large to inflate."""
    below, partial, oversized, whole = [], [], set(), set()
    if "%" in layer.text:
        below.append(_replaced(layer, PERCENT, _percent))
    if "\\" in layer.text:
        below.append(_replaced(layer, ESCAPE, _escapes))
    # Each line is also read alone: a list of short runs looks like a wrapped one.
    for lines in itertools.chain(_wrapped(layer.text), ([m.span()] for m in BASE64.finditer(layer.text))):
        if lines[0][0] in whole:
            continue
        run = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
        try:
            raw = base64.b64decode(run + "=" * (-len(run) % 4))
        except binascii.Error:
            continue
        text = _readable(raw)
        if text is not None:
            places = range(*lines[0]) if len(lines) == 1 else [i for line in lines for i in range(*line)]
            starts, ends, at = [], [], 0
            for c in text:
                n = len(c.encode())
                s, e = layer.span(places[at // 3 * 4], places[min((at + n + 2) // 3 * 4, len(places)) - 1] + 1)
                starts.append(s)
                ends.append(e)
                at += n
            below.append(Layer(text, starts, ends))
            continue
        out, over, complete = _inflated(raw, limit)
        if over:
            oversized.add(lines[0][0])
        if complete:  # no other reading of these lines can be meant
            whole.update(start for start, _ in lines)
        text = _readable(out) if out else None
        if text is not None:
            s, e = layer.span(lines[0][0], lines[-1][1])
            found = Layer(text, [s] * len(text), [e] * len(text))
            if complete:
                below.append(found)
            else:
                partial.append((lines[0][0], found))
    below += [found for start, found in partial if start not in whole]
    return [x for x in below if x], len(oversized)


def scan(text: str | None, limit: int = MAX_LAYER) -> tuple[list[Span], list[Span], int]:
    """Secrets in plain sight, secrets in all layers with those, and the number of oversized layers."""
    text = text or ""
    base = find_secrets(text)
    every, seen, work, oversized = set(base), {text}, [Layer(text)], 0
    while work:
        below, over = unwrap(work.pop(), limit)
        oversized += over
        for layer in below:
            if layer.text in seen:
                continue
            seen.add(layer.text)
            for start, kind, end in find_secrets(layer.text):
                s, e = layer.span(start, end)
                every.add((s, kind, e))
            work.append(layer)
    return base, sorted(every), oversized


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, max_layer: int = MAX_LAYER) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the secrets of its whole text.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_spans`` hold those in plain sight, ``spans`` also those found in
    decoded layers, as kind:start:end in code points, end exclusive, by start. ``oversized`` counts compressed
    layers above ``max_layer`` bytes, which are not searched. A null text counts as empty: no secrets. Repeated
    rows give repeated results; other columns are not read.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                base, every, oversized = scan(text, max_layer)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                out.append((*counts, spelled(base), spelled(every), oversized))
            found = pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans", "oversized"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    columns = "n_assign long, n_access long, n_hex long, base_spans string, spans string, oversized long"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(rows, f"doc_id {ids}, {columns}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; ``base_sha256`` is the checksum of the spans in plain sight."""
    found = scan_secrets(documents(spark, folder, "doc_id", "text"))
    return found.selectExpr(
        "doc_id", "n_assign", "n_access", "n_hex", "sha2(base_spans, 256) AS base_sha256", "spans", "oversized"
    )
