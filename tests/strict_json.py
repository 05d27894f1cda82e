"""A strict, slow reader of point messages used only as a test oracle.

Accepts JSON with strings in single or double quotes and the number tokens
NaN, Infinity and -Infinity; nothing else (no Python tokens, no trailing text).
"""

from __future__ import annotations

import math
import re

_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
_ESC = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
_WS = " \t\n\r"


class Bad(ValueError):
    pass


class _Reader:
    def __init__(self, s: str):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("end")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "'\"":
            return ("str", self.string())
        for tok, val in (("true", ("bool", True)), ("false", ("bool", False)), ("null", ("null", None)),
                         ("NaN", ("num", math.nan)), ("Infinity", ("num", math.inf)),
                         ("-Infinity", ("num", -math.inf))):
            if self.s.startswith(tok, self.i):
                self.i += len(tok)
                return val
        m = _NUMBER.match(self.s, self.i)
        if not m:
            raise Bad(f"token at {self.i}")
        self.i = m.end()
        return ("num", float(m.group(0)))

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("open string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                n = self.s[self.i + 1 : self.i + 2]
                if n == "u":
                    out.append(chr(int(self.s[self.i + 2 : self.i + 6], 16)))
                    self.i += 6
                    continue
                if n not in _ESC:
                    raise Bad("escape")
                out.append(_ESC[n])
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise Bad("control char")
            out.append(c)
            self.i += 1

    def obj(self):
        self.i += 1
        members = {}
        self.ws()
        if self.s[self.i : self.i + 1] == "}":
            self.i += 1
            return ("obj", members)
        while True:
            self.ws()
            if self.s[self.i : self.i + 1] not in ("'", '"'):
                raise Bad("key")
            k = self.string()
            self.ws()
            if self.s[self.i : self.i + 1] != ":":
                raise Bad("colon")
            self.i += 1
            members[k] = self.value()
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "}":
                return ("obj", members)
            if c != ",":
                raise Bad("comma")

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.s[self.i : self.i + 1] == "]":
            self.i += 1
            return ("arr", items)
        while True:
            items.append(self.value())
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "]":
                return ("arr", items)
            if c != ",":
                raise Bad("comma")


def read_point(raw: bytes | None):
    """``None`` for an empty message, ``"malformed"``, or a dict of the read members."""
    if raw is None or len(raw) == 0:
        return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed"
    r = _Reader(text)
    try:
        kind, top = r.value()
        r.ws()
        if r.i != len(text) or kind != "obj":
            return "malformed"
    except (Bad, IndexError, ValueError):
        return "malformed"

    def member(obj, name, want):
        if obj is None or name not in obj:
            return None
        k, v = obj[name]
        if k == "null":
            return None
        if k != want:
            raise Bad("kind")
        return v

    try:
        tags = member(top, "tags", "obj")
        fields = member(top, "fields", "obj")
        out = {
            "measurement": member(top, "measurement", "str"),
            "room": member(tags, "room", "str"),
            "occupancy": member(tags, "Occupancy", "num"),
            "time": member(top, "time", "str"),
        }
        for f in ("Temperature", "Humidity", "Light", "CO2", "HumidityRatio"):
            out[f] = member(fields, f, "num")
    except Bad:
        return "malformed"
    return out
