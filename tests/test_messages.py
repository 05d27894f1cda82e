"""Message parsing and judging, against a strict brute-force reader and hand-made cases."""

import math
import os

import pyarrow.parquet as pq
import pytest
from strict_json import read_point

from sensorflow.functions.messages import judge_messages
from sensorflow.functions.schema import FEATURES, MESSAGES_SCHEMA

COLS = ["measurement", "room", "occupancy", *FEATURES, "time"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_strict_reader(spark, folder_name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder_name}"
    msgs = spark.read.parquet(f"{folder}/messages.parquet")
    got = {
        (r["kafka_partition"], r["kafka_offset"]): r
        for r in judge_messages(msgs).collect()
    }
    raw = pq.read_table(f"{folder}/messages.parquet").to_pylist()
    mismatches = []
    for m in raw:
        g = got[(m["kafka_partition"], m["kafka_offset"])]
        want = read_point(m["value"])
        if want is None:
            ok = g["empty"] and not g["malformed"] and all(g[c] is None for c in COLS)
        elif want == "malformed":
            ok = g["malformed"] and all(g[c] is None for c in COLS)
        else:
            ok = (not g["malformed"]) and all(_same(want[c], g[c]) for c in COLS)
        if not ok:
            mismatches.append((m["value"][:200] if m["value"] else m["value"], g.asDict()))
    assert not mismatches, mismatches[:5]


# Made-up messages for the test, one per case.
CASES = [
    (b"{'measurement': 'room', 'tags': {'Occupancy': 1.0}, 'fields': {'Temperature': 22.0, 'Humidity': 27.5, "
     b"'Light': 420.5, 'CO2': 800.0, 'HumidityRatio': 0.0046}, 'time': '2024-01-01T08:05:00Z'}", "valid"),
    (b'{"measurement": "room", "tags": {}, "fields": {"Temperature": 22, "Humidity": 1e-05, "Light": 0, '
     b'"CO2": 8, "HumidityRatio": 0.1, "extra": "x"}, "time": "2024-01-01T08:05:00.25+01:00"}', "valid"),
    (b"{'measurement': 'room', 'fields': {'Temperature': 22.0, 'Humidity': 27.5, 'Light': 420.5, 'CO2': 800.0, "
     b"'HumidityRatio': 0.0046}, 'time': '2024-01-01T08:05:00Z'}", "valid"),
    (b"{'measurement': 'room', 'fields': {'Temperature': 22.0, 'Humidity': 27.5, 'light': 420.5, 'CO2': 800.0, "
     b"'HumidityRatio': 0.0046}, 'time': '2024-01-01T08:05:00Z'}", "missing_feature"),
    (b"{'measurement': 'room', 'fields': {'Temperature': NaN, 'Humidity': 27.5, 'Light': 420.5, 'CO2': 800.0, "
     b"'HumidityRatio': 0.0046}, 'time': '2024-01-01T08:05:00Z'}", "non_finite_feature"),
    (b"{'measurement': 'room', 'fields': {'Temperature': nan, 'Humidity': 27.5}, 'time': 'x'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {'Temperature': '22.0'}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {'Temperature': 'NaN'}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {'Temperature': -INF}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {'Temperature': True}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {'Temperature': np.float64(1.5)}, 'time': 'x'}", "malformed"),
    (b"{'measurement': 7, 'fields': {}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"{'measurement': 'room', 'fields': {}, 'time': 1704096300}", "malformed"),
    (b"{'measurement': 'room', 'fields': {}, 'time': '2024-01-01T08:05:00Z'} trailing", "malformed"),
    (b"sensor offline", "malformed"),
    (b"[1, 2, 3]", "malformed"),
    (b"{'measurement': 'occ\xff\xfe', 'fields': {}, 'time': '2024-01-01T08:05:00Z'}", "malformed"),
    (b"", "empty"),
    (None, "empty"),
    (b"{'measurement': '', 'fields': {}, 'time': '2024-01-01T08:05:00Z'}", "missing_measurement"),
    (b"{'fields': {}, 'time': '2024-01-01T08:05:00Z'}", "missing_measurement"),
    (b"{'measurement': 'room', 'fields': {}, 'time': '2024-02-30T08:05:00Z'}", "bad_time"),
    (b"{'measurement': 'room', 'fields': {}, 'time': '1704096300'}", "bad_time"),
    (b"{'measurement': 'room', 'fields': {}, 'time': '2024-01-01 08:05:00'}", "bad_time"),
    (b"{'measurement': 'room', 'fields': {}, 'time': '2024-01-01T08:05:00'}", "bad_time"),
    (b"{'measurement': 'room', 'fields': {}}", "bad_time"),
    (b"{'measurement': 'room', 'time': '2024-01-01T08:05:00Z'}", "missing_feature"),
]


def test_verdicts_of_hand_made_messages(spark):
    rows = [("t", 0, i, None, None, v) for i, (v, _) in enumerate(CASES)]
    import datetime as dt

    rows = [(t, p, o, dt.datetime(2024, 1, 1), k, v) for (t, p, o, _, k, v) in rows]
    df = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    got = {r["kafka_offset"]: r["verdict"] for r in judge_messages(df).collect()}
    wrong = [(CASES[i][0], CASES[i][1], got[i]) for i in range(len(CASES)) if got[i] != CASES[i][1]]
    assert not wrong, wrong


def test_members_are_judged_by_their_place(spark):
    """Made-up messages: text after the object, and members of other kinds in places that are not read."""
    fields = "'Temperature': 21.0, 'Humidity': 30.0, 'Light': 0.0, 'CO2': 400.0, 'HumidityRatio': 0.004"
    tags, time = "'tags': {'Occupancy': 1.0, 'room': 'r'}", "'time': '2026-05-01T00:00:00Z'"
    good = f"{{'measurement': 'm', {tags}, 'fields': {{{fields}}}, {time}}}"
    cases = [
        (good, "valid"),
        (f" {good}\n", "valid"),
        (good.replace("0.004", "0.004, 'time': 5"), "valid"),
        (good.replace("'measurement'", "'meta': {'CO2': 'x'}, 'measurement'"), "valid"),
        (good.replace("'measurement'", "'more': [1, {'room': 2}], 'measurement'"), "valid"),
        (good + " {'a': 1}", "malformed"),
        (good + " junk }", "malformed"),
        (good + "]}", "malformed"),
        (good + ", " + good, "malformed"),
        (f"[{good}]", "malformed"),
        (good.replace("400.0", "'NaN'"), "malformed"),
        (good.replace("400.0", "'400'"), "malformed"),
        (good.replace("400.0", "NaN"), "non_finite_feature"),
        (good.replace("'r'", "7"), "malformed"),
        (good.replace("'r'", "{}"), "malformed"),
        (good.replace("'r'", "null"), "valid"),
        (good.replace("'m'", "5"), "malformed"),
        # Text that closes what the parser puts around it.
        (good + "],'z':[{}", "malformed"),
        (good + "],'end':true,'z':[{}", "malformed"),
        (good + ",'z':{}", "malformed"),
        (good.replace("'measurement'", "'more': ']', 'measurement'"), "valid"),
        # Names written with escapes are names like others.
        (good.replace("'room': 'r'", "'\\u0072oom': 5"), "malformed"),
        (good.replace("'room': 'r'", "'\\u0072oom': 'r'"), "valid"),
        (good.replace("'CO2'", "'\\u0043O2'").replace("400.0", "'400'"), "malformed"),
    ]
    rows = [(0, i, text.encode()) for i, (text, _) in enumerate(cases)]
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value binary")
    got = {r.kafka_offset: r.verdict for r in judge_messages(messages).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases
