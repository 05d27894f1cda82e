"""Bringing points into the store: CSV folders, missed messages and line-protocol dumps, each against a plain loop."""

import csv
import datetime as dt
import io
import json
import math
import pathlib
import random

import pytest

from sensorflow.functions.schema import FEATURES, PREDICTIONS
from sensorflow.plans.readings import table_messages
from sensorflow.sources.csv_folder import read_readings

HEADER = ["date", "room", *FEATURES, "Occupancy"]


def sensor_file(rng, rows, order=None, numbered=False, end="\n", bom="", quote=csv.QUOTE_MINIMAL):
    """A made-up CSV file, with some cells that cannot be read."""
    order = order or HEADER
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end, quoting=quote)
    writer.writerow(order)
    for i in range(rows):
        row = {f: round(rng.uniform(0, 900), 2) for f in FEATURES}
        row |= {"date": f"2026-03-0{rng.randint(1, 3)} 08:00:{rng.randint(10, 30)}", "room": rng.choice(["a", 'b "2", é', "NA", ""])}
        row["Occupancy"] = rng.choice(["0", "1", "", "NA"])
        if i and not i % 9:
            row[rng.choice(order)] = rng.choice(["x", "1e999", "-"])
        cells = [row.get(c, "") for c in order] + ["more"] * (i % 31 == 30)
        writer.writerow([i + 1, *cells] if numbered else cells)
    return bom + out.getvalue()


def plain_rows(text):
    """(line, cells by name or None if their number is wrong) of each data row."""
    lines = text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    rows = [(i, next(csv.reader([line]))) for i, line in enumerate(lines, 1) if line]
    header, data = rows[0][1] if rows else [], rows[1:]
    extra = bool(data) and len(data[0][1]) == len(header) + 1
    return [(i, dict(zip(header, c[extra:])) if len(c) == len(header) + extra else None) for i, c in data]


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


@pytest.fixture()
def uploads(scratch):
    rng = random.Random(9)
    files = {
        "1.csv": sensor_file(rng, 300),
        "2.csv": sensor_file(rng, 40, numbered=True, end="\r\n"),
        "3.csv": sensor_file(rng, 40, order=HEADER[::-1], bom="\ufeff", quote=csv.QUOTE_ALL).rstrip("\n"),
        "4.csv": sensor_file(rng, 0),
        "5.csv": "",
        "6.csv": sensor_file(rng, 20, order=HEADER[1:]),
        "7.csv": sensor_file(rng, 60).replace("\n", "\n\n", 3),
    }
    folder = pathlib.Path(scratch, "uploads")
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder), files


def test_csv_files_are_read_alike_in_pieces_of_any_size(spark, uploads):
    folder, files = uploads
    expected = {}
    for name, text in files.items():
        for line, row in plain_rows(text):
            ok = row is not None and all(number(row.get(f)) is not None for f in FEATURES)
            ok = ok and row.get("Occupancy") in ("0", "1", "", "NA")
            expected[name, line] = (row["room"] if row["room"] not in ("", "NA") else None, *[number(row[f]) for f in FEATURES]) if ok else None
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for piece in (size, "700"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
            found = {
                (r.file.rsplit("/", 1)[1], r.line_no): None if r.reason else (r.room, *[r[f] for f in FEATURES])
                for r in read_readings(spark, folder).collect()
            }
            assert found == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def split(text, border):
    """Cut at unescaped borders outside of quotes; escapes stay."""
    parts, quoted, i = [""], False, 0
    while i < len(text):
        if text[i] == "\\" and (text[i + 1 : i + 2] in ("=", ",", " ") or quoted):
            parts[-1] += text[i : i + 2]
            i += 2
            continue
        quoted ^= text[i] == '"'
        if text[i] == border and not quoted:
            parts.append("")
        else:
            parts[-1] += text[i]
        i += 1
    return parts


def plain(text):
    for c in ", =":
        text = text.replace("\\" + c, c)
    return text


def parsed(line):
    """(measurement, room, occupancy, microseconds), fields; None for a faulty line."""
    parts = split(line, " ")
    if len(parts) != 3 or not parts[2].lstrip("-").isdigit():
        return None
    series, fields = split(parts[0], ","), [split(f, "=") for f in split(parts[1], ",")]
    tags = [split(t, "=") for t in series[1:]]
    if any(len(p) != 2 or "" in p for p in tags + fields):
        return None
    tags, values = {plain(k): plain(v) for k, v in tags}, {}
    for name, value in fields:
        if name in FEATURES:
            values[name] = number(value)
        elif name in PREDICTIONS:
            values[name] = int(value[:-1]) if value.endswith("i") and value[:-1].isdigit() else None
    occupancy = number(tags["Occupancy"]) if "Occupancy" in tags else None
    if None in values.values() or ("Occupancy" in tags and occupancy is None):
        return None
    return (plain(series[0]), tags.get("room"), occupancy, int(parts[2]) // 1000), values


def test_table_messages_carry_every_column(spark):
    rows = [(1, dt.datetime(2026, 3, 1, 8, 0, 1, 900000), 'é "x",\n', float("nan"), None), (2, None, "r", 1.0, 5), (3, dt.datetime(2026, 3, 1), None, 0.1, 7)]
    table = spark.createDataFrame(rows, "seq long, at timestamp, `a.b` string, v double, value int")
    found = [json.loads(r._value) for r in table_messages(table, tags=["a.b"], time="at", measurement="m").orderBy("seq").collect()]
    assert found == [
        {"measurement": "m", "tags": {"a.b": 'é "x",\n'}, "fields": {"seq": 1}, "time": "2026-03-01T08:00:01Z"},
        {"measurement": "m", "tags": {}, "fields": {"seq": 3, "v": 0.1, "value": 7}, "time": "2026-03-01T00:00:00Z"},
    ]
    with pytest.raises(ValueError, match="nowhere"):
        table_messages(table, tags=["nowhere"], time="at")
