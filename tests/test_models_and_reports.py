"""Model-table checks, tree reports and approximate summaries."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorflow.functions.schema import FEATURES
from sensorflow.plans import readings as rd
from sensorflow.plans import scoring as sc


def test_model_tables_consistent_and_odd_problems(spark, sf001, odd):
    assert sc.validate_model_tables(spark, sf001).count() == 0
    problems = {(r["model"], r["problem"], r["position"]) for r in sc.validate_model_tables(spark, odd).collect()}
    assert ("tree", "bad_child", 9) in problems


def test_leaf_rules_walk_to_every_leaf(spark, sf001):
    nodes = {r["node_id"]: r for r in pq.read_table(f"{sf001}/tree_nodes.parquet").to_pylist()}
    want = []

    def walk(node_id, path):
        n = nodes[node_id]
        if n["left_id"] is None and n["right_id"] is None:
            want.extend((node_id, i, nid, nodes[nid]["feature"], op, nodes[nid]["threshold"], n["prediction"])
                        for i, (nid, op) in enumerate(path))
            return
        walk(n["left_id"], path + [(node_id, "<=")])
        walk(n["right_id"], path + [(node_id, ">")])

    walk(0, [])
    got = sorted(tuple(r) for r in sc.tree_leaf_rules(spark, sf001).collect())
    assert got == sorted(want)


def test_profile_tree_counts(spark, sf001):
    prof = {r["node_id"]: r for r in sc.profile_tree(spark, sf001).collect()}
    nodes = {r["node_id"]: r for r in pq.read_table(f"{sf001}/tree_nodes.parquet").to_pylist()}
    assert set(prof) == set(nodes)
    for i, n in nodes.items():
        p = prof[i]
        assert p["n"] == p["n0"] + p["n1"]
        if n["left_id"] is not None:
            assert p["n"] == prof[n["left_id"]]["n"] + prof[n["right_id"]]["n"]
        if p["n"]:
            assert math.isclose(p["gini"], 1 - (p["n0"] / p["n"]) ** 2 - (p["n1"] / p["n"]) ** 2)
            assert p["agrees"] == (p["majority"] == n["prediction"])
    scored = sc.score_readings(spark, sf001).where("tree_leaf IS NOT NULL")
    labelled = scored.join(
        spark.read.parquet(f"{sf001}/readings.parquet").dropDuplicates(["seq"]).select("seq", "Occupancy"), "seq"
    ).where("Occupancy IN (0, 1)")
    assert prof[0]["n"] == labelled.count()


def _rank_ok(values, q, v, n):
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    return hi >= lo and any(abs(r - q * n) <= 0.01 * n + 1 for r in (lo, hi, min(max(round(q * n), lo), hi)))


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    raw = pq.read_table(f"{sf001}/readings.parquet").to_pandas().drop_duplicates("seq")
    for r in rd.approx_feature_quantiles(spark, sf001).collect():
        vals = np.sort(raw[r["feature"]].to_numpy(float))
        vals = vals[np.isfinite(vals)]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["q"], r["value"], len(vals)), (r["feature"], r["q"])


def test_room_name_variants(spark, sf001):
    import unicodedata

    raw = pq.read_table(f"{sf001}/readings.parquet").to_pandas().drop_duplicates("seq")
    counts = raw.groupby("room").size()
    norm = {room: unicodedata.normalize("NFC", room).strip().lower() for room in counts.index}
    groups = {}
    for room, nm in norm.items():
        groups.setdefault(nm, []).append(room)
    want = {room: (nm, int(counts[room]), len(groups[nm])) for room, nm in norm.items() if len(groups[nm]) > 1}
    got = {r["room"]: (r["normal"], r["readings"], r["variants"]) for r in rd.room_name_variants(spark, sf001).collect()}
    assert got == want


def test_apply_python_model_equals_native_scores(spark, sf001):
    native = {r["seq"]: r["linear_prediction"] for r in sc.score_readings(spark, sf001).collect()}
    for r in sc.apply_python_model(spark, sf001).collect():
        assert r["prediction"] == native[r["seq"]]


def test_room_percentiles_within_rank_tolerance(spark, sf001):
    raw = pq.read_table(f"{sf001}/readings.parquet").to_pandas().drop_duplicates("seq")
    raw = raw[raw["date"].notna()]
    raw["day"] = raw["date"].dt.tz_convert("UTC").dt.date
    groups = {k: g for k, g in raw.groupby(["room", "day"])}
    got = rd.approx_percentiles_by_room(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        g = groups[(r["room"], r["day"])]
        assert r["readings"] == len(g)
        for col, name in (("CO2", "co2"), ("Temperature", "temperature")):
            vals = np.sort(g[col].to_numpy(float))
            vals = vals[np.isfinite(vals)]
            for q in (0.5, 0.95):
                v = r[f"{name}_p{int(q * 100)}"]
                if len(vals) == 0:
                    assert v is None
                else:
                    assert _rank_ok(vals, q, v, len(vals)), (r["room"], r["day"], col, q)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_pipeline_scoring_of_points_equals_native_scores(spark, folder_name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder_name}"
    native = {r["seq"]: (r["linear_prediction"], r["tree_prediction"]) for r in sc.score_readings(spark, folder).collect()}
    got = sc.score_points(spark, folder).collect()
    assert len(got) == len(native)
    for r in got:
        assert (r["linear_prediction"], r["tree_prediction"]) == native[r["seq"]]


def test_profile_follows_scoring_on_a_broken_tree(spark, odd):
    """The odd tables' tree has a node with one child; the profile routes rows as scoring does."""
    prof = {r["node_id"]: r for r in sc.profile_tree(spark, odd).collect()}
    scored = sc.score_readings(spark, odd).where("tree_leaf IS NOT NULL").select("seq", "tree_leaf")
    labelled = scored.join(
        spark.read.parquet(f"{odd}/readings.parquet").dropDuplicates(["seq"]).select("seq", "Occupancy"), "seq"
    ).where("Occupancy IN (0, 1)")
    stops = {r["tree_leaf"]: r["count"] for r in labelled.groupBy("tree_leaf").count().collect()}
    nodes = {r["node_id"]: r for r in pq.read_table(f"{odd}/tree_nodes.parquet").to_pylist()}
    for i, n in nodes.items():
        below = prof[i]["n"] - stops.get(i, 0)
        kids = [c for c in (n["left_id"], n["right_id"]) if c is not None and c in nodes]
        assert below == sum(prof[c]["n"] for c in kids), i
    rules = {(r["leaf_id"], r["step"]): r for r in sc.tree_leaf_rules(spark, odd).collect()}
    assert (11, 2) in rules and rules[(11, 2)]["node_id"] == 9 and rules[(11, 2)]["op"] == ">"


def _fixed_models(spark):
    """Hand-picked models: means, scales and weights per feature, and a two-level tree."""
    from sensorflow.operators.models import (LINEAR_SCHEMA, SCALER_SCHEMA, TREE_SCHEMA, meta_rows,
                                             models_from_tables)

    means = [21.0, 27.0, 240.0, 620.0, 0.0037]
    scales = [1.0, 4.0, 150.0, 170.0, 0.0005]
    weights = [1.25, -0.5, 2.25, 0.75, 0.75]
    tables = {
        "scaler_params": spark.createDataFrame(
            [(i, f, m, s, 100) for i, (f, m, s) in enumerate(zip(FEATURES, means, scales))], SCALER_SCHEMA),
        "linear_weights": spark.createDataFrame(
            [(-1, "intercept", -2.25)] + [(i, f, w) for i, (f, w) in enumerate(zip(FEATURES, weights))], LINEAR_SCHEMA),
        "tree_nodes": spark.createDataFrame([
            (0, 0, "Light", 350.0, 1, 4, 0, 10, [5, 5]),
            (1, 1, "Temperature", 22.0, 2, 3, 0, 5, [4, 1]),
            (2, 2, None, None, None, None, 0, 4, [4, 0]),
            (3, 2, None, None, None, None, 1, 1, [0, 1]),
            (4, 1, "CO2", 630.0, 5, 6, 1, 5, [1, 4]),
            (5, 2, None, None, None, None, 0, 1, [1, 0]),
            (6, 2, None, None, None, None, 1, 4, [0, 4]),
        ], TREE_SCHEMA),
        "model_meta": meta_rows(spark, float32_tree=False),
    }
    return models_from_tables(tables), means


def test_boundary_rows_with_fixed_models(spark):
    from sensorflow.operators.scoring import score

    models, means = _fixed_models(spark)
    base = dict(zip(FEATURES, means))
    cases = [
        (dict(Light=390.0), 0, 0),        # the margin is exactly 0
        (dict(Light=391.0), 1, 0),        # the models disagree
        (dict(Light=350.0, CO2=800.0), 1, 0),   # equality goes left
        (dict(Light=350.1, CO2=800.0), 1, 1),   # just past the threshold
        (dict(Light=float("nan")), None, None),
        (dict(CO2=float("inf")), None, None),
        (dict(Humidity=None), None, None),
    ]
    rows = [tuple([i] + [{**base, **over}[f] for f in FEATURES]) for i, (over, _, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "seq int, " + ", ".join(f"{f} double" for f in FEATURES))
    got = {r["seq"]: (r["linear_prediction"], r["tree_prediction"]) for r in score(df, models).collect()}
    assert got == {i: (lin, tree) for i, (_, lin, tree) in enumerate(cases)}
