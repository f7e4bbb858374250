"""Operators against brute-force versions on small inputs built here, including odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from gridlens.functions import geo
from gridlens.operators import spatial, textmatch
from gridlens.operators.quantiles import nearest_rank, rank_values, upper_median
from gridlens.operators.topk import top_k


def _ray_inside(x, y, ring):
    inside = False
    n = len(ring)
    closed = ring[0] == ring[-1]
    pts = ring[:-1] if closed else ring
    for i in range(len(pts)):
        (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % len(pts)]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    del n
    return inside


def _on_edge(x, y, ring):
    pts = ring[:-1] if ring[0] == ring[-1] else ring
    for i in range(len(pts)):
        (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % len(pts)]
        if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) \
                and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


RINGS = {
    # region A: concave outline given open (last vertex differs from first)
    ("A", 1): [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 2.0), (0.0, 4.0)],
    # region A: an island, closed explicitly, clockwise
    ("A", 2): [(10.0, 10.0), (10.0, 12.0), (12.0, 12.0), (12.0, 10.0), (10.0, 10.0)],
    # region B: overlaps A, spans several latitude bands
    ("B", 3): [(1.0, -1.0), (3.0, -1.0), (3.0, 1.5), (1.0, 1.5), (1.0, -1.0)],
}


def test_locate_points_matches_ray_casting(spark):
    edges_rows = []
    for (region, ring), verts in RINGS.items():
        edges_rows.append((region, ring, [{"x": x, "y": y} for x, y in verts]))
    rings = spark.createDataFrame(edges_rows, "region string, ring int, vertices array<struct<x:double,y:double>>")
    edges = spatial.ring_edges(rings, ["region", "ring"])
    pts = [(i, x / 2.0, y / 2.0) for i, (x, y) in enumerate((a, b) for a in range(-2, 26) for b in range(-4, 26))]
    points = spark.createDataFrame(pts, "pid int, x double, y double")
    got = {(r.pid, r.region): (r.within, r.touches)
           for r in spatial.locate_points(points, ["pid"], "x", "y", edges, "ring", ["region"],
                                          tile_deg=1.0, band_deg=0.5).collect()}
    want = {}
    for pid, x, y in pts:
        for region in ("A", "B"):
            rs = [v for (rg, _), v in RINGS.items() if rg == region]
            inside = sum(_ray_inside(x, y, v) for v in rs) % 2 == 1
            edge = any(_on_edge(x, y, v) for v in rs)
            if inside or edge:
                want[(pid, region)] = (inside and not edge, True)
    assert got == want


def test_nearest_within_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-5e5, 5e5), rnd.uniform(-5e5, 5e5)) for i in range(300)]
    tgs = [(100 + j, rnd.uniform(-5e5, 5e5), rnd.uniform(-5e5, 5e5)) for j in range(60)]
    tgs.append((999, tgs[0][1], tgs[0][2]))  # a duplicate location: ties go to the smaller id
    p = spark.createDataFrame(pts, "pid int, px double, py double")
    t = spark.createDataFrame(tgs, "tid int, qx double, qy double")
    r = 80_000.0
    got = {row.pid: (row.tid, row.distance_m)
           for row in spatial.nearest_within(p, ["pid"], "px", "py", t, "tid", "qx", "qy", r).collect()}
    want = {}
    for pid, x, y in pts:
        best = min(((math.hypot(x - qx, y - qy), tid) for tid, qx, qy in tgs))
        if best[0] <= r:
            want[pid] = (best[1], best[0])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert math.isclose(got[k][1], want[k][1], rel_tol=1e-9)


def test_ring_distances_matches_brute_force(spark):
    rnd = random.Random(3)
    segs = [("s%d" % i, rnd.uniform(0, 3e5), rnd.uniform(0, 3e5), rnd.uniform(0, 3e5), rnd.uniform(0, 3e5))
            for i in range(25)]
    pts = [(i, rnd.uniform(-1e5, 4e5), rnd.uniform(-1e5, 4e5)) for i in range(200)]
    e = spark.createDataFrame(segs, "tid string, ax double, ay double, bx double, by double")
    p = spark.createDataFrame(pts, "pid int, px double, py double")
    r = 40_000.0
    got = {(row.pid, row.tid): row.distance_m
           for row in spatial.ring_distances(p, ["pid"], "px", "py", e, ["tid"], r).collect()}

    def seg_d(x, y, ax, ay, bx, by):
        dx, dy = bx - ax, by - ay
        ln = dx * dx + dy * dy
        t = 0.0 if ln == 0 else max(0.0, min(1.0, ((x - ax) * dx + (y - ay) * dy) / ln))
        return math.hypot(x - (ax + t * dx), y - (ay + t * dy))
    want = {}
    for pid, x, y in pts:
        for tid, ax, ay, bx, by in segs:
            d = seg_d(x, y, ax, ay, bx, by)
            if d <= r:
                want[(pid, tid)] = d
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6)


def test_projection_reference_points(spark):
    df = spark.createDataFrame([(180.0, 90.0), (540.0, 0.0)], "lon double, lat double")
    rows = df.select(geo.project_x("lon").alias("x"), geo.project_y("lat").alias("y")).collect()
    assert round(rows[0].x, 3) == 17367530.445
    assert round(rows[0].y, 3) == 7342230.136
    assert round(rows[1].x, 3) == 17367530.445  # 540 is reduced by 360 once, as the grid convention says


def _nearest_rank(vals, p):
    v = sorted(vals)
    return v[int(math.floor(p / 100 * (len(v) - 1)))]


def test_rank_values_exact_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(6000)]
    rows += [("cold", float(rnd.random())) for _ in range(37)]
    rows += [("cold", None), (None, 1.5), (None, 2.5), ("only_null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    targets = [nearest_rank("p50", 50), nearest_rank("p95", 95), nearest_rank("p99", 99), upper_median("med")]
    # small_n below the hot group's size forces the bracketed path there
    got = {r.g: r for r in rank_values(df, ["g"], "v", targets, accuracy=1000, small_n=500).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        r = got[g]
        assert r.n == len(vals)
        assert r.p50 == _nearest_rank(vals, 50)
        assert r.p95 == _nearest_rank(vals, 95)
        assert r.p99 == _nearest_rank(vals, 99)
        assert r.med == sorted(vals)[len(vals) // 2]


def test_rank_values_never_brings_the_rows_of_a_group_together(spark):
    """Rows are only counted by value, so no exchange deals them out by their group."""
    df = spark.range(3000).selectExpr("'hot' AS g", "double(id % 1500) AS v")
    found = rank_values(df, ["g"], "v", [nearest_rank("p50", 50), nearest_rank("p99", 99)], accuracy=1000, small_n=500)
    assert found.collect() == [("hot", 3000, 749.0, 1484.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "strategy=broadcast" in plan


def test_top_k_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 7, buckets=8).collect()
    want = []
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        want += [(g, v, i, k + 1) for k, (_, v, i) in enumerate(grp)]
    assert sorted(((r.g or ""), r.v, r.id, r.rank) for r in got) == sorted(((g or ""), v, i, k) for g, v, i, k in want)


def _tier(q, v):
    lv = v.lower()
    if lv == q:
        return 0
    if lv.startswith(q):
        return 1
    if q in lv:
        return 2
    if q[:3] in lv or lv[:3] in q:
        return 3
    return None


def test_best_matches_matches_brute_force(spark):
    # made-up place names and queries for the test
    values = ["Anbri", "Angarland", "Antorora", "Dranyesh", "Kaquta", "Margaria", "Marpeia", "Venbel", "Ny",
              "Venbririesh", "Ostdorel", "Naelland", "Petortör", "an"]
    queries = ["an", "ven", "mar", "xyz", "bririesh", "", "ny", "ostdorelia", "tör"]
    q = spark.createDataFrame([(x,) for x in queries], "q string")
    v = spark.createDataFrame([(x,) for x in values], "v string")
    got = {}
    for r in textmatch.best_matches(q, ["q"], "q", v, "v", 10).collect():
        got.setdefault(r.q, []).append((r.position, r.value, r.tier))
    want = {}
    for qq in queries:
        if qq == "":
            cands = sorted(((0, x.lower(), x) for x in values), key=lambda t: (t[1], t[2]))[:10]
        else:
            cands = sorted(((t, x.lower(), x) for x in values if (t := _tier(qq, x)) is not None))[:10]
        if cands:
            want[qq] = [(i + 1, x, t) for i, (t, _, x) in enumerate(cands)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_exact_percentiles_value_is_input(spark):
    vals = np.linspace(0, 1, 1001).tolist()
    df = spark.createDataFrame([("x", float(v)) for v in vals], "g string, v double")
    r = rank_values(df, ["g"], "v", [nearest_rank("p90", 90)], accuracy=100, small_n=10).first()
    assert r.p90 in vals
    assert r.p90 == _nearest_rank(vals, 90)
