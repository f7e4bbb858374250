"""Nearest-city search and the city cascade against brute force."""

from __future__ import annotations

import math
import random

import pytest

from gridlens.operators import spatial
from gridlens.plans import mapping
from gridlens.session import output_path


def places(spark, rnd, n_points, n_targets):
    """Points all over two countries of 2000 km, targets crowded in a few towns; some share a place."""
    towns = [(rnd.uniform(0, 2e6), rnd.uniform(-1e6, 1e6)) for _ in range(6)]
    at = lambda: (lambda t: (rnd.gauss(t[0], 4e4), rnd.gauss(t[1], 4e4)))(rnd.choice(towns))
    points = [(k, rnd.choice("ab"), rnd.uniform(-5e5, 2.5e6), rnd.uniform(-1.5e6, 1.5e6)) for k in range(n_points)]
    targets = [(k, "a" if k % 10 else "b", *at()) for k in range(n_targets)]
    targets += [(n_targets + k, *t[1:]) for k, t in enumerate(targets[:20])]
    return points, targets, spark.createDataFrame(points, "pid int, g string, px double, py double"), spark.createDataFrame(targets, "tid int, g string, qx double, qy double")


@pytest.mark.parametrize("radius", [60_000.0, 300_000.0, 2_000_000.0])
def test_nearest_target_of_the_same_group(spark, radius):
    points, targets, p, t = places(spark, random.Random(11), 1500, 400)
    got = {r.pid: (r.tid, round(r.distance_m, 3)) for r in spatial.nearest_within(p, ["pid"], "px", "py", t, "tid", "qx", "qy", radius, "g").collect()}
    best = {pid: min((math.hypot(x - qx, y - qy), tid) for tid, h, qx, qy in targets if h == g) for pid, g, x, y in points}
    assert got == {pid: (tid, round(d, 3)) for pid, (d, tid) in best.items() if d <= radius}


def test_compared_pairs_grow_with_the_points(spark):
    compared = []
    for n in (1000, 4000):
        _, _, p, t = places(spark, random.Random(12), n, n // 2)
        compared.append(spatial.near_pairs(p, ["pid"], "px", "py", t, "tid", "qx", "qy", 2_000_000.0).count())
    assert compared[1] < 8 * compared[0]  # comparing all would take 16 times as many


def test_city_mapping_is_written_with_its_stages(spark, sf001):
    for _ in range(2):
        rows = mapping.hybrid_mapping(spark, sf001).collect()
    stages = {r.join_type: r.n_cells for r in spark.read.parquet(output_path(spark, sf001, "city_mapping_stages")).collect()}
    assert stages == {s: sum(r.join_type == s for r in rows) for s in {r.join_type for r in rows}}
    assert len({r.cell_id for r in rows}) == len(rows) == spark.read.parquet(output_path(spark, sf001, "city_mapping")).count() > 0
