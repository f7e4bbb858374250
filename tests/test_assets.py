"""Asset totals, clusters and surroundings against brute force on points that the tests make up."""

from __future__ import annotations

import math
import random

import pytest

from gridlens.operators import surroundings
from gridlens.operators.clusters import density_clusters
from gridlens.plans import assets


def brute_clusters(points: dict[int, tuple[float, float]], radius: float, least: int) -> dict[int, int]:
    near = {p: [q for q in points if math.dist(points[p], points[q]) <= radius] for p in points}
    cores = {p for p in points if len(near[p]) >= least}
    cluster: dict[int, int] = {}
    for start in sorted(cores):
        todo = [start] if start not in cluster else []
        while todo:
            p = todo.pop()
            if p not in cluster:
                cluster[p] = start
                todo += [q for q in near[p] if q in cores]
    for p in set(points) - cores:
        if found := [(math.dist(points[p], points[q]), q) for q in near[p] if q in cores]:
            cluster[p] = cluster[min(found)[1]]
    return cluster


@pytest.mark.parametrize("spread", [300.0, 700.0, 1500.0])
def test_clusters_equal_brute_force(spark, spread):
    rnd = random.Random(spread)
    groups = {}
    for group in ("a", "b"):
        centres = [(rnd.uniform(-spread, spread), rnd.uniform(-spread, spread)) for _ in range(12)]
        spots = [(rnd.gauss(x, 25), rnd.gauss(y, 25)) for x, y in centres for _ in range(12)]
        spots += [(rnd.uniform(-spread, spread), rnd.uniform(-spread, spread)) for _ in range(80)]
        spots += [spots[0]] * 5 + [(5000.0, 0.0), (5100.0, 0.0), (5200.0, 0.0), (5300.0, 0.0)]  # one position; a chain of four
        groups[group] = dict(zip(rnd.sample(range(1000), len(spots)), spots))
    rows = [(g, k, x, y) for g, pts in groups.items() for k, (x, y) in pts.items()]
    df = spark.createDataFrame(rows, "g string, k long, x double, y double")
    got = {(r.g, r.k): r.cluster_id for r in density_clusters(df, ["g"], "k", "x", "y", 100.0, 5).collect()}
    assert got == {(g, k): c for g, pts in groups.items() for k, c in brute_clusters(pts, 100.0, 5).items()}


def test_dense_tiles_link_only_within_the_radius(spark):
    """Two crowds whose closest points are just within, or just beyond, the radius."""
    for gap, clusters in ((99.99, 1), (100.01, 2)):
        rows = [(1, k, 60.0 - k, 0.0) for k in range(20)] + [(1, 100 + k, 60.0 + gap + k, 0.0) for k in range(20)]
        found = density_clusters(spark.createDataFrame(rows, "g int, k long, x double, y double"), ["g"], "k", "x", "y", 100.0, 20)
        assert found.select("cluster_id").distinct().count() == clusters


def test_surroundings_equal_brute_force(spark):
    rnd = random.Random(3)
    cities = [(k, rnd.uniform(0, 3000), rnd.uniform(0, 3000)) for k in range(20)]
    cities.append((99, *cities[0][1:]))
    spots = [(k, rnd.choice((2021, 2022)), float(rnd.randrange(50)), rnd.uniform(0, 3000), rnd.gauss(1500, 300)) for k in range(800)]
    got = {(r.city_key, r.year): (r.n_assets, r.emissions_tonnes, r.top_assets) for r in assets.emissions_around(
        spark.createDataFrame(cities, "city_key long, x double, y double"),
        spark.createDataFrame(spots, "asset_id long, year int, tonnes double, x double, y double"), 500.0, 60.0).collect()}
    want = {}
    for city, x, y in cities:
        for year in (2021, 2022):
            near = [(-t, k) for k, yr, t, ax, ay in spots if yr == year and math.dist((x, y), (ax, ay)) <= 500]
            if near:
                want[city, year] = (len(near), -sum(t for t, _ in near), [k for _, k in sorted(near)[:10]])
    assert got == want


def test_surroundings_of_split_regions(spark, monkeypatch):
    """Crowded regions are split into parts, and leaders of equal tonnes are told apart by their number."""
    monkeypatch.setattr(surroundings, "PART_POINTS", 40)
    monkeypatch.setattr(surroundings, "PART_CENTRES", 3)
    test_surroundings_equal_brute_force(spark)


def test_surroundings_move_few_rows(spark):
    """Close pairs of cities and assets are summed where they are found, never passed on or stored."""
    cities = spark.range(200).selectExpr("id AS city_key", "double(id) AS x", "0D AS y")
    spots = spark.range(2000).selectExpr("id AS asset_id", "2022 AS year", "1D AS tonnes", "400D + id / 10 AS x", "0D AS y")
    found = assets.emissions_around(cities, spots, 500.0, 60.0)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Scan parquet" not in plan
    assert {r.city_key: r.n_assets for r in found.collect()} == {c: min(2000, 1001 + 10 * c) for c in range(200)}


def test_last_report_of_a_year_counts(spark):
    reports = [[(2021, 1.0), (2022, 5.0), (2021, 2.0)], [(2021, 1.0), (2021, None)], [(2022, float("nan"))], [], [(None, 3.0), (2023, 0.0)]]
    df = spark.createDataFrame(list(enumerate(reports)), "asset_id long, reports array<struct<year:int,tonnes:double>>")
    assert {tuple(r) for r in assets.yearly_reports(df).collect()} == {(0, 2022, 5.0), (0, 2021, 2.0), (4, 2023, 0.0)}
