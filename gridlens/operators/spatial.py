"""Distributed spatial joins expressed as equi-joins on generated keys.

Spark has no spatial index, and a join on a geometric predicate alone plans
as a nested-loop join. Every operator here first derives equi-join keys
(latitude bands, coarse bounding-box tiles, metric tiles of the search
radius), lets Spark hash-partition both sides on them, and only then
evaluates the exact predicate on the few candidate pairs:

* ``locate_points``: point in polygon (even-odd rule per ring, parity over
  the rings of a region), strict and boundary-inclusive at once;
* ``ring_distances``: point-to-outline distance within a radius;
* ``nearest_within``: nearest target point within a radius, through a hierarchy of tiles.

All predicates are JVM-side expressions, so the exact tests run inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import geo
from gridlens.session import materialize


def ring_edges(rings: DataFrame, keys: Sequence[str], vertices: str = "vertices") -> DataFrame:
    """One row per edge (keys, x1, y1, x2, y2); open rings are closed implicitly.

    A ring whose last vertex differs from the first gets the closing edge
    last -> first; a closed ring contributes its n-1 listed edges.
    """
    keys = list(keys)
    v = F.col(vertices)
    n = F.size(v)
    closed = (v[n - 1]["x"] == v[0]["x"]) & (v[n - 1]["y"] == v[0]["y"])
    n_edges = F.when(closed, n - 1).otherwise(n)
    staged = rings.where(n >= 2).select(*keys, v.alias("_v"), n.alias("_n"), n_edges.alias("_ne"))
    idx = F.explode(F.sequence(F.lit(0), F.col("_ne") - 1)).alias("_i")
    exploded = staged.select(*keys, "_v", "_n", idx)
    a = F.get(F.col("_v"), F.col("_i"))
    b = F.get(F.col("_v"), F.pmod(F.col("_i") + 1, F.col("_n")))
    return exploded.select(*keys, a["x"].alias("x1"), a["y"].alias("y1"),
                           b["x"].alias("x2"), b["y"].alias("y2"))


def _tile_range(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("int"), F.floor(hi / size).cast("int"))


def locate_points(points: DataFrame, point_keys: Sequence[str], px: str, py: str,
                  edges: DataFrame, ring_key: str, region_keys: Sequence[str],
                  tile_deg: float = 1.0, band_deg: float = 0.25) -> DataFrame:
    """Regions containing each point, in lon/lat degrees.

    ``edges`` holds (region_keys, ring_key, x1, y1, x2, y2). Returns one row per
    (point, region) that contains or touches the point with columns
    ``within`` (inside an odd number of the region's rings and on none of its
    edges) and ``touches`` (inside, or exactly on an edge: collinear and
    between the end points).

    Plan: ring bounding boxes are exploded to ``tile_deg`` tiles and
    equi-joined with the point tiles (candidate point-ring pairs inside the
    box); edges are exploded to the ``band_deg`` latitude bands they span and
    equi-joined with the candidates on (ring, band). Only edges that can
    cross the point's horizontal ray are ever compared.
    """
    point_keys, region_keys = list(point_keys), list(region_keys)
    ring_cols = [*region_keys, ring_key]

    boxes = edges.groupBy(*ring_cols).agg(
        F.least(F.min("x1"), F.min("x2")).alias("_minx"), F.greatest(F.max("x1"), F.max("x2")).alias("_maxx"),
        F.least(F.min("y1"), F.min("y2")).alias("_miny"), F.greatest(F.max("y1"), F.max("y2")).alias("_maxy"))
    box_tiles = boxes.select(
        *ring_cols, "_minx", "_maxx", "_miny", "_maxy",
        F.explode(_tile_range(F.col("_miny"), F.col("_maxy"), tile_deg)).alias("_ty"))
    box_tiles = box_tiles.select(
        "*", F.explode(_tile_range(F.col("_minx"), F.col("_maxx"), tile_deg)).alias("_tx"))

    pts = points.select(*point_keys, F.col(px).alias("_px"), F.col(py).alias("_py"),
                        F.floor(F.col(py) / tile_deg).cast("int").alias("_ty"),
                        F.floor(F.col(px) / tile_deg).cast("int").alias("_tx"))
    cand = (pts.join(box_tiles, ["_ty", "_tx"])
            .where(F.col("_px").between(F.col("_minx"), F.col("_maxx"))
                   & F.col("_py").between(F.col("_miny"), F.col("_maxy")))
            .select(*point_keys, *ring_cols, "_px", "_py",
                    F.floor(F.col("_py") / band_deg).cast("int").alias("_band")))

    banded = edges.select(
        *ring_cols, "x1", "y1", "x2", "y2",
        F.explode(_tile_range(F.least("y1", "y2"), F.greatest("y1", "y2"), band_deg)).alias("_band"))

    pairs = cand.join(banded, [*ring_cols, "_band"])
    x, y = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    spans = (y1 > y) != (y2 > y)
    x_cross = F.when(y2 != y1, (x2 - x1) * (y - y1) / F.when(y2 != y1, y2 - y1) + x1)
    crosses = spans & (x < x_cross)
    on_edge = (((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) == 0) \
        & x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))

    per_ring = pairs.groupBy(*point_keys, *ring_cols).agg(
        (F.count_if(crosses) % 2 == 1).alias("_in_ring"),
        F.bool_or(on_edge).alias("_on_edge"))
    per_region = per_ring.groupBy(*point_keys, *region_keys).agg(
        (F.count_if("_in_ring") % 2 == 1).alias("_inside"),
        F.bool_or("_on_edge").alias("_on_edge"))
    return (per_region
            .select(*point_keys, *region_keys,
                    (F.col("_inside") & ~F.col("_on_edge")).alias("within"),
                    (F.col("_inside") | F.col("_on_edge")).alias("touches"))
            .where(F.col("touches")))


def project_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Edges in lon/lat to EPSG:6933 metres (columns ax, ay, bx, by)."""
    return edges.select(*keys,
                        geo.project_x("x1").alias("ax"), geo.project_y("y1").alias("ay"),
                        geo.project_x("x2").alias("bx"), geo.project_y("y2").alias("by"))


def ring_distances(points: DataFrame, point_keys: Sequence[str], px: str, py: str,
                   proj_edges: DataFrame, target_keys: Sequence[str], radius_m: float) -> DataFrame:
    """Minimum point-to-edge distance per (point, target) where it is <= radius_m.

    Points and edges are in metres. Each edge is exploded to the radius-sized
    tiles its bounding box, grown by the radius, overlaps; each point lands in
    one tile; the equi-join on the tile yields every edge that can lie within
    the radius, and no pair is produced twice.
    """
    point_keys, target_keys = list(point_keys), list(target_keys)
    r = float(radius_m)
    tiles = proj_edges.select(
        *target_keys, "ax", "ay", "bx", "by",
        F.explode(_tile_range(F.least("ax", "bx") - r, F.greatest("ax", "bx") + r, r)).alias("_tx"))
    tiles = tiles.select(
        "*", F.explode(_tile_range(F.least("ay", "by") - r, F.greatest("ay", "by") + r, r)).alias("_ty"))
    pts = points.select(*point_keys, F.col(px).alias("_px"), F.col(py).alias("_py"),
                        F.floor(F.col(px) / r).cast("int").alias("_tx"),
                        F.floor(F.col(py) / r).cast("int").alias("_ty"))
    d = geo.segment_distance(F.col("_px"), F.col("_py"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    return (pts.join(tiles, ["_tx", "_ty"])
            .select(*point_keys, *target_keys, d.alias("distance_m"))
            .where(F.col("distance_m") <= r)
            .groupBy(*point_keys, *target_keys).agg(F.min("distance_m").alias("distance_m")))


def closest(pairs: DataFrame, point_keys: Sequence[str], target_col: str,
            dist_col: str = "distance_m") -> DataFrame:
    """Per point, the target with the smallest distance, ties to the smallest target."""
    point_keys = list(point_keys)
    best = F.min(F.struct(F.col(dist_col).alias("d"), F.col(target_col).alias("t")))
    return (pairs.groupBy(*point_keys).agg(best.alias("_b"))
            .select(*point_keys, F.col("_b.t").alias(target_col), F.col("_b.d").alias(dist_col)))


#: Tiles of the nearest-target search: sides of a radius, then 8 and 64 times smaller.
SPLIT_BITS, DEPTH = 3, 2


def _boxes(rows: DataFrame, side: str, bits: int) -> DataFrame:
    """Occupied tiles of one level with the bounding box of what they hold."""
    x, y = (F.shiftright(f"_{side}{axis}", bits).alias(f"_{side}{axis}") for axis in "ij")
    return rows.groupBy("_g", x, y).agg(F.max("_r").alias(f"_{side}r"), *[
        f(c).alias(f"_{side}{f.__name__}{c}") for c in ("_x", "_y") for f in (F.min, F.max)])


def _promising(pairs: DataFrame) -> DataFrame:
    """Tile pairs that can hold a point and its nearest target within the radius.

    No point is farther from its nearest target than the two farthest corners
    of any pair of its tile, so pairs whose boxes lie farther apart are dropped.
    """
    gap = [F.greatest(F.lit(0.0), F.col(f"_tmin{c}") - F.col(f"_pmax{c}"), F.col(f"_pmin{c}") - F.col(f"_tmax{c}")) for c in ("_x", "_y")]
    span = [F.greatest(F.col(f"_tmax{c}") - F.col(f"_pmin{c}"), F.col(f"_pmax{c}") - F.col(f"_tmin{c}")) for c in ("_x", "_y")]
    reach = F.min(F.hypot(*span)).over(Window.partitionBy("_g", "_pi", "_pj"))
    near = pairs.select("_g", "_pi", "_pj", "_ti", "_tj", F.hypot(*gap).alias("_gap"), F.least(reach, "_pr").alias("_reach"))
    return near.where(F.col("_gap") <= F.col("_reach") * (1 + 1e-9)).drop("_gap", "_reach")


def near_pairs(points: DataFrame, point_keys: Sequence[str], px: str, py: str,
               targets: DataFrame, target_col: str, tx: str, ty: str,
               radius: Column | float, group_col: str | None = None) -> DataFrame:
    """(point_keys, target_col, distance_m) within the radius, the nearest target of every point among them.

    Tiles of points meet tiles of targets, first with sides of the radius, then
    with finer ones inside the pairs that are left. Only points and targets of
    the last promising tiles are compared one by one, so the number of compared
    pairs grows with the points, not with points times targets.
    """
    rad = radius if isinstance(radius, Column) else F.lit(float(radius))
    group = F.col(group_col) if group_col else F.lit("")

    def placed(df: DataFrame, keys: list[Column], x: str, y: str, side: str) -> DataFrame:
        leaf = rad / (1 << SPLIT_BITS * DEPTH)
        tile = [F.floor(F.col(c) / leaf).cast("long").alias(f"_{side}{axis}") for c, axis in ((x, "i"), (y, "j"))]
        return materialize(df.select(*keys, group.alias("_g"), F.col(x).alias("_x"), F.col(y).alias("_y"), rad.alias("_r"), *tile))

    pts = placed(points, [F.col(c) for c in point_keys], px, py, "p")
    tgt = placed(targets, [F.col(target_col).alias("_tid")], tx, ty, "t")
    bits = SPLIT_BITS * DEPTH
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    beside = _boxes(tgt, "t", bits).select("*", around.alias("_d")).select(
        "*", (F.col("_ti") + F.col("_d.i")).alias("_pi"), (F.col("_tj") + F.col("_d.j")).alias("_pj"))
    pairs = _promising(_boxes(pts, "p", bits).join(beside, ["_g", "_pi", "_pj"]))
    while bits:
        bits -= SPLIT_BITS
        for side in "pt":
            coarse = [F.col(f"_{side}{axis}").alias(f"_{side}{axis}0") for axis in "ij"]
            pairs = pairs.select(*[c for c in pairs.columns if c not in (f"_{side}i", f"_{side}j")], *coarse)
            inner = _boxes(tgt if side == "t" else pts, side, bits).withColumns(
                {f"_{side}{axis}0": F.shiftright(f"_{side}{axis}", SPLIT_BITS) for axis in "ij"})
            pairs = pairs.join(inner, ["_g", f"_{side}i0", f"_{side}j0"]).drop(f"_{side}i0", f"_{side}j0")
        pairs = _promising(pairs)
    found = pts.withColumnsRenamed({"_x": "_px", "_y": "_py"}).join(pairs, ["_g", "_pi", "_pj"]).join(tgt.drop("_r"), ["_g", "_ti", "_tj"])
    d = geo.distance(F.col("_px"), F.col("_py"), F.col("_x"), F.col("_y"))
    return found.select(*point_keys, F.col("_tid").alias(target_col), d.alias("distance_m"), "_r").where(F.col("distance_m") <= F.col("_r")).drop("_r")


def nearest_within(points: DataFrame, point_keys: Sequence[str], px: str, py: str,
                   targets: DataFrame, target_col: str, tx: str, ty: str,
                   radius: Column | float, group_col: str | None = None) -> DataFrame:
    """Nearest target within ``radius`` metres per point (ties to the smallest target id).

    ``radius`` may be a column present on both sides, with one value per group
    (e.g. per country); ``group_col`` restricts matches to equal groups.
    """
    return closest(near_pairs(points, point_keys, px, py, targets, target_col, tx, ty, radius, group_col), point_keys, target_col)
