"""Density clusters of points in the plane, for groups of any size.

Points are dealt to square tiles whose diagonal is just under the radius. All
points of a tile with enough points are therefore cores of one cluster, and
clusters are chains of neighbouring tiles. Only points of sparse tiles need
their neighbours counted; what links tiles is a table whose size depends on the
area covered, not on the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import geo
from gridlens.session import materialize

#: Tiles per radius; two points of one tile are closer than the radius.
TILES_PER_RADIUS = 1.4143
#: A tile's points are represented by at most this many squared when tiles are compared.
REPRESENTED = 4


def tile_components(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest first_id reachable over the links of one group's tiles (tile, other, first_id)."""
    parent: dict[str, str] = {tile: tile for tile in links["tile"]}
    first = dict(zip(links["tile"], links["first_id"]))

    def root(tile: str) -> str:
        while parent[tile] != tile:
            parent[tile] = tile = parent[parent[tile]]
        return tile

    for tile, other in zip(links["tile"], links["other"]):
        a, b = root(tile), root(other)
        if a != b:
            low, high = (a, b) if first[a] < first[b] else (b, a)
            parent[high] = low
    tiles = list(parent)
    return pd.DataFrame({"tile": tiles, "cluster_id": [first[root(t)] for t in tiles]})


def _near(radius: float) -> Column:
    return geo.distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy")) <= radius


def _around(points: DataFrame) -> DataFrame:
    """Each point once for every tile that may hold a point within the radius."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    return (points.select("*", F.explode(steps).alias("_dx")).select("*", F.explode(steps).alias("_dy"))
            .withColumns({"tx": F.col("tx") + F.col("_dx"), "ty": F.col("ty") + F.col("_dy")}).drop("_dx", "_dy"))


def density_clusters(points: DataFrame, by: Sequence[str], point_id: str, x: str, y: str, radius: float,
                     min_points: int) -> DataFrame:
    """Per clustered point: the `by` columns, point_id and cluster_id, the smallest id of the cluster's cores.

    A core has at least min_points points of its group within radius (inclusive),
    itself counted; min_points is 2 or more. Cores within radius of each other
    share a cluster. Another point within radius of a core belongs to the
    cluster of its nearest core (ties: smallest id); the rest are left out.
    point_id is a whole number, unique in its group; `by` columns aren't null.
    """
    by, side = list(by), radius / TILES_PER_RADIUS
    tile = [*by, "tx", "ty"]
    pts = points.select(*by, F.col(point_id).cast("long").alias("pid"), F.col(x).alias("x"), F.col(y).alias("y"),
                        F.floor(F.col(x) / side).alias("tx"), F.floor(F.col(y) / side).alias("ty"))
    pts = materialize(pts)
    full = pts.groupBy(*tile).count().where(F.col("count") >= min_points).select(*tile)
    sparse = pts.join(full, tile, "left_anti")
    others = pts.select(*tile, F.col("x").alias("qx"), F.col("y").alias("qy"))
    counted = (_around(sparse).join(others, tile).where(_near(radius)).groupBy(*by, "pid").count()
               .where(F.col("count") >= min_points).select(*by, "pid"))
    cores = materialize(pts.join(full, tile, "left_semi").unionByName(sparse.join(counted, [*by, "pid"], "left_semi").select(pts.columns)))

    name = F.concat_ws(":", "tx", "ty")
    first = cores.groupBy(*tile).agg(F.min("pid").alias("first_id"), *[f(c).alias(n) for n, f, c in (
        ("x0", F.min, "x"), ("x1", F.max, "x"), ("y0", F.min, "y"), ("y1", F.max, "y"))])
    tiles = materialize(first.withColumn("tile", name))
    pairs = _around(tiles.select(*tile, "tile", "x0", "x1", "y0", "y1")).join(
        tiles.select(*tile, *[F.col(c).alias(f"other_{c}") for c in ("tile", "x0", "x1", "y0", "y1")]), tile).where("tile < other_tile")
    pairs = materialize(pairs.withColumnRenamed("other_tile", "other").drop("tx", "ty"))

    # A few points of each tile link nearly all pairs of tiles that are linked at all.
    cell = [F.floor(F.col(c) / (side / REPRESENTED)).alias(f"c{c}") for c in ("x", "y")]
    few = cores.groupBy(*by, name.alias("tile"), *cell).agg(F.min(F.struct("x", "y")).alias("p")).select(*by, "tile", "p.x", "p.y")

    def linked(candidates: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*by, F.col("tile").alias("other"), F.col("x").alias("qx"), F.col("y").alias("qy"))
        return candidates.join(left, [*by, "tile"]).join(right, [*by, "other"]).where(_near(radius)).select(*by, "tile", "other").distinct()

    easy = materialize(linked(pairs.select(*by, "tile", "other"), few, few))
    # For the rest, only points that are within the radius of the other tile's bounds can link.
    rest = pairs.join(easy, [*by, "tile", "other"], "left_anti")
    named = cores.select(*by, name.alias("tile"), "x", "y")

    def reach(own: str, bounds: str) -> DataFrame:
        gap = [F.greatest(F.col(f"{bounds}{c}0") - F.col(c), F.col(c) - F.col(f"{bounds}{c}1"), F.lit(0.0)) for c in ("x", "y")]
        return (rest.join(named.withColumnRenamed("tile", own), [*by, own]).where(F.sqrt(gap[0] * gap[0] + gap[1] * gap[1]) <= radius * (1 + 1e-9))
                .select(*by, "tile", "other", "x", "y").distinct())

    left, right = reach("tile", "other_"), reach("other", "").withColumnsRenamed({"x": "qx", "y": "qy"})
    hard = left.join(right, [*by, "tile", "other"]).where(_near(radius)).select(*by, "tile", "other").distinct()

    links = easy.unionByName(hard)
    both = links.unionByName(links.select(*by, F.col("other").alias("tile"), F.col("tile").alias("other")))
    graph = tiles.select(*by, "tile", "first_id").join(both, [*by, "tile"], "left").withColumn("other", F.coalesce("other", "tile"))
    fields = {f.name: f.dataType.simpleString() for f in graph.schema.fields}

    def components(group: pd.DataFrame) -> pd.DataFrame:
        found = tile_components(group)
        for position, column in enumerate(by):
            found.insert(position, column, group[column].iloc[0])
        return found

    schema = ", ".join([*(f"`{c}` {fields[c]}" for c in by), "tile string", "cluster_id long"])
    clusters = materialize(graph.groupBy(*by).applyInPandas(components, schema))

    members = cores.withColumn("tile", name).join(clusters, [*by, "tile"])
    core_rows = members.select(*by, "pid", "cluster_id")
    loose = _around(sparse.join(core_rows, [*by, "pid"], "left_anti").select(pts.columns))
    targets = members.select(*tile, F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("pid").alias("core"), "cluster_id")
    nearest = F.min(F.struct(geo.distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy")).alias("d"), "core", "cluster_id")).alias("n")
    border = loose.join(targets, tile).where(_near(radius)).groupBy(*by, "pid").agg(nearest).select(*by, "pid", "n.cluster_id")
    return core_rows.unionByName(border).withColumnRenamed("pid", point_id)
