"""Totals and leaders of the points within a radius of many centres.

Two crowded tables have far more close pairs than rows, so pairs are never
rows here. Points are dealt out once, by square regions. A centre goes to the
few regions that its circle touches and gets one row per year from each:
tiles inside the circle count as a whole, and only points of tiles on its edge
are compared with the centre. A crowded region is split into parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Side of a region in tiles, and the most points and centres (on average) that one part of it holds.
REGION_TILES, PART_POINTS, PART_CENTRES = 16, 500_000, 20_000
PARTIAL = "centre long, year int, n long, total double, top array<struct<minus:double,id:long>>"


def ragged(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers starts[k] to starts[k] + sizes[k] - 1 for every k, in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Tiles:
    """Points (id, year, value, x, y) by tile, with the sums and the k leaders of each tile and year.

    Points are numbered by year, then from the largest value down, so the
    smallest numbers of a year are its leaders.
    """

    def __init__(self, points: pa.Table, tile: float, k: int):
        ids, years, values, x, y = (points[c].to_numpy() for c in ("id", "year", "value", "x", "y"))
        order = np.lexsort((ids, -values, years))
        self.ids, self.values, self.x, self.y, self.k = ids[order], values[order], x[order], y[order], k
        self.years, self.year = np.unique(years[order], return_inverse=True)
        column, row = (np.floor(c / tile).astype(np.int64) for c in (self.x, self.y))
        height = row.max() - row.min() + 1
        code, of_tile = np.unique((column - column.min()) * height + row - row.min(), return_inverse=True)
        self.left, self.bottom = (code // height + column.min()) * tile, (code % height + row.min()) * tile
        self.tile = tile
        shape = len(code), len(self.years)
        cell = of_tile * shape[1] + self.year
        in_cell = np.bincount(cell, minlength=shape[0] * shape[1])
        self.n, self.total = in_cell.reshape(shape), np.bincount(cell, self.values, len(in_cell)).reshape(shape)
        self.points = np.argsort(of_tile, kind="stable")
        self.leaders = self.points[np.arange(len(cell)) - np.repeat(np.cumsum(in_cell) - in_cell, in_cell) < k]
        self.size, self.leading = self.n.sum(axis=1), np.minimum(self.n, k).sum(axis=1)
        self.start, self.first_leader = (np.cumsum(s) - s for s in (self.size, self.leading))

    def around(self, x: float, y: float, radius: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Per year: number and sum of the points within radius, and the numbers of the k leading ones."""
        (near_x, far_x), (near_y, far_y) = ((np.maximum(np.maximum(low - c, c - low - self.tile), 0), np.maximum(np.abs(c - low), np.abs(c - low - self.tile)))
                                            for c, low in ((x, self.left), (y, self.bottom)))
        inside = np.sqrt(far_x * far_x + far_y * far_y) < radius - 1
        edge = ~inside & (np.sqrt(near_x * near_x + near_y * near_y) < radius + 1)
        single = self.points[ragged(self.size[edge], self.start[edge])]
        dx, dy = self.x[single] - x, self.y[single] - y
        single = single[np.sqrt(dx * dx + dy * dy) <= radius]
        year = self.year[single]
        n = self.n[inside].sum(axis=0) + np.bincount(year, minlength=len(self.years))
        total = self.total[inside].sum(axis=0) + np.bincount(year, self.values[single], len(self.years))
        best = np.sort(np.concatenate([self.leaders[ragged(self.leading[inside], self.first_leader[inside])], single]))
        ends = np.searchsorted(self.year[best], np.arange(len(self.years) + 1))
        return n, total, [best[a:min(b, a + self.k)] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def totals_around(centres: DataFrame, points: DataFrame, radius: float, tile: float, k: int) -> DataFrame:
    """(centre, year, n, total, top) of the points (id, year, value, x, y) within radius of each centre (centre, x, y).

    top has the ids of the k largest values, largest first, ties by smaller id.
    Centres without a point are absent.
    """
    side = REGION_TILES * tile
    names = [f.split()[0] for f in PARTIAL.split(", ")]

    def region(c: str) -> F.Column:
        return F.floor(F.col(c) / side)

    def touched(c: str) -> F.Column:
        return F.explode(F.sequence(F.floor((F.col(c) - radius) / side), F.floor((F.col(c) + radius) / side)))

    placed = points.select("id", "year", "value", "x", "y", region("x").alias("rx"), region("y").alias("ry")).where(~F.isnan(F.col("x") + F.col("y")))
    circles = centres.select("centre", "x", "y", touched("x").alias("rx")).select("*", touched("y").alias("ry"))

    def parts(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("rx", "ry").agg(F.ceil(F.count(F.lit(1)) / most).alias(name))

    # One row per region, of which the map has a fixed number.
    split = F.broadcast(parts(placed, PART_POINTS, "_p").join(parts(circles, PART_CENTRES, "_c"), ["rx", "ry"]))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one of its own parts, once for every part of the other side."""
        return (df.join(split, ["rx", "ry"]).withColumn(f"{own}_part", F.pmod(F.xxhash64(key), own))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .drop("_p", "_c").groupBy("rx", "ry", "_p_part", "_c_part"))

    def sums(points: pa.Table, centres: pa.Table) -> pa.Table:
        keys, years, counts, totals, tops = [], [], [], [], []
        if len(points):
            tiles = Tiles(points, tile, k)
            for key, x, y in zip(*(centres[c].to_pylist() for c in ("centre", "x", "y"))):
                n, total, top = tiles.around(x, y, radius)
                for i in np.flatnonzero(n).tolist():
                    keys.append(key), years.append(tiles.years[i]), counts.append(n[i]), totals.append(total[i]), tops.append(top[i])
        best = np.concatenate(tops) if tops else np.zeros(0, np.int64)
        leaders = pa.StructArray.from_arrays([-tiles.values[best], tiles.ids[best]] if tops else [pa.array([], pa.float64()), pa.array([], pa.int64())], ["minus", "id"])
        return pa.table([pa.array(keys, pa.int64()), pa.array(years, pa.int32()), pa.array(counts, pa.int64()), pa.array(totals, pa.float64()),
                         pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, tops)]), pa.int32()), leaders)], names)

    partial = dealt(placed, "id", "_p", "_c").cogroup(dealt(circles, "centre", "_c", "_p")).applyInArrow(sums, PARTIAL)
    top = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)["id"]
    return partial.groupBy("centre", "year").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), top.alias("top"))
