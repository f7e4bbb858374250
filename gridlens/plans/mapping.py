"""Mapping emitting cells to cities and regions.

City mapping is a cascade over the cells still unmapped after each stage:

1. buffered outline match: inside a city outline, or within ``buffer_m`` of it;
2. density-adaptive nearest centroid: each country searches its own cities
   with radii chosen by how many cities it has; a country whose cells found
   nothing at the first radius retries all of its cells at the second;
   cells of unknown countries, or of countries without cities, search all
   cities with the pool radii;
3. same-country nearest centroid within ``fill_m``.

Region mapping (admin-1, country) is the boundary-inclusive containment,
else the nearest outline within ``nearest_m``.

Every stage is an equi-join on spatial keys (see ``operators.spatial``); no
stage compares all cells with all cities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import geo
from gridlens.operators import spatial
from gridlens.plans import grid as gridplans
from gridlens.plans import regions
from gridlens.session import materialize, output_path
from gridlens.sources import tables


@dataclass(frozen=True)
class CityCascade:
    """Radii of the city cascade (metres). Country density bands: n >= dense_n, n >= mid_n, else sparse."""
    buffer_m: float = 30_000.0
    dense_n: int = 200
    mid_n: int = 50
    dense: tuple[float, float] = (100_000.0, 300_000.0)
    mid: tuple[float, float] = (150_000.0, 450_000.0)
    sparse: tuple[float, float] = (200_000.0, 800_000.0)
    pool: tuple[float, float] = (150_000.0, 600_000.0)
    fill_m: float = 2_000_000.0


BASE_CASCADE = CityCascade()
EXPANDED_CASCADE = CityCascade(buffer_m=40_000.0, dense=(150_000.0, 450_000.0), mid=(225_000.0, 675_000.0),
                               sparse=(300_000.0, 1_000_000.0), pool=(250_000.0, 900_000.0))

NEAREST_REGION_M = 250_000.0
NEAREST_POINT_M = 150_000.0


def projected_cells(cells: DataFrame) -> DataFrame:
    """Cells with EPSG:6933 coordinates (px, py)."""
    return cells.withColumn("px", geo.project_x("lon")).withColumn("py", geo.project_y("lat"))


def city_outline_edges(cities: DataFrame) -> DataFrame:
    with_outline = cities.where(F.col("outline").isNotNull()).select(
        "city_key", F.col("city_key").alias("ring"), F.col("outline").alias("vertices"))
    return spatial.ring_edges(with_outline, ["city_key", "ring"])


def buffer_matches(cells: DataFrame, cities: DataFrame, buffer_m: float) -> DataFrame:
    """Per cell: closest city outline with distance <= buffer_m (0 inside or on it)."""
    edges = city_outline_edges(cities)
    inside = (spatial.locate_points(cells, ["cell_id"], "lon", "lat", edges, "ring", ["city_key"])
              .select("cell_id", "city_key", F.lit(0.0).alias("distance_m")))
    near = spatial.ring_distances(projected_cells(cells), ["cell_id"], "px", "py",
                                  spatial.project_edges(edges, ["city_key"]), ["city_key"], buffer_m)
    return spatial.closest(inside.unionByName(near), ["cell_id"], "city_key")


def cell_countries(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """cell_id -> iso3 of its country region (boundary inclusive); '' when unknown."""
    hits = regions.first_hit(regions.locate_in_layers(cells, "cell_id", "lon", "lat", shapes),
                             "cell_id", "touches").where(F.col("layer") == "country")
    dims = regions.region_dimension(shapes).where(F.col("layer") == "country").select("region_id", "iso3")
    with_iso = hits.join(dims, "region_id").select("cell_id", "iso3")
    return cells.join(with_iso, "cell_id", "left").select(
        "cell_id", F.coalesce(F.col("iso3"), F.lit("")).alias("iso3"))


def city_points(cities: DataFrame, shapes: DataFrame) -> DataFrame:
    """Cities with projected centroid and their country (iso3 from enrichment)."""
    enriched = regions.city_enrichment(cities, shapes).select("city_key", "iso3")
    return cities.select("city_key", "lat", "lon").join(enriched, "city_key").select(
        "city_key", "iso3", geo.project_x("lon").alias("qx"), geo.project_y("lat").alias("qy"))


def nearest_cities(cells: DataFrame, cities: DataFrame, radius_m: float) -> DataFrame:
    pts = projected_cells(cells)
    tg = cities.select("city_key", geo.project_x("lon").alias("qx"), geo.project_y("lat").alias("qy"))
    return spatial.nearest_within(pts, ["cell_id"], "px", "py", tg, "city_key", "qx", "qy", radius_m)


def adaptive_nearest(cells: DataFrame, cities: DataFrame, shapes: DataFrame,
                     cascade: CityCascade = BASE_CASCADE, cell_iso: DataFrame | None = None,
                     city_pts: DataFrame | None = None) -> DataFrame:
    """Density-adaptive nearest city for ``cells`` (cell_id, lat, lon).

    Search pool per cell: its country's cities when that country has cities,
    else all cities. Group for the retry rule: the cell's country ('' when
    unknown). Returns (cell_id, city_key, distance_m, radius_km).
    """
    cpts = city_pts if city_pts is not None else materialize(city_points(cities, shapes))
    counts = cpts.where(F.col("iso3") != "").groupBy("iso3").agg(F.count(F.lit(1)).alias("_n"))

    def radius(n_col: F.Column, which: int) -> F.Column:
        return (F.when(n_col >= cascade.dense_n, F.lit(cascade.dense[which]))
                .when(n_col >= cascade.mid_n, F.lit(cascade.mid[which]))
                .otherwise(F.lit(cascade.sparse[which])))

    cc = cell_iso if cell_iso is not None else cell_countries(cells, shapes)
    pts = materialize(projected_cells(cells).join(cc, "cell_id")
           .join(counts, "iso3", "left")
           .select("cell_id", "px", "py", F.col("iso3").alias("_grp"),
                   F.when(F.col("_n").isNotNull(), F.col("iso3")).otherwise(F.lit("*")).alias("_pool"),
                   F.when(F.col("_n").isNotNull(), radius(F.col("_n"), 0)).otherwise(F.lit(cascade.pool[0])).alias("_r1"),
                   F.when(F.col("_n").isNotNull(), radius(F.col("_n"), 1)).otherwise(F.lit(cascade.pool[1])).alias("_r2")))
    own = (cpts.where(F.col("iso3") != "").join(counts, "iso3")
           .select("city_key", "qx", "qy", F.col("iso3").alias("_pool"),
                   radius(F.col("_n"), 0).alias("_r1"), radius(F.col("_n"), 1).alias("_r2")))
    everyone = cpts.select("city_key", "qx", "qy", F.lit("*").alias("_pool"),
                           F.lit(cascade.pool[0]).alias("_r1"), F.lit(cascade.pool[1]).alias("_r2"))
    targets = own.unionByName(everyone)

    first = spatial.nearest_within(pts, ["cell_id"], "px", "py", targets, "city_key", "qx", "qy",
                                   F.col("_r1"), group_col="_pool")
    first = materialize(first.join(pts.select("cell_id", "_grp", "_r1"), "cell_id"))
    found_groups = first.select("_grp").distinct()
    retry = pts.join(found_groups, "_grp", "left_anti")
    second = spatial.nearest_within(retry, ["cell_id"], "px", "py", targets, "city_key", "qx", "qy",
                                    F.col("_r2"), group_col="_pool")
    second = second.join(retry.select("cell_id", "_r2"), "cell_id")
    return (first.select("cell_id", "city_key", "distance_m", (F.col("_r1") / 1000).cast("int").alias("radius_km"))
            .unionByName(second.select("cell_id", "city_key", "distance_m",
                                       (F.col("_r2") / 1000).cast("int").alias("radius_km"))))


def same_country_fill(cells: DataFrame, cities: DataFrame, shapes: DataFrame,
                      fill_m: float = BASE_CASCADE.fill_m, cell_iso: DataFrame | None = None,
                      city_pts: DataFrame | None = None) -> DataFrame:
    """Nearest city of the cell's own country within ``fill_m``."""
    cc = (cell_iso if cell_iso is not None else cell_countries(cells, shapes)).where(F.col("iso3") != "")
    pts = projected_cells(cells).join(cc, "cell_id")
    tg = (city_pts if city_pts is not None else city_points(cities, shapes)).where(F.col("iso3") != "")
    return spatial.nearest_within(pts, ["cell_id"], "px", "py", tg, "city_key", "qx", "qy",
                                  fill_m, group_col="iso3")


def city_cascade(cells: DataFrame, cities: DataFrame, shapes: DataFrame,
                 cascade: CityCascade = BASE_CASCADE) -> DataFrame:
    """(cell_id, city_key, join_type, distance_m): buffer, then adaptive nearest, then fill."""
    cells = materialize(cells)
    cell_iso = materialize(cell_countries(cells, shapes))
    city_pts = materialize(city_points(cities, shapes))
    stage1 = materialize(buffer_matches(cells, cities, cascade.buffer_m).withColumn("join_type", F.lit("buffer")))
    rest1 = cells.join(stage1.select("cell_id"), "cell_id", "left_anti")
    stage2 = materialize(adaptive_nearest(rest1, cities, shapes, cascade, cell_iso, city_pts).drop("radius_km")
                         .withColumn("join_type", F.lit("nearest")))
    rest2 = rest1.join(stage2.select("cell_id"), "cell_id", "left_anti")
    stage3 = (same_country_fill(rest2, cities, shapes, cascade.fill_m, cell_iso, city_pts)
              .withColumn("join_type", F.lit("voronoi")))
    cols = ["cell_id", "city_key", "join_type", "distance_m"]
    return stage1.select(*cols).unionByName(stage2.select(*cols)).unionByName(stage3.select(*cols))


def stage_counts(mapping: DataFrame) -> DataFrame:
    """Matched cells per cascade stage."""
    return mapping.groupBy("join_type").agg(F.count(F.lit(1)).alias("n_cells"))


def nearest_regions(cells: DataFrame, shapes: DataFrame, layer: str,
                    radius_m: float = NEAREST_REGION_M) -> DataFrame:
    """Nearest region outline of ``layer`` within radius_m (ties to the smallest region_id)."""
    edges = regions.region_edges(shapes).where(F.col("layer") == layer)
    pedges = spatial.project_edges(edges, ["region_id"])
    pairs = spatial.ring_distances(projected_cells(cells), ["cell_id"], "px", "py", pedges, ["region_id"], radius_m)
    return spatial.closest(pairs, ["cell_id"], "region_id")


def region_mapping(cells: DataFrame, shapes: DataFrame, layer: str,
                   radius_m: float = NEAREST_REGION_M) -> DataFrame:
    """(cell_id, region_id, join_type, distance_m): containment, else nearest outline."""
    hits = regions.first_hit(regions.locate_in_layers(cells, "cell_id", "lon", "lat", shapes),
                             "cell_id", "touches").where(F.col("layer") == layer)
    inside = hits.select("cell_id", "region_id", F.lit("intersects").alias("join_type"),
                         F.lit(0.0).alias("distance_m"))
    misses = cells.join(inside.select("cell_id"), "cell_id", "left_anti")
    near = nearest_regions(misses, shapes, layer, radius_m).select(
        "cell_id", "region_id", F.lit("nearest").alias("join_type"), "distance_m")
    return inside.unionByName(near)


def persist_mapping(mapping: DataFrame, path: str | None = None) -> DataFrame:
    """Persist a mapping table: as Parquet at ``path`` (overwrite), else as a checkpoint.

    Either way later jobs read the stored copy instead of re-running the
    spatial joins.
    """
    if path is None:
        return materialize(mapping)
    mapping.write.mode("overwrite").parquet(path)
    return mapping.sparkSession.read.parquet(path)


# ---- jobs ------------------------------------------------------------------

def _emitting_cells(spark: SparkSession, base: str) -> DataFrame:
    return gridplans.nonzero_cells_of(tables.emission_grid(spark, base)).select("cell_id", "lat", "lon")


def nearest_point(spark: SparkSession, base: str) -> DataFrame:
    """Nearest city centroid within 150 km of each emitting cell."""
    return nearest_cities(_emitting_cells(spark, base), tables.city_places(spark, base), NEAREST_POINT_M)


def nearest_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Nearest admin-1 outline within 250 km for emitting cells outside every admin-1."""
    shapes = tables.region_shapes(spark, base)
    cells = _emitting_cells(spark, base)
    hits = regions.first_hit(regions.locate_in_layers(cells, "cell_id", "lon", "lat", shapes),
                             "cell_id", "touches").where(F.col("layer") == "admin1")
    misses = cells.join(hits.select("cell_id"), "cell_id", "left_anti")
    return nearest_regions(misses, shapes, "admin1").withColumn("join_type", F.lit("nearest"))


def buffer_match(spark: SparkSession, base: str) -> DataFrame:
    """Emitting cells within 30 km of (or inside) a city outline."""
    return buffer_matches(_emitting_cells(spark, base), tables.city_places(spark, base), BASE_CASCADE.buffer_m)


def nearest_adaptive(spark: SparkSession, base: str) -> DataFrame:
    """Density-adaptive nearest-city search over all emitting cells."""
    return adaptive_nearest(_emitting_cells(spark, base), tables.city_places(spark, base),
                            tables.region_shapes(spark, base))


def voronoi_fill(spark: SparkSession, base: str) -> DataFrame:
    """Nearest same-country city within 2000 km for emitting cells of a known country."""
    return same_country_fill(_emitting_cells(spark, base), tables.city_places(spark, base),
                             tables.region_shapes(spark, base))


def hybrid_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Cell -> city cascade with provenance (buffer, nearest, voronoi); the mapping and its cells per stage are written as tables."""
    mapping = city_cascade(_emitting_cells(spark, base), tables.city_places(spark, base),
                           tables.region_shapes(spark, base))
    kept = persist_mapping(mapping, output_path(spark, base, "city_mapping"))
    persist_mapping(stage_counts(kept), output_path(spark, base, "city_mapping_stages"))
    return kept
