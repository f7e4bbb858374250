"""Region outlines: stable ids, point-in-polygon per layer, city enrichment.

Regions are identified by (layer, region_id): a country by its code (or iso3
when the code is missing), an admin-1 region by its code, or by
``name|ISO3`` when the code is missing. A region may have several rings
(islands); containment is the even-odd rule over all of its rings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import geo, ids, labels
from gridlens.operators import spatial
from gridlens.plans import grid as gridplans
from gridlens.session import materialize, output_path
from gridlens.sources import tables

LAYERS = ("country", "admin1")


def region_id_expr() -> F.Column:
    code = labels.strip_blanks("geo_code")
    iso = labels.strip_blanks("iso3")
    admin1_fallback = F.concat(labels.clean("geo_name"), F.lit("|"),
                               F.coalesce(F.upper(iso), F.lit("UNK")))
    return (F.when(F.col("layer") == "country", F.coalesce(code, iso))
            .otherwise(F.coalesce(code, admin1_fallback)))


def shapes_with_ids(shapes: DataFrame) -> DataFrame:
    """Shape rings with their region_id."""
    return shapes.withColumn("region_id", region_id_expr())


def region_dimension(shapes: DataFrame) -> DataFrame:
    """One row per (layer, region_id) with clean labels and ring count."""
    s = shapes_with_ids(shapes)
    return s.groupBy("layer", "region_id").agg(
        F.min(labels.unknown_if_missing("geo_name")).alias("geo_name"),
        F.min(labels.unknown_if_missing("country_name")).alias("country_name"),
        F.coalesce(F.max(F.when(labels.iso_code("iso3") != "", labels.iso_code("iso3"))), F.lit("")).alias("iso3"),
        F.count(F.lit(1)).alias("n_rings"))


def region_edges(shapes: DataFrame) -> DataFrame:
    """Edges of every ring with (layer, region_id, shape_id)."""
    return spatial.ring_edges(shapes_with_ids(shapes), ["layer", "region_id", "shape_id"])


def locate_in_layers(points: DataFrame, point_key: str, px: str, py: str, shapes: DataFrame) -> DataFrame:
    """(point, layer, region_id, within, touches) for every containing region."""
    return spatial.locate_points(points, [point_key], px, py, region_edges(shapes),
                                 "shape_id", ["layer", "region_id"])


def first_hit(located: DataFrame, point_key: str, flag: str) -> DataFrame:
    """Per (point, layer): smallest matching region_id and the number of matches."""
    return (located.where(F.col(flag))
            .groupBy(point_key, "layer")
            .agg(F.min("region_id").alias("region_id"), F.count(F.lit(1)).alias("n_hits")))


def cell_regions(raw_grid: DataFrame, shapes: DataFrame, flag: str = "touches") -> DataFrame:
    """Per (cell_id, layer) the containing region by ``flag`` (within / touches)."""
    cells = gridplans.cells(raw_grid)
    return first_hit(locate_in_layers(cells, "cell_id", "lon", "lat", shapes), "cell_id", flag)


def city_enrichment(cities: DataFrame, shapes: DataFrame) -> DataFrame:
    """City labels from the outlines that contain each centroid (boundary counts).

    The city layer's own country name wins when present; otherwise the
    containing country's name. iso3 comes from the containing country, else
    the city's own code.
    """
    pts = cities.select("city_key", "lat", geo.wrap_lon("lon").alias("lon"))
    hits = first_hit(locate_in_layers(pts, "city_key", "lon", "lat", shapes), "city_key", "touches")
    dims = region_dimension(shapes)
    hit_dims = hits.join(dims, ["layer", "region_id"], "left")
    a1 = hit_dims.where(F.col("layer") == "admin1").select(
        "city_key", F.col("region_id").alias("admin1_id"), F.col("geo_name").alias("_a1_name"))
    c0 = hit_dims.where(F.col("layer") == "country").select(
        "city_key", F.col("region_id").alias("country_id"), F.col("geo_name").alias("_c_name"),
        F.col("iso3").alias("_c_iso"))
    own_country = labels.clean("country_name")
    own_admin1 = labels.clean("admin1_name")
    own_iso = F.upper(labels.strip_ws("iso3"))
    return (cities.join(a1, "city_key", "left").join(c0, "city_key", "left")
            .select(
                "city_key",
                labels.unknown_if_missing("city_name").alias("city_name"),
                "admin1_id",
                F.coalesce(F.col("_a1_name"),
                           F.when(own_admin1 != "", own_admin1), F.lit("Unknown")).alias("admin1_name"),
                "country_id",
                F.coalesce(F.when(own_country != "", own_country), F.col("_c_name"),
                           F.lit("Unknown")).alias("country_name"),
                F.coalesce(F.when(F.col("_c_iso") != "", F.col("_c_iso")),
                           F.when(own_iso != "", own_iso), F.lit("")).alias("iso3")))


def projected_cities(cities: DataFrame) -> DataFrame:
    return cities.select("city_key", geo.project_x("lon").alias("x_m"), geo.project_y("lat").alias("y_m"))


def outlined_regions(shapes: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per outline ring of all countries, admin-1 regions and cities: layer, region_id, geo_name, vertices.

    Cities are known by their code; those without one, or without an outline, are left out.
    """
    rings = shapes_with_ids(shapes).where(F.col("layer").isin(*LAYERS)).select(
        "layer", "region_id", labels.unknown_if_missing("geo_name").alias("geo_name"), "vertices")
    code = labels.strip_ws("city_code")
    return rings.unionByName(cities.where((code != "") & F.col("outline").isNotNull()).select(
        F.lit("city").alias("layer"), code.alias("region_id"), labels.unknown_if_missing("city_name").alias("geo_name"),
        F.col("outline").alias("vertices")))


def layer_of_served_regions(rings: DataFrame, facts: DataFrame, year: int) -> DataFrame:
    """Per outlined region that some dataset of its level serves: bounds, and annual emissions of all sectors."""
    served = facts.withColumn("layer", ids.file_level("file_id")).withColumnRenamed("geo_id", "region_id")
    annual = (served.where((ids.file_grain("file_id") == "year") & (F.col("year") == year)).distinct()
              .groupBy("layer", "region_id").agg(F.sum("emissions_tonnes").alias("emissions_tonnes")))

    def bound(total: Callable[[F.Column], F.Column], pick: Callable[[F.Column], F.Column], axis: str) -> F.Column:
        return total(pick(F.col("vertices")[axis])).alias(f"{axis}_{total.__name__}")

    regions = rings.groupBy("layer", "region_id").agg(
        F.min("geo_name").alias("geo_name"), F.count(F.lit(1)).alias("n_rings"),
        bound(F.min, F.array_min, "x"), bound(F.min, F.array_min, "y"), bound(F.max, F.array_max, "x"), bound(F.max, F.array_max, "y"))
    return (regions.join(served.select("layer", "region_id").distinct(), ["layer", "region_id"], "left_semi")
            .join(annual, ["layer", "region_id"], "left"))


# ---- jobs ------------------------------------------------------------------

def geoid_build(spark: SparkSession, base: str) -> DataFrame:
    """Stable region ids and clean labels for every region of the outline layers."""
    return region_dimension(tables.region_shapes(spark, base))


def map_layer(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """Served regions with their bounds and emissions; their outlines are written beside them, one row per ring."""
    rings = outlined_regions(tables.region_shapes(spark, base), tables.city_places(spark, base))
    layer = materialize(layer_of_served_regions(rings, tables.emission_facts(spark, base), year))
    (layer.join(rings.select("layer", "region_id", "vertices"), ["layer", "region_id"])
     .write.mode("overwrite").parquet(output_path(spark, base, "map_layer")))
    return layer


def pip_within(spark: SparkSession, base: str) -> DataFrame:
    """Cell centre -> region strictly containing it, per layer."""
    return cell_regions(tables.emission_grid(spark, base), tables.region_shapes(spark, base), "within")


def pip_intersects(spark: SparkSession, base: str) -> DataFrame:
    """Cell centre -> region containing or touching it, per layer."""
    return cell_regions(tables.emission_grid(spark, base), tables.region_shapes(spark, base), "touches")


def centroid_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Admin-1, country and iso3 of each city from the outlines containing its centroid."""
    return city_enrichment(tables.city_places(spark, base), tables.region_shapes(spark, base))


def project_6933(spark: SparkSession, base: str) -> DataFrame:
    """City centroids in EPSG:6933 metres."""
    return projected_cities(tables.city_places(spark, base))
