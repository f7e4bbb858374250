"""Emitting assets: agreement with the served inventory, totals around cities, and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import geo, labels
from gridlens.operators.clusters import density_clusters
from gridlens.operators.surroundings import totals_around
from gridlens.plans import mapping, regions
from gridlens.session import materialize, output_path
from gridlens.sources import tables

#: Sources agree when their difference is below this percentage of their mean.
AGREEMENT_PCT = 10
CITY_RADIUS_M = 500_000.0
TOP_ASSETS = 10
#: Side of the tiles in which assets are summed before they are matched with cities.
TILE_M = 50_000.0
HOTSPOT_RADIUS_M = 100_000.0
HOTSPOT_ASSETS = 5


def yearly_reports(assets: DataFrame) -> DataFrame:
    """Assets with one row per reported year and its tonnes.

    The last entry of a year counts; if that is null or NaN, the year has no report.
    """
    dated = F.filter("reports", lambda r: r["year"].isNotNull())
    kept = F.filter("_dated", lambda r, i: ~F.exists(F.slice("_dated", i + 2, F.size("_dated")), lambda later: later["year"] == r["year"]))
    rows = assets.withColumn("_dated", dated).select(*[c for c in assets.columns if c != "reports"], F.inline(kept))
    return rows.where(F.col("tonnes").isNotNull() & ~F.isnan("tonnes"))


def inventory_totals(facts: DataFrame) -> DataFrame:
    """Served annual country emissions per (sector, region_id, year); identical rows count once."""
    served = facts.where(F.col("file_id").endswith("-country-year") & F.col("emissions_tonnes").isNotNull()).distinct()
    sector = F.regexp_replace("file_id", "-country-year$", "").alias("sector")
    return served.groupBy(sector, F.col("geo_id").alias("region_id"), "year").agg(F.sum("emissions_tonnes").alias("inventory_tonnes"))


def asset_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Asset totals by country, sector and year beside the served inventory, with their agreement.

    An asset counts for the country at its position, not the declared one.
    Assets without a country are written to the table assets_without_country.
    """
    assets = tables.asset_emissions(spark, base)
    shapes = tables.region_shapes(spark, base).where(F.col("layer") == "country")
    located = materialize(mapping.region_mapping(assets.select(F.col("asset_id").alias("cell_id"), "lat", "lon"), shapes, "country")
                          .select(F.col("cell_id").alias("asset_id"), "region_id"))
    assets.join(located, "asset_id", "left_anti").write.mode("overwrite").parquet(output_path(spark, base, "assets_without_country"))

    own = regions.region_dimension(shapes).select("region_id", F.col("iso3").alias("_region_iso"))
    declared = F.upper(labels.strip_ws("iso3"))
    sums = (yearly_reports(assets).join(located, "asset_id").join(own, "region_id")
            .groupBy("sector", "region_id", "year")
            .agg(F.sum("tonnes").alias("asset_tonnes"), F.count(F.lit(1)).alias("n_assets"),
                 F.count_if(declared != F.col("_region_iso")).alias("n_misdeclared")))
    both = sums.join(inventory_totals(tables.emission_facts(spark, base)), ["sector", "region_id", "year"], "full")
    a, b = F.col("asset_tonnes"), F.col("inventory_tonnes")
    pct = F.try_divide(F.abs(a - b), (a + b) / 2) * 100
    return both.select("sector", "region_id", "year", "asset_tonnes", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_assets", "n_misdeclared")],
                       "inventory_tonnes", pct.alias("discrepancy_pct"),
                       F.when(pct < AGREEMENT_PCT, "high").when(pct.isNotNull(), "low").alias("agreement"))


def emissions_around(cities: DataFrame, reports: DataFrame, radius: float = CITY_RADIUS_M, tile: float = TILE_M) -> DataFrame:
    """(city_key, year, n_assets, emissions_tonnes, top_assets) of the reports within radius of each city.

    Cities are (city_key, x, y), reports (asset_id, year, tonnes, x, y). Assets
    are summed in tiles of the given side, and only those in tiles on the edge
    of a circle are compared with its city.
    """
    points = reports.select(F.col("asset_id").alias("id"), "year", F.col("tonnes").alias("value"), "x", "y")
    found = totals_around(cities.select(F.col("city_key").alias("centre"), "x", "y"), points, radius, tile, TOP_ASSETS)
    return found.select(F.col("centre").alias("city_key"), "year", F.col("n").alias("n_assets"), F.col("total").alias("emissions_tonnes"),
                        F.col("top").alias("top_assets"))


def projected_reports(assets: DataFrame) -> DataFrame:
    return yearly_reports(assets.select("asset_id", "sector", geo.project_x("lon").alias("x"), geo.project_y("lat").alias("y"), "reports"))


def proximity_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Number, total and top contributors of the assets within 500 km of each city, per year."""
    cities = regions.projected_cities(tables.city_places(spark, base)).withColumnsRenamed({"x_m": "x", "y_m": "y"})
    return emissions_around(cities, projected_reports(tables.asset_emissions(spark, base)))


def emission_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Density clusters of emitting assets per sector and year, ranked by their emissions."""
    points = materialize(projected_reports(tables.asset_emissions(spark, base)).where(F.col("tonnes") > 0))
    keys = ["sector", "year"]
    found = density_clusters(points, keys, "asset_id", "x", "y", HOTSPOT_RADIUS_M, HOTSPOT_ASSETS)
    spots = (found.join(points.select(*keys, "asset_id", "tonnes"), [*keys, "asset_id"]).groupBy(*keys, F.col("cluster_id").alias("hotspot_id"))
             .agg(F.count(F.lit(1)).alias("n_assets"), F.sum("tonnes").alias("emissions_tonnes")))
    # Hotspots are at least a radius apart, so a sector and year has a bounded number of them.
    order = Window.partitionBy(*keys).orderBy(F.desc("emissions_tonnes"), "hotspot_id")
    return spots.withColumn("rank", F.row_number().over(order).cast("int"))
