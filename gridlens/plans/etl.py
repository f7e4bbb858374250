"""Grid-to-region ETL: region x month and region x year tables for every level.

One job reads the delivered grid once, keeps the current value per
(sector, cell, month), maps emitting cells to cities (cascade) and to admin-1
and country regions (containment, else nearest outline), and sums values per
region and month. The grid side is never broadcast: it is hash-partitioned
by cell once (see ``grid.current_grid``) and the mapping tables, which grow
only with the number of cells, are joined to it on ``cell_id``; Spark
broadcasts a mapping only when AQE measures it under the broadcast threshold.
The region aggregation is partial (map-side), so a region holding a large
share of the cells does not concentrate rows in one task.
"""

from __future__ import annotations

import csv
import functools
import gzip
import io

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import spatial
from gridlens.plans import grid as gridplans
from gridlens.plans import mapping as mapplans
from gridlens.plans import regions
from gridlens.session import file_system, materialize, output_path, scratch_path
from gridlens.sources import tables

UNITS = "tonnes CO2"
SPATIAL_RES = "0.1°"
#: Buffer for joining exported files.
COPY_BYTES = 1 << 16


def stamp(df: DataFrame, temporal_res: str) -> DataFrame:
    """Add units, source, spatial and temporal resolution columns."""
    return df.withColumns({
        "units": F.lit(UNITS),
        "source": F.concat(F.lit("gridded inventory "), F.col("sector")),
        "spatial_res": F.lit(SPATIAL_RES),
        "temporal_res": F.lit(temporal_res),
    })


def with_mt(df: DataFrame) -> DataFrame:
    return df.withColumn("MtCO2", F.col("emissions_tonnes") / 1e6)


def monthly_values(current: DataFrame) -> DataFrame:
    """Non-null current values with year and month."""
    return current.where(F.col("value").isNotNull()).select(
        "sector", "cell_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"), "value")


def region_month_sums(values: DataFrame, cell_map: DataFrame, key: str) -> DataFrame:
    """Sum of cell values per (sector, key, year, month); zero sums dropped."""
    return (values.join(cell_map.select("cell_id", key), "cell_id")
            .groupBy("sector", key, "year", "month")
            .agg(F.sum("value").alias("emissions_tonnes"))
            .where(F.col("emissions_tonnes") != 0))


def months_to_years(month_table: DataFrame, keys: list[str]) -> DataFrame:
    """Sum a month table over months per (keys, year); MtCO2 recomputed."""
    return with_mt(month_table.groupBy(*keys, "year").agg(F.sum("emissions_tonnes").alias("emissions_tonnes")))


def nearest_share(cell_map: DataFrame) -> DataFrame:
    """Per region: share of its mapped cells joined as 'nearest'."""
    return cell_map.groupBy("region_id").agg(
        F.avg(F.when(F.col("join_type") == "nearest", 1.0).otherwise(0.0)).alias("nearest_share"))


class RegionTables:
    """All region tables of one grid, built lazily and materialised once each."""

    def __init__(self, spark: SparkSession, base: str, cascade: mapplans.CityCascade = mapplans.BASE_CASCADE):
        self.spark = spark
        self.base = base
        self.cascade = cascade

    @functools.cached_property
    def raw(self) -> DataFrame:
        return tables.emission_grid(self.spark, self.base)

    @functools.cached_property
    def shapes(self) -> DataFrame:
        return tables.region_shapes(self.spark, self.base)

    @functools.cached_property
    def cities(self) -> DataFrame:
        return tables.city_places(self.spark, self.base)

    @functools.cached_property
    def current(self) -> DataFrame:
        return materialize(gridplans.current_grid(self.raw))

    @functools.cached_property
    def values(self) -> DataFrame:
        return monthly_values(self.current)

    @functools.cached_property
    def emitting(self) -> DataFrame:
        cur = self.current
        return materialize(
            cur.groupBy("cell_id").agg(F.sum("value").alias("total_tonnes"),
                                       F.min("lat").alias("lat"), F.min("lon").alias("lon"))
            .where(F.col("total_tonnes") > 0))

    @functools.cached_property
    def cells(self) -> DataFrame:
        return self.emitting.select("cell_id", "lat", "lon")

    @functools.cached_property
    def city_map(self) -> DataFrame:
        return materialize(mapplans.city_cascade(self.cells, self.cities, self.shapes, self.cascade))

    def region_map(self, layer: str) -> DataFrame:
        return self._region_maps[layer]

    @functools.cached_property
    def _region_maps(self) -> dict[str, DataFrame]:
        return {layer: materialize(mapplans.region_mapping(self.cells, self.shapes, layer))
                for layer in regions.LAYERS}

    @functools.cached_property
    def city_labels(self) -> DataFrame:
        return materialize(regions.city_enrichment(self.cities, self.shapes).select(
            "city_key", "city_name", "admin1_name", "country_name", "iso3"))

    @functools.cached_property
    def region_labels(self) -> DataFrame:
        return materialize(regions.region_dimension(self.shapes))

    # ---- month tables ----------------------------------------------------

    @functools.cached_property
    def city_month(self) -> DataFrame:
        sums = region_month_sums(self.values, self.city_map, "city_key")
        out = with_mt(sums.join(self.city_labels, "city_key", "left"))
        return materialize(stamp(out, "monthly").select(
            "sector", "city_key", "city_name", "admin1_name", "country_name", "iso3", "year", "month",
            "emissions_tonnes", "MtCO2", "units", "source", "spatial_res", "temporal_res"))

    @functools.cached_property
    def admin1_month(self) -> DataFrame:
        cmap = self.region_map("admin1")
        sums = region_month_sums(self.values, cmap, "region_id")
        lab = self.region_labels.where(F.col("layer") == "admin1").select(
            "region_id", F.col("geo_name").alias("admin1_name"), "country_name", "iso3")
        out = with_mt(sums.join(lab, "region_id", "left").join(nearest_share(cmap), "region_id", "left"))
        return materialize(out.select("sector", "region_id", "admin1_name", "country_name", "iso3", "year",
                                      "month", "emissions_tonnes", "MtCO2", "nearest_share"))

    @functools.cached_property
    def country_month(self) -> DataFrame:
        cmap = self.region_map("country")
        sums = region_month_sums(self.values, cmap, "region_id")
        lab = self.region_labels.where(F.col("layer") == "country").select("region_id", "country_name", "iso3")
        out = with_mt(sums.join(lab, "region_id", "left").join(nearest_share(cmap), "region_id", "left"))
        return materialize(out.select("sector", "region_id", "country_name", "iso3", "year", "month",
                                      "emissions_tonnes", "MtCO2", "nearest_share"))

    # ---- year tables -----------------------------------------------------

    @property
    def city_year(self) -> DataFrame:
        keys = ["sector", "city_key", "city_name", "admin1_name", "country_name", "iso3"]
        return stamp(months_to_years(self.city_month, keys), "annual")

    @property
    def admin1_year(self) -> DataFrame:
        keys = ["sector", "region_id", "admin1_name", "country_name", "iso3", "nearest_share"]
        return stamp(months_to_years(self.admin1_month, keys), "annual")

    @property
    def country_year(self) -> DataFrame:
        keys = ["sector", "region_id", "country_name", "iso3", "nearest_share"]
        return stamp(months_to_years(self.country_month, keys), "annual")

    # ---- stacked -----------------------------------------------------------

    def stacked(self, grain: str = "year") -> DataFrame:
        """City, admin-1 and country tables in one schema with a level column."""
        t = ["month"] if grain == "month" else []
        city = self.city_month.select(
            "sector", F.lit("city").alias("level"), F.col("city_key").cast("string").alias("geo_id"),
            F.col("city_name").alias("geo_name"), "admin1_name", "country_name", "iso3", "year", *t,
            "emissions_tonnes")
        admin1 = self.admin1_month.select(
            "sector", F.lit("admin1").alias("level"), F.col("region_id").alias("geo_id"),
            F.col("admin1_name").alias("geo_name"), "admin1_name", "country_name", "iso3", "year", *t,
            "emissions_tonnes")
        country = self.country_month.select(
            "sector", F.lit("country").alias("level"), F.col("region_id").alias("geo_id"),
            F.col("country_name").alias("geo_name"), F.lit(None).cast("string").alias("admin1_name"),
            "country_name", "iso3", "year", *t, "emissions_tonnes")
        stacked = city.unionByName(admin1).unionByName(country)
        keys = ["sector", "level", "geo_id", "geo_name", "admin1_name", "country_name", "iso3", "year", *t]
        return with_mt(stacked.groupBy(*keys).agg(F.sum("emissions_tonnes").alias("emissions_tonnes")))

    def month_and_year_tables(self) -> dict[str, DataFrame]:
        return {
            "city_month": self.city_month, "city_year": self.city_year,
            "admin1_month": self.admin1_month, "admin1_year": self.admin1_year,
            "country_month": self.country_month, "country_year": self.country_year,
        }


def write_tables(named: dict[str, DataFrame], out_dir: str, partition_by: str | None = "sector") -> dict[str, str]:
    """Write each table as Parquet below ``out_dir`` (overwrite); returns the paths."""
    paths = {}
    for name, df in named.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if partition_by and partition_by in df.columns:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        paths[name] = path
    return paths


def global_totals(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Global monthly and annual totals per sector (non-null current values)."""
    v = current.where(F.col("value").isNotNull())
    monthly = v.groupBy("sector", "month_start").agg(F.sum("value").alias("global_tonnes"))
    annual = v.groupBy("sector", F.year("month_start").alias("year")).agg(F.sum("value").alias("global_tonnes"))
    return monthly, annual


def coverage_ratios(rt: RegionTables) -> DataFrame:
    _, annual = global_totals(rt.current)
    levels = {"city": rt.city_month, "admin1": rt.admin1_month, "country": rt.country_month}
    regional = None
    for level, table in levels.items():
        part = table.groupBy("sector", "year").agg(F.sum("emissions_tonnes").alias("regional_tonnes")) \
            .withColumn("level", F.lit(level))
        regional = part if regional is None else regional.unionByName(part)
    frame = annual.select("*", F.explode(F.array(*[F.lit(lvl) for lvl in levels])).alias("level"))
    out = frame.join(regional, ["level", "sector", "year"], "left")
    return out.select(
        "level", "sector", "year",
        F.coalesce(F.col("regional_tonnes"), F.lit(0.0)).alias("regional_tonnes"),
        "global_tonnes",
        F.when(F.col("global_tonnes") != 0,
               F.coalesce(F.col("regional_tonnes"), F.lit(0.0)) / F.col("global_tonnes")).alias("ratio"))


def coverage_summary(ratios: DataFrame) -> DataFrame:
    """Per level and sector: count, mean, min, max, sample std and quartiles of the ratio."""
    r = F.col("ratio")
    return ratios.groupBy("level", "sector").agg(
        F.count(r).alias("count"), F.avg(r).alias("mean"), F.min(r).alias("min"), F.max(r).alias("max"),
        F.stddev_samp(r).alias("std"),
        F.percentile(r, 0.25).alias("q25"), F.percentile(r, 0.5).alias("q50"), F.percentile(r, 0.75).alias("q75"))


# ---- jobs ------------------------------------------------------------------

def city_region_tables(spark: SparkSession, base: str) -> DataFrame:
    """City x sector x month table; it is written, and so is the year table."""
    rt = RegionTables(spark, base)
    write_tables({"city_month": rt.city_month, "city_year": rt.city_year}, output_path(spark, base, "regions"))
    return rt.city_month


def admin1_region_tables(spark: SparkSession, base: str) -> DataFrame:
    """Admin-1 x sector x month table with nearest share; it is written, and so is the year table."""
    rt = RegionTables(spark, base)
    write_tables({"admin1_month": stamp(rt.admin1_month, "monthly"), "admin1_year": rt.admin1_year}, output_path(spark, base, "regions"), None)
    return rt.admin1_month


def country_region_tables(spark: SparkSession, base: str) -> DataFrame:
    """Country x sector x month table with nearest share; it is written, and so is the year table."""
    rt = RegionTables(spark, base)
    write_tables({"country_month": stamp(rt.country_month, "monthly"), "country_year": rt.country_year}, output_path(spark, base, "regions"), None)
    return rt.country_month


def expanded_region_tables(spark: SparkSession, base: str) -> DataFrame:
    """City month table of the expanded cascade (wider buffer and radii); month and year tables are written."""
    rt = RegionTables(spark, base, mapplans.EXPANDED_CASCADE)
    write_tables({"city_month": rt.city_month, "city_year": rt.city_year}, output_path(spark, base, "regions_expanded"))
    return rt.city_month.select("sector", "city_key", "city_name", "admin1_name", "country_name", "iso3",
                                "year", "month", "emissions_tonnes", "MtCO2")


def direct_region_year(spark: SparkSession, base: str) -> DataFrame:
    """Annual totals of positive cell values per region, by strict containment, three levels."""
    rt = RegionTables(spark, base)
    positive = rt.current.where(F.col("value") > 0).select(
        "sector", "cell_id", F.year("month_start").alias("year"), "value")
    pos_cells = positive.select("cell_id").distinct().join(gridplans.cells(rt.raw), "cell_id")
    pos_cells = materialize(pos_cells)
    layer_hits = regions.first_hit(regions.locate_in_layers(pos_cells, "cell_id", "lon", "lat", rt.shapes),
                                   "cell_id", "within")
    city_edges = mapplans.city_outline_edges(rt.cities)
    city_hits = (spatial.locate_points(pos_cells, ["cell_id"], "lon", "lat", city_edges, "ring", ["city_key"])
                 .where(F.col("within")).groupBy("cell_id").agg(F.min("city_key").alias("city_key")))
    cell_map = layer_hits.select("cell_id", F.col("layer").alias("level"), "region_id").unionByName(
        city_hits.select("cell_id", F.lit("city").alias("level"), F.col("city_key").cast("string").alias("region_id")))
    sums = (positive.join(cell_map, "cell_id")
            .groupBy("level", "sector", "region_id", "year").agg(F.sum("value").alias("emissions_tonnes")))
    names = rt.region_labels.select(F.col("layer").alias("level"), "region_id", "geo_name").unionByName(
        rt.city_labels.select(F.lit("city").alias("level"), F.col("city_key").cast("string").alias("region_id"),
                              F.col("city_name").alias("geo_name")))
    out = with_mt(sums.join(names, ["level", "region_id"], "left")).select(
        "level", "sector", "region_id", "geo_name", "year", "emissions_tonnes", "MtCO2")
    path = output_path(spark, base, "direct_region_year")
    write_direct_region_year(out, path)
    return spark.read.schema(out.schema).parquet(path).select(out.columns)


def write_direct_region_year(df: DataFrame, out_dir: str) -> None:
    """One year table per level and sector, sorted by year then emissions descending."""
    (df.repartition("level", "sector")
     .sortWithinPartitions("level", "sector", "year", F.desc("emissions_tonnes"))
     .write.mode("overwrite").partitionBy("level", "sector").parquet(out_dir))


def coverage_qc(spark: SparkSession, base: str) -> DataFrame:
    """Share of each year's global gridded total captured per level and sector."""
    rt = RegionTables(spark, base)
    ratios = materialize(coverage_ratios(rt))
    monthly, annual = global_totals(rt.current)
    write_tables({"global_month": monthly, "global_year": annual, "coverage_summary": coverage_summary(ratios)},
                 output_path(spark, base, "coverage"), None)
    return ratios


def stack_levels(spark: SparkSession, base: str) -> DataFrame:
    """City, admin-1 and country year tables stacked with a level column."""
    rt = RegionTables(spark, base)
    write_tables({"all_levels_month": rt.stacked("month")}, output_path(spark, base, "stacked"))
    return rt.stacked("year")


def anti_join_misses(spark: SparkSession, base: str) -> DataFrame:
    """Emitting cells without a mapping row, per level."""
    rt = RegionTables(spark, base)
    maps = {"city": rt.city_map, "admin1": rt.region_map("admin1"), "country": rt.region_map("country")}
    out = None
    for level, m in maps.items():
        miss = rt.emitting.join(m.select("cell_id"), "cell_id", "left_anti").select(
            F.lit(level).alias("level"), "cell_id", "lat", "lon", "total_tonnes")
        out = miss if out is None else out.unionByName(miss)
    return out


def write_csv_file(df: DataFrame, path: str) -> tuple[int, str]:
    """Write ``df`` as one gzip CSV file with a header; returns its rows and the SHA-256 of its bytes.

    Spark formats and compresses the rows in parallel. The compressed parts are
    then joined in order, as gzip allows, and hashed while they are copied, a
    small buffer at a time. An existing file is replaced.
    """
    spark, counted = df.sparkSession, Observation()
    jvm = spark.sparkContext._jvm
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with scratch_path(spark) as parts:
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.option("compression", "gzip").csv(parts)
        files, folder = file_system(spark, parts)
        names = sorted(f.getPath().toString() for f in files.listStatus(folder) if f.getPath().getName().endswith(".csv.gz"))
        store, target = file_system(spark, path)
        digest = jvm.java.security.MessageDigest.getInstance("SHA-256")
        out = jvm.java.security.DigestOutputStream(store.create(target, True), digest)
        try:
            out.write(gzip.compress(header.getvalue().encode(), mtime=0))
            for name in names:
                part = files.open(jvm.org.apache.hadoop.fs.Path(name))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, COPY_BYTES, False)
                finally:
                    part.close()
        finally:
            out.close()
    return counted.get["rows"], bytes(digest.digest()).hex()


def export_csv(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as ``<name>.csv.gz`` and return a listing with row counts and checksums.

    The listing is also written beside the tables, as manifest.csv.gz. A second
    export replaces all files.
    """
    spark = next(iter(named.values())).sparkSession
    rows = []
    for name, df in named.items():
        path = f"{out_dir.rstrip('/')}/{name}.csv.gz"
        n_rows, digest = write_csv_file(df, path)
        rows.append((name, n_rows, len(df.columns), digest, path))
    listing = spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int, sha256 string, path string")
    write_csv_file(listing.coalesce(1), f"{out_dir.rstrip('/')}/manifest.csv.gz")
    return listing


def curated_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export every curated region table as gzip CSV plus a checksum manifest."""
    rt = RegionTables(spark, base)
    named = dict(rt.month_and_year_tables())
    named["all_levels_year"] = rt.stacked("year")
    return export_csv(named, out_dir or output_path(spark, base, "curated_export"))
