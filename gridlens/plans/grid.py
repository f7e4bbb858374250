"""Grid ingest and grid quality jobs.

The delivered grid holds one row per (file, cell, month stamp). Files are
re-delivered with corrections, arrive out of order and contain exact copies,
so every job that needs emission values goes through ``current_grid``: the
latest received value per (sector, cell, month), computed with one
partial-aggregating shuffle keyed by cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import geo, ids, timeaxis
from gridlens.session import output_path
from gridlens.sources import tables


def staged_grid(raw: DataFrame) -> DataFrame:
    """Raw rows with sector id, cell id, month start, wrapped lon and NaN as null."""
    return raw.select(
        ids.sector_id("sector").alias("sector"),
        geo.cell_id("lat", "lon").alias("cell_id"),
        timeaxis.month_start("time_raw").alias("month_start"),
        F.col("lat"),
        geo.wrap_lon("lon").alias("lon"),
        F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        F.col("received_at"))


def current_grid(raw: DataFrame) -> DataFrame:
    """Latest value per (sector, cell_id, month_start); later deliveries win.

    The shuffle is hash-partitioned on ``cell_id`` only, which satisfies the
    grouping and every later join on ``cell_id`` (mapping tables), so the
    large grid is exchanged once. Exact copies collapse after the exchange.
    """
    latest = F.max(F.struct(F.col("received_at"), F.col("value"))).alias("_latest")
    return (staged_grid(raw)
            .repartition("cell_id")
            .groupBy("sector", "cell_id", "month_start")
            .agg(latest, F.min("lat").alias("lat"), F.min("lon").alias("lon"))
            .select("sector", "cell_id", "month_start", "lat", "lon",
                    F.col("_latest.value").alias("value"),
                    F.col("_latest.received_at").alias("received_at")))


def write_curated_grid(curated: DataFrame, path: str) -> None:
    """Write the curated grid partitioned by sector and year.

    The whole table is replaced, so re-running after a stop gives the same table.
    """
    (curated.withColumn("year", F.year("month_start"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("sector", "year").parquet(path))


def read_curated_grid(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def cell_dimension(raw: DataFrame) -> DataFrame:
    """One row per distinct cell: id, indexes, coordinates, raw row count."""
    return (raw.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(geo.cell_id("lat", "lon").alias("cell_id"),
                    geo.lat_index("lat").alias("lat_idx"),
                    geo.lon_index("lon").alias("lon_idx"),
                    F.col("lat"), geo.wrap_lon("lon").alias("lon"), F.col("n_rows")))


def cells(raw: DataFrame) -> DataFrame:
    """Distinct cells (cell_id, lat, lon wrapped)."""
    return (raw.select(geo.cell_id("lat", "lon").alias("cell_id"), "lat", geo.wrap_lon("lon").alias("lon"))
            .groupBy("cell_id").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon")))


def nonzero_cells_of(raw: DataFrame) -> DataFrame:
    """Cells whose summed current value over all sectors and months is > 0."""
    cur = current_grid(raw)
    return (cur.groupBy("cell_id").agg(F.sum("value").alias("total_tonnes"),
                                       F.min("lat").alias("lat"), F.min("lon").alias("lon"))
            .where(F.col("total_tonnes") > 0)
            .select("cell_id", "lat", "lon", "total_tonnes"))


# ---- jobs ------------------------------------------------------------------

def grid_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated grid, current value per (sector, cell, month), and return the written table."""
    curated = current_grid(tables.emission_grid(spark, base))
    path = output_path(spark, base, "curated_grid")
    write_curated_grid(curated, path)
    return read_curated_grid(spark, path).select(curated.columns)


def curated_grid_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Write the curated grid, read it back, and compare every sector and year with what the delivered files give."""
    grid_ingest(spark, base)
    stored = read_curated_grid(spark, output_path(spark, base, "curated_grid"))
    expected = current_grid(tables.emission_grid(spark, base)).withColumn("year", F.year("month_start"))
    both = expected.withColumn("_side", F.lit(0)).unionByName(stored.select(expected.columns).withColumn("_side", F.lit(1)))
    rows = both.groupBy(*expected.columns).agg(F.count_if(F.col("_side") == 0).alias("e"), F.count_if(F.col("_side") == 1).alias("r"))
    out = rows.groupBy("sector", "year").agg(
        F.sum("e").alias("n_expected"), F.sum("r").alias("n_read"),
        F.sum(F.greatest(F.col("e") - F.col("r"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("r") - F.col("e"), F.lit(0))).alias("n_extra"))
    return out.withColumn("intact", (F.col("n_missing") == 0) & (F.col("n_extra") == 0))


def grid_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cell dimension with ids, indexes and wrapped coordinates."""
    return cell_dimension(tables.emission_grid(spark, base))


def time_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw time stamp with its position on the combined time axis.

    The distinct stamps are bounded by the calendar (a few per month), so the
    ordinal is a window over that small set.
    """
    from pyspark.sql import Window
    raw = tables.emission_grid(spark, base)
    stamps = raw.groupBy("time_raw").agg(F.countDistinct("source_file").alias("n_files"))
    return stamps.select(
        "time_raw",
        (F.row_number().over(Window.orderBy("time_raw")) - 1).cast("int").alias("index_in_concat"),
        timeaxis.month_start("time_raw").alias("month_start"),
        timeaxis.day_offset("time_raw").alias("day_offset"),
        "n_files")


def month_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per raw sector: months seen versus the canonical 288-month timeline."""
    raw = tables.emission_grid(spark, base)
    staged = raw.select("sector", "source_file", timeaxis.month_start("time_raw").alias("m"),
                        (timeaxis.day_offset("time_raw") != 0).alias("mid"))
    per = staged.groupBy("sector").agg(
        F.array_sort(F.collect_set("m")).alias("_months"),
        F.countDistinct(F.when(F.col("mid"), F.col("source_file"))).alias("n_midmonth_files"))
    canon = timeaxis.canonical_months()
    return per.select(
        "sector",
        F.size("_months").cast("bigint").alias("n_months"),
        F.lit(timeaxis.N_MONTHS).alias("expected_months"),
        F.array_min("_months").alias("first_month"),
        F.array_max("_months").alias("last_month"),
        ((F.size(F.array_except(canon, F.col("_months"))) == 0)
         & (F.size(F.array_except(F.col("_months"), canon)) == 0)).alias("ok"),
        "n_midmonth_files")


def grid_signature(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: its cell set against the union cell set of its sector.

    A file's cells are always a subset of its sector's union, so the sets are
    equal exactly when the distinct counts are equal.
    """
    raw = tables.emission_grid(spark, base)
    per_cell = raw.groupBy("source_file", "sector", "lat", "lon").agg(F.count(F.lit(1)).alias("_rows"))
    files = per_cell.groupBy("source_file", "sector").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
    sector_cells = (per_cell.select("sector", "lat", "lon").distinct()
                    .groupBy("sector").agg(F.count(F.lit(1)).alias("sector_cells")))
    return (files.join(sector_cells, "sector")
            .select("source_file", "sector", "n_rows", "n_cells", "min_lat", "max_lat",
                    "min_lon", "max_lon", "sector_cells",
                    (F.col("n_cells") == F.col("sector_cells")).alias("same_grid")))


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Cell-months absent from each (sector, cell) series over the 288-month timeline.

    A series has at most 288 distinct months, so the set of present months is
    a bounded per-series aggregate; only the missing months are emitted.
    """
    raw = tables.emission_grid(spark, base)
    series = (raw.select("sector", geo.cell_id("lat", "lon").alias("cell_id"),
                         timeaxis.month_start("time_raw").alias("m"))
              .groupBy("sector", "cell_id").agg(F.collect_set("m").alias("_seen")))
    return series.select(
        "sector", "cell_id",
        F.explode(F.array_except(timeaxis.canonical_months(), F.col("_seen"))).alias("month_start"))


def nonzero_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells worth mapping: positive all-time emissions over all sectors."""
    return nonzero_cells_of(tables.emission_grid(spark, base))


def cell_pct_change(spark: SparkSession, base: str, year_a: int = 2019, year_b: int = 2020) -> DataFrame:
    """Per (sector, cell): percent change of annual emissions from year_a to year_b."""
    cur = current_grid(tables.emission_grid(spark, base))
    y = F.year("month_start")
    sel = cur.where(y.isin(year_a, year_b) & F.col("value").isNotNull())
    per = sel.groupBy("sector", "cell_id").agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon"),
        F.coalesce(F.sum(F.when(y == year_a, F.col("value"))), F.lit(0.0)).alias("tonnes_2019"),
        F.coalesce(F.sum(F.when(y == year_b, F.col("value"))), F.lit(0.0)).alias("tonnes_2020"))
    return per.withColumn(
        "pct_change", (F.col("tonnes_2020") - F.col("tonnes_2019")) / (F.col("tonnes_2019") + F.lit(1e-12)) * 100)


def grid_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the raw grid per raw sector code, in one aggregation pass."""
    raw = tables.emission_grid(spark, base)
    v = F.col("value")
    nan = v.isNull() | F.isnan(v)
    m = timeaxis.month_start("time_raw")
    lon = geo.wrap_lon("lon")
    return raw.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(nan).alias("n_nan"),
        F.min(F.when(~nan, v)).alias("min_value"),
        F.max(F.when(~nan, v)).alias("max_value"),
        F.count_if(v == 0).alias("n_zero"),
        F.count_if(v < 0).alias("n_negative"),
        F.min(m).alias("first_month"), F.max(m).alias("last_month"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
        F.countDistinct("source_file").alias("n_files"),
    ).select("sector", "n_rows", "n_nan", (F.col("n_nan") / F.col("n_rows") * 100).alias("nan_pct"),
             "n_zero", "n_negative", "min_value", "max_value", "first_month", "last_month",
             "min_lat", "max_lat", "min_lon", "max_lon", "n_files")


def range_check(spark: SparkSession, base: str, low: float = 1e-6, high: float = 1e12) -> DataFrame:
    """Current values outside the plausible range, per sector id and year."""
    cur = current_grid(tables.emission_grid(spark, base))
    v = F.col("value")
    per = cur.groupBy("sector", F.year("month_start").alias("year")).agg(
        F.count(v).alias("n_values"),
        F.count_if(((v > 0) & (v < low)) | (v < 0)).alias("n_below"),
        F.count_if(v == 0).alias("n_zero"),
        F.count_if(v > high).alias("n_above"),
        F.count_if(v.isNull()).alias("n_nan"))
    return per.withColumn("ok", (F.col("n_below") == 0) & (F.col("n_above") == 0))


# ---- reference SQL (DuckDB dialect) for the queries above ----------------------------------

GRID_CELLS_SQL = """
SELECT CAST(ROUND((lat + 89.95) * 10) AS BIGINT) * 3600 + CAST(ROUND((lon - 0.05) * 10) AS BIGINT) AS cell_id,
       CAST(ROUND((lat + 89.95) * 10) AS INTEGER) AS lat_idx, CAST(ROUND((lon - 0.05) * 10) AS INTEGER) AS lon_idx,
       lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon, COUNT(*) AS n_rows
FROM emission_grid GROUP BY lat, emission_grid.lon
"""

TIME_PROVENANCE_SQL = """
SELECT time_raw, CAST(ROW_NUMBER() OVER (ORDER BY time_raw) - 1 AS INTEGER) AS index_in_concat,
       CAST(date_trunc('month', DATE '2000-01-01' + CAST(FLOOR(time_raw) AS INTEGER)) AS DATE) AS month_start,
       time_raw - date_diff('day', DATE '2000-01-01',
                            CAST(date_trunc('month', DATE '2000-01-01' + CAST(FLOOR(time_raw) AS INTEGER)) AS DATE))
         AS day_offset,
       COUNT(DISTINCT source_file) AS n_files
FROM emission_grid GROUP BY time_raw
"""

NONZERO_CELLS_SQL = """
WITH s AS (
  SELECT CAST(ROUND((lat + 89.95) * 10) AS BIGINT) * 3600 + CAST(ROUND((lon - 0.05) * 10) AS BIGINT) AS cell_id,
         lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS wlon, sector,
         date_trunc('month', DATE '2000-01-01' + CAST(FLOOR(time_raw) AS INTEGER)) AS m,
         CASE WHEN lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE value END AS v, received_at
  FROM emission_grid),
cur AS (SELECT cell_id, MIN(lat) AS lat, MIN(wlon) AS lon, arg_max(v, received_at) AS v
        FROM s GROUP BY cell_id, sector, m)
SELECT cell_id, MIN(lat) AS lat, MIN(lon) AS lon, SUM(v) AS total_tonnes FROM cur
GROUP BY cell_id HAVING SUM(v) > 0
"""
