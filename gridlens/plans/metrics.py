"""Analytics over the served facts: year-over-year, rankings, trends, seasonality.

Per-region series are bounded (at most 24 years x 12 months per region), so
windows partitioned by region are safe. Rankings across regions never sort
a whole dataset in one task: global top-k plans as a take-ordered limit and
per-group top-k goes through the salted two-stage ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import ids
from gridlens.operators.attach import attach_row
from gridlens.operators.topk import top_k
from gridlens.sources import tables

# Monthly shares used to spread annual power totals over months (January first).
# They sum to 1.02; the downscale keeps them as given.
MONTH_WEIGHTS = (0.095, 0.090, 0.085, 0.080, 0.075, 0.070, 0.075, 0.080, 0.085, 0.090, 0.095, 0.100)

# Everyday equivalents: tonnes CO2 per car-year, per tree-year, per home-year.
TONNES_PER_CAR = 4.6
TONNES_PER_TREE = 0.02
TONNES_PER_HOME = 7.5


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return tables.emission_facts(spark, base)


def dataset(spark: SparkSession, base: str, file_id: str) -> DataFrame:
    return _facts(spark, base).where(F.col("file_id") == file_id)


def sums(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Sum of non-null emissions per key; keys whose rows are all null are skipped."""
    return (df.groupBy(*keys).agg(F.sum("emissions_tonnes").alias(value))
            .where(F.col(value).isNotNull()))


# ---- year over year --------------------------------------------------------------

def yoy(df: DataFrame, key: str, base_year: int, compare_year: int) -> DataFrame:
    """Per key: sums in both years, by conditional aggregation in one scan.

    Keys without a value in either year are dropped (inner semantics).
    """
    y = F.col("year")
    v = F.col("emissions_tonnes")
    per = (df.where(y.isin(base_year, compare_year))
           .groupBy(key)
           .agg(F.sum(F.when(y == base_year, v)).alias("base_value"),
                F.sum(F.when(y == compare_year, v)).alias("compare_value")))
    return per.where(F.col("base_value").isNotNull() & F.col("compare_value").isNotNull())


def pct_of(change: Column, base: Column) -> Column:
    return F.when(base != 0, change / F.when(base != 0, base) * 100)


def yoy_change(spark: SparkSession, base: str) -> DataFrame:
    """Largest year-over-year drops 2019 -> 2020 per country of the country-year dataset."""
    df = dataset(spark, base, "transport-country-year").where(F.col("country_name").isNotNull())
    per = yoy(df, "country_name", 2019, 2020)
    per = per.withColumn("delta", F.col("base_value") - F.col("compare_value")) \
             .withColumn("pct", pct_of(F.col("delta"), F.col("base_value")))
    ranked = top_k(per, [], [F.col("delta").desc_nulls_last(), F.col("country_name").asc()], 10)
    return ranked.select("rank", "country_name", "base_value", "compare_value", "delta", "pct")


def yoy_change_signed(spark: SparkSession, base: str) -> DataFrame:
    """change = compare - base on positive bases, biggest falls first."""
    df = dataset(spark, base, "transport-admin1-year").where(F.col("geo_id").isNotNull())
    per = yoy(df, "geo_id", 2019, 2020).where(F.col("base_value") > 0)
    per = per.withColumn("change", F.col("compare_value") - F.col("base_value")) \
             .withColumn("change_pct", F.col("change") / F.col("base_value") * 100)
    ranked = top_k(per, [], [F.col("change").asc(), F.col("geo_id").asc()], 10)
    return ranked.select("rank", "geo_id", "base_value", "compare_value", "change", "change_pct")


def yoy_series_of(facts: DataFrame) -> DataFrame:
    per = sums(facts.where(F.col("file_id").endswith("-year")), ["file_id", "geo_id", "year"])
    w = Window.partitionBy("file_id", "geo_id").orderBy("year")
    out = per.select("file_id", "geo_id", "year", "value",
                     F.lag("year").over(w).alias("prev_year"), F.lag("value").over(w).alias("prev_value"))
    out = out.where(F.col("prev_year").isNotNull()).withColumn("change", F.col("value") - F.col("prev_value"))
    return out.select("file_id", "geo_id", "year", "prev_year", "value", "prev_value", "change",
                      pct_of(F.col("change"), F.col("prev_value")).alias("pct"))


def yoy_series(spark: SparkSession, base: str) -> DataFrame:
    """Change for every region and consecutive pair of years in all annual datasets."""
    return yoy_series_of(_facts(spark, base))


def change_bands(spark: SparkSession, base: str) -> DataFrame:
    """Size band and direction of each year-over-year change."""
    s = yoy_series_of(_facts(spark, base)).where(F.col("pct").isNotNull())
    a = F.abs(F.col("pct"))
    band = (F.when(a > 20, "huge").when(a > 10, "big").when(a > 5, "noticeable").otherwise("small"))
    direction = F.when(F.col("pct") > 0, "increase").when(F.col("pct") < 0, "decrease").otherwise("flat")
    return s.select("file_id", "geo_id", "year", "pct", band.alias("band"), direction.alias("direction"))


# ---- rankings and totals -------------------------------------------------------------

def rankings(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 rows of one dataset and year by emissions (stored rows, no aggregation)."""
    df = dataset(spark, base, "transport-admin1-year").where(F.col("year") == 2020)
    order = [F.col("emissions_tonnes").desc_nulls_last(), F.col("geo_id").asc_nulls_last(),
             F.col("geo_name").asc_nulls_last(), F.col("country_name").asc_nulls_last()]
    return top_k(df, [], order, 10).select("rank", "geo_id", "geo_name", "country_name", "emissions_tonnes")


def trend_by_year(spark: SparkSession, base: str, last_n: int = 5) -> DataFrame:
    """Annual totals of the latest ``last_n`` years, ascending."""
    df = dataset(spark, base, "power-country-year")
    metric = "MtCO2" if "MtCO2" in df.columns else "emissions_tonnes"
    per = df.groupBy("year").agg(F.sum(metric).alias("total"))
    return per.orderBy(F.col("year").desc()).limit(last_n).orderBy("year")


def top_entities_total(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 (city, country) label pairs by emissions over all years."""
    df = dataset(spark, base, "transport-city-year")
    per = df.groupBy("geo_name", "country_name").agg(F.sum("emissions_tonnes").alias("total"))
    order = [F.col("total").desc_nulls_last(), F.col("geo_name").asc_nulls_last(),
             F.col("country_name").asc_nulls_last()]
    return top_k(per, [], order, 10).select("rank", "geo_name", "country_name", "total")


def topk_per_year(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five largest emitting cities in every year (salted two-stage top-k)."""
    per = sums(dataset(spark, base, "transport-city-year"), ["year", "geo_id"])
    ranked = top_k(per, ["year"], [F.col("value").desc(), F.col("geo_id").asc_nulls_last()], k)
    return ranked.select("year", "rank", "geo_id", "value")


def concentration(spark: SparkSession, base: str) -> DataFrame:
    """Top-three share of the top ten per country dataset and year."""
    facts = _facts(spark, base).where(F.col("file_id").endswith("-country-year") & F.col("geo_id").isNotNull())
    per = sums(facts, ["file_id", "year", "geo_id"])
    n = per.groupBy("file_id", "year").agg(F.count(F.lit(1)).alias("n_entities"))
    top = top_k(per, ["file_id", "year"], [F.col("value").desc(), F.col("geo_id").asc()], 10)
    agg = top.groupBy("file_id", "year").agg(
        F.sum("value").alias("top10_tonnes"),
        F.sum(F.when(F.col("rank") <= 3, F.col("value"))).alias("top3_tonnes"),
        F.max(F.when(F.col("rank") == 1, F.col("geo_id"))).alias("top_entity"),
        (F.max(F.when(F.col("rank") == 1, F.col("value"))) / 1e6).alias("top_mt"))
    return agg.join(n, ["file_id", "year"]).select(
        "file_id", "year", "n_entities", "top10_tonnes", "top3_tonnes",
        pct_of(F.col("top3_tonnes"), F.col("top10_tonnes")).alias("top3_share_pct"),
        "top_entity", "top_mt", (F.col("top_mt") > 150).alias("large_flag"))


def sector_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Per year: each sector's country-level total, share and rank."""
    facts = _facts(spark, base).where(F.col("file_id").endswith("-country-year"))
    per = sums(facts.withColumn("sector", ids.file_sector("file_id")), ["year", "sector"], "total")
    year_tot = per.groupBy("year").agg(F.sum("total").alias("all_sectors_total"))
    ranked = top_k(per, ["year"], [F.col("total").desc(), F.col("sector").asc()], 1 << 30, rank_col="sector_rank")
    return ranked.join(year_tot, "year").select(
        "year", "sector", "total", pct_of(F.col("total"), F.col("all_sectors_total")).alias("share_pct"),
        "sector_rank", "all_sectors_total")


def top_emitters(spark: SparkSession, base: str) -> DataFrame:
    """Top ten countries of 2020 with global and cumulative share."""
    df = dataset(spark, base, "transport-country-year").where((F.col("year") == 2020) & F.col("geo_id").isNotNull())
    per = sums(df, ["geo_id"])
    world = per.agg(F.sum("value").alias("_world"))
    top = top_k(per, [], [F.col("value").desc(), F.col("geo_id").asc()], 10, rank_col="position")
    w_rank = Window.orderBy(F.col("value").desc())
    w_cum = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = attach_row(top, world).withColumn("share_pct", pct_of(F.col("value"), F.col("_world")))
    return out.select("position", F.rank().over(w_rank).cast("int").alias("rank"), "geo_id", "value",
                      "share_pct", F.sum("share_pct").over(w_cum).alias("cum_share_pct"))


def multi_entity(spark: SparkSession, base: str, n_entities: int = 5) -> DataFrame:
    """One aggregate over the first ``n_entities`` region ids per year 2018-2020."""
    df = dataset(spark, base, "transport-country-year")
    listed = (df.where(F.col("geo_id").isNotNull()).select("geo_id").distinct()
              .orderBy("geo_id").limit(n_entities))
    per = sums(df.where(F.col("year").between(2018, 2020)).join(F.broadcast(listed), "geo_id"), ["geo_id", "year"])
    return per.groupBy("year").agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.count(F.lit(1)).alias("entity_count"))


def equivalences(spark: SparkSession, base: str) -> DataFrame:
    """Cars, trees and homes equivalent to each country's annual emissions."""
    per = sums(dataset(spark, base, "transport-country-year"), ["geo_id", "year"], "tonnes")
    return per.select("geo_id", "year", "tonnes",
                      (F.col("tonnes") / TONNES_PER_CAR).cast("bigint").alias("cars"),
                      (F.col("tonnes") / TONNES_PER_TREE).cast("bigint").alias("trees"),
                      (F.col("tonnes") / TONNES_PER_HOME).cast("bigint").alias("homes"))


# ---- monthly series -------------------------------------------------------------------

def monthly_values(spark: SparkSession, base: str, file_id: str = "transport-city-month") -> DataFrame:
    return sums(dataset(spark, base, file_id), ["geo_id", "year", "month"])


def monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Average, total, lowest/highest month, range and population deviation per region-year."""
    mv = monthly_values(spark, base)
    v, m = F.col("value"), F.col("month")
    per = mv.groupBy("geo_id", "year").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg(v).alias("avg_value"), F.sum(v).alias("total"),
        F.min(F.struct(v.alias("v"), m.alias("m"))).alias("_lo"),
        F.max(F.struct(v.alias("v"), (-m).alias("nm"))).alias("_hi"),
        F.stddev_pop(v).alias("std_pop"))
    return per.select(
        "geo_id", "year", "n_months", "avg_value", "total",
        F.col("_lo.m").alias("min_month"), F.col("_lo.v").alias("min_value"),
        (-F.col("_hi.nm")).alias("max_month"), F.col("_hi.v").alias("max_value"),
        (F.col("_hi.v") - F.col("_lo.v")).alias("range"), "std_pop")


def mom_of(mv: DataFrame) -> DataFrame:
    w = Window.partitionBy("geo_id", "year").orderBy("month")
    out = mv.select("geo_id", "year", F.lag("month").over(w).alias("from_month"), F.col("month").alias("to_month"),
                    F.lag("value").over(w).alias("prev_value"), "value")
    out = out.where(F.col("from_month").isNotNull()).withColumn("change", F.col("value") - F.col("prev_value"))
    pct = F.when(F.col("prev_value") <= 0, F.lit(0.0)).otherwise(
        F.col("change") / F.when(F.col("prev_value") > 0, F.col("prev_value")) * 100)
    return out.withColumn("pct", pct)


def mom_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change within each region-year."""
    return mom_of(monthly_values(spark, base))


def trend_flags(spark: SparkSession, base: str) -> DataFrame:
    """Declining / increasing / stable per region-year, and sharp monthly drops."""
    mv = monthly_values(spark, base)
    per = mv.groupBy("geo_id", "year").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("value", "month").alias("first_value"), F.max_by("value", "month").alias("last_value"))
    drops = mom_of(mv).groupBy("geo_id", "year").agg(F.bool_or(F.col("pct") < -30).alias("drop_event"))
    f, l_ = F.col("first_value"), F.col("last_value")
    trend = F.when(l_ < 0.8 * f, "decline").when(l_ > 1.2 * f, "increase").otherwise("stable")
    return (per.where(F.col("_n") >= 2).join(drops, ["geo_id", "year"], "left")
            .select("geo_id", "year", "first_value", "last_value", trend.alias("trend"),
                    F.coalesce(F.col("drop_event"), F.lit(False)).alias("drop_event")))


def seasonal_pattern(spark: SparkSession, base: str, y0: int = 2015, y1: int = 2023) -> DataFrame:
    """Per-month profile, peak/low flags and seasonality index per region."""
    mv = sums(dataset(spark, base, "transport-country-month").where(F.col("year").between(y0, y1)),
              ["geo_id", "year", "month"])
    prof = mv.groupBy("geo_id", "month").agg(
        F.avg("value").alias("month_avg"), F.min("value").alias("month_min"),
        F.max("value").alias("month_max"), F.count(F.lit(1)).alias("n_years"))
    per_geo = prof.groupBy("geo_id").agg(F.avg("month_avg").alias("overall"),
                                         F.stddev_pop("month_avg").alias("_sd"))
    idx = F.when(F.col("overall") != 0, F.col("_sd") / F.when(F.col("overall") != 0, F.col("overall")) * 100)
    per_geo = per_geo.withColumn("seasonality_index", idx)
    strength = (F.when(F.col("seasonality_index") > 15, "High")
                .when(F.col("seasonality_index") > 8, "Moderate").otherwise("Low"))
    return prof.join(per_geo, "geo_id").select(
        "geo_id", "month", "month_avg", "month_min", "month_max", "n_years", "overall",
        (F.col("month_avg") > 1.1 * F.col("overall")).alias("is_peak"),
        (F.col("month_avg") < 0.9 * F.col("overall")).alias("is_low"),
        "seasonality_index", strength.alias("strength"))


def timeseries_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median, spread, least-squares slope, CAGR and total change per region."""
    per = sums(dataset(spark, base, "transport-country-year"), ["geo_id", "year"])
    v, y = F.col("value"), F.col("year").cast("double")
    agg = per.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg(v).alias("mean"), F.median(v).alias("median"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.regr_slope(v, y).alias("slope"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by(v, "year").alias("_first"), F.max_by(v, "year").alias("_last"))
    first, last = F.col("_first"), F.col("_last")
    span = (F.col("last_year") - F.col("first_year")).cast("double")
    cagr = F.when((first > 0) & (F.col("n_years") > 1) & (span > 0),
                  F.pow(last / F.when(first > 0, first), F.lit(1.0) / F.when(span > 0, span)) - 1)
    return agg.select("geo_id", "n_years", "mean", "median", "std", "min", "max", "slope",
                      "first_year", "last_year", cagr.alias("cagr"),
                      (first - last).alias("total_reduction"),
                      pct_of(last - first, first).alias("pct_change"))


def monthly_downscale(spark: SparkSession, base: str) -> DataFrame:
    """Annual power totals spread over months with twelve fixed weights."""
    per = sums(dataset(spark, base, "power-country-year"), ["geo_id", "year"], "annual")
    weights = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.lit(w).alias("weight"))
                        for i, w in enumerate(MONTH_WEIGHTS)])
    out = per.select("geo_id", "year", "annual", F.explode(weights).alias("_w"))
    return out.select("geo_id", "year", F.col("_w.month").alias("month"), "annual",
                      F.col("_w.weight").alias("weight"), (F.col("annual") * F.col("_w.weight")).alias("value"))


def year_extend(spark: SparkSession, base: str, base_year: int = 2020, first: int = 2000, last: int = 2023,
                slope: float = 0.02) -> DataFrame:
    """City series 2000-2023 from the base-year value with a linear trend factor."""
    df = dataset(spark, base, "transport-city-year").where(
        (F.col("year") == base_year) & F.col("geo_id").isNotNull())
    per = sums(df, ["geo_id"], "base")
    out = per.select("geo_id", "base", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    factor = F.lit(1.0) + (F.col("year") - base_year) * slope
    return out.select("geo_id", "year", factor.alias("factor"), (F.col("base") * factor).alias("value"))


def decompose(monthly: DataFrame, series: list[str]) -> DataFrame:
    """Add trend (centred 2x12 moving average) and seasonal (monthly effect) to (series, year, month, value).

    The moving average needs the 13 consecutive calendar months around each
    point; a range frame over a month index makes gaps count as missing.
    """
    idx = (F.col("year") * 12 + F.col("month") - 1).cast("bigint")
    w = Window.partitionBy(*series).orderBy("_t").rangeBetween(-6, 6)
    total, cnt = F.sum("value").over(w), F.count(F.lit(1)).over(w)
    ends = F.first("value").over(w) + F.last("value").over(w)
    staged = monthly.withColumn("_t", idx).withColumn("trend", F.when(cnt == 13, (total - 0.5 * ends) / 12))
    raw_season = staged.groupBy(*series, "month").agg(F.avg(F.col("value") - F.col("trend")).alias("_raw"))
    centre = raw_season.groupBy(*series).agg(F.avg("_raw").alias("_centre"))
    season = raw_season.join(centre, series).select(*series, "month", (F.col("_raw") - F.col("_centre")).alias("seasonal"))
    return staged.join(season, [*series, "month"], "left").select(*series, "year", "month", "value", "trend", "seasonal")


def classical_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Centred 2x12 moving-average trend, monthly seasonal effect and residual per region."""
    monthly = sums(dataset(spark, base, "transport-country-month"), ["geo_id", "year", "month"])
    return decompose(monthly, ["geo_id"]).withColumn("residual", F.col("value") - F.col("trend") - F.col("seasonal"))


def anomalies(monthly: DataFrame, series: list[str]) -> DataFrame:
    """The twentieth of each series' months that deviate most from trend plus season, ties to the earlier month.

    Deviations that differ by less than a billionth of the series' largest
    value are ties, so that the choice does not depend on the unit.
    """
    known = decompose(monthly, series).where(F.col("trend").isNotNull()).withColumn("expected", F.col("trend") + F.col("seasonal"))
    known = known.withColumn("deviation", F.col("value") - F.col("expected"))
    whole = Window.partitionBy(*series)
    size = F.round(F.coalesce(F.try_divide(F.abs("deviation"), F.max(F.abs("value")).over(whole)), F.lit(0.0)), 9)
    ranked = known.withColumns({"_n": F.count(F.lit(1)).over(whole), "_size": size}).withColumn(
        "_r", F.row_number().over(whole.orderBy(F.desc("_size"), "year", "month")))
    return ranked.where(F.col("_r") <= F.floor(F.col("_n") / 20)).select(
        *series, "year", "month", "value", "expected", "deviation",
        (F.try_divide("deviation", "expected") * 100).alias("deviation_pct"))


def emission_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Unusual months of every monthly series, with the expected value and the deviation; identical rows count once."""
    facts = _facts(spark, base).where(F.col("file_id").endswith("-month") & F.col("month").isNotNull()).distinct()
    return anomalies(sums(facts, ["file_id", "geo_id", "year", "month"]), ["file_id", "geo_id"])


def range_hint(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: true year and emission ranges and region count."""
    return _facts(spark, base).groupBy("file_id").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.countDistinct("year").alias("n_years"),
        F.min("emissions_tonnes").alias("min_tonnes"), F.max("emissions_tonnes").alias("max_tonnes"),
        F.countDistinct("geo_id").alias("n_regions"))


# ---- reference SQL (DuckDB dialect) for the queries above ----------------------------------

YOY_CHANGE_SQL = """
WITH s AS (
  SELECT country_name, year, SUM(emissions_tonnes) AS v FROM emission_facts
  WHERE file_id = 'transport-country-year' AND country_name IS NOT NULL AND year IN (2019, 2020)
  GROUP BY country_name, year),
p AS (
  SELECT country_name, MAX(CASE WHEN year = 2019 THEN v END) AS base_value,
         MAX(CASE WHEN year = 2020 THEN v END) AS compare_value FROM s GROUP BY country_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY base_value - compare_value DESC, country_name) AS INTEGER) AS rank,
       country_name, base_value, compare_value, base_value - compare_value AS delta,
       CASE WHEN base_value <> 0 THEN (base_value - compare_value) / base_value * 100 END AS pct
FROM p WHERE base_value IS NOT NULL AND compare_value IS NOT NULL
ORDER BY rank LIMIT 10
"""

YOY_CHANGE_SIGNED_SQL = """
WITH s AS (
  SELECT geo_id, year, SUM(emissions_tonnes) AS v FROM emission_facts
  WHERE file_id = 'transport-admin1-year' AND geo_id IS NOT NULL AND year IN (2019, 2020)
  GROUP BY geo_id, year),
p AS (
  SELECT geo_id, MAX(CASE WHEN year = 2019 THEN v END) AS base_value,
         MAX(CASE WHEN year = 2020 THEN v END) AS compare_value FROM s GROUP BY geo_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY compare_value - base_value, geo_id) AS INTEGER) AS rank,
       geo_id, base_value, compare_value, compare_value - base_value AS change,
       (compare_value - base_value) / base_value * 100 AS change_pct
FROM p WHERE base_value > 0 AND compare_value IS NOT NULL
ORDER BY rank LIMIT 10
"""

RANKINGS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY emissions_tonnes DESC NULLS LAST, geo_id NULLS LAST,
                                     geo_name NULLS LAST, country_name NULLS LAST) AS INTEGER) AS rank,
       geo_id, geo_name, country_name, emissions_tonnes
FROM emission_facts WHERE file_id = 'transport-admin1-year' AND year = 2020
QUALIFY rank <= 10
"""

TREND_BY_YEAR_SQL = """
SELECT year, total FROM (
  SELECT year, SUM(emissions_tonnes) AS total FROM emission_facts WHERE file_id = 'power-country-year'
  GROUP BY year ORDER BY year DESC LIMIT 5) ORDER BY year
"""

TOP_ENTITIES_TOTAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC NULLS LAST, geo_name NULLS LAST, country_name NULLS LAST)
            AS INTEGER) AS rank, geo_name, country_name, total
FROM (SELECT geo_name, country_name, SUM(emissions_tonnes) AS total FROM emission_facts
      WHERE file_id = 'transport-city-year' GROUP BY geo_name, country_name)
QUALIFY rank <= 10
"""

TOPK_PER_YEAR_SQL = """
SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY value DESC, geo_id NULLS LAST) AS INTEGER) AS rank,
       geo_id, value
FROM (SELECT year, geo_id, SUM(emissions_tonnes) AS value FROM emission_facts
      WHERE file_id = 'transport-city-year' GROUP BY year, geo_id HAVING SUM(emissions_tonnes) IS NOT NULL)
QUALIFY rank <= 5
"""

EQUIVALENCES_SQL = """
SELECT geo_id, year, tonnes, CAST(TRUNC(tonnes / 4.6) AS BIGINT) AS cars,
       CAST(TRUNC(tonnes / 0.02) AS BIGINT) AS trees, CAST(TRUNC(tonnes / 7.5) AS BIGINT) AS homes
FROM (SELECT geo_id, year, SUM(emissions_tonnes) AS tonnes FROM emission_facts
      WHERE file_id = 'transport-country-year' GROUP BY geo_id, year)
WHERE tonnes IS NOT NULL
"""

MONTHLY_DOWNSCALE_SQL = """
WITH a AS (SELECT geo_id, year, SUM(emissions_tonnes) AS annual FROM emission_facts
           WHERE file_id = 'power-country-year' GROUP BY geo_id, year HAVING SUM(emissions_tonnes) IS NOT NULL),
w AS (SELECT * FROM (VALUES (1, 0.095), (2, 0.090), (3, 0.085), (4, 0.080), (5, 0.075), (6, 0.070),
                            (7, 0.075), (8, 0.080), (9, 0.085), (10, 0.090), (11, 0.095), (12, 0.100))
      AS t(month, weight))
SELECT geo_id, year, month, annual, CAST(weight AS DOUBLE) AS weight, annual * CAST(weight AS DOUBLE) AS value
FROM a, w
"""

YEAR_EXTEND_SQL = """
WITH b AS (SELECT geo_id, SUM(emissions_tonnes) AS base FROM emission_facts
           WHERE file_id = 'transport-city-year' AND year = 2020 AND geo_id IS NOT NULL
           GROUP BY geo_id HAVING SUM(emissions_tonnes) IS NOT NULL)
SELECT geo_id, CAST(y AS INTEGER) AS year, 1.0 + (y - 2020) * CAST(0.02 AS DOUBLE) AS factor,
       base * (1.0 + (y - 2020) * CAST(0.02 AS DOUBLE)) AS value
FROM b, range(2000, 2024) AS r(y)
"""

RANGE_HINT_SQL = """
SELECT file_id, MIN(year) AS min_year, MAX(year) AS max_year, COUNT(DISTINCT year) AS n_years,
       MIN(emissions_tonnes) AS min_tonnes, MAX(emissions_tonnes) AS max_tonnes,
       COUNT(DISTINCT geo_id) AS n_regions
FROM emission_facts GROUP BY file_id
"""

SECTOR_BREAKDOWN_SQL = """
WITH t AS (SELECT year, regexp_extract(file_id, '^(.*)-country-year$', 1) AS sector, SUM(emissions_tonnes) AS total
           FROM emission_facts WHERE file_id LIKE '%-country-year' GROUP BY year, sector
           HAVING SUM(emissions_tonnes) IS NOT NULL)
SELECT year, sector, total, total / SUM(total) OVER (PARTITION BY year) * 100 AS share_pct,
       CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY total DESC, sector) AS INTEGER) AS sector_rank,
       SUM(total) OVER (PARTITION BY year) AS all_sectors_total
FROM t
"""
