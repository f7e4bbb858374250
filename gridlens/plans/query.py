"""Declarative dataset queries over the served facts.

A ``QuerySpec`` (file_id, select, where, group_by, aggregations, having,
computed, order_by, limit, offset) becomes one lazy DataFrame plan:

    scan -> filter -> [groupBy/agg -> having] -> computed -> order -> offset/limit

Filters on stored columns reach the Parquet scan as pushed filters; grouping
uses Spark's partial aggregation; ordered pages plan as a take-ordered limit.
Two output-name dialects exist: ``{column}_{function}`` (suffix, default)
and ``{function}_{column}`` (prefix).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.formulas import FormulaError, add_formulas
from gridlens.operators.topk import numbered_page
from gridlens.session import materialize, output_path
from gridlens.sources import tables

MAX_LIMIT = 5000
RESPONSE_CAP = 1000
MEASURES = ("emissions_tonnes", "MtCO2")

# Aggregate function names accepted in specs -> (output suffix, Spark aggregate).
AGGREGATES = {
    "sum": ("sum", F.sum),
    "avg": ("avg", F.avg),
    "mean": ("avg", F.avg),
    "min": ("min", F.min),
    "max": ("max", F.max),
    "count": ("count", F.count),
    "distinct": ("distinct_count", F.countDistinct),
    "std": ("stddev", F.stddev_samp),
    "stddev": ("stddev", F.stddev_samp),
    "variance": ("variance", F.var_samp),
}


class QueryError(ValueError):
    """A request that cannot be run (unknown column, bad operator, limit too large)."""


@dataclass
class QuerySpec:
    file_id: str
    select: list[str] = field(default_factory=list)
    where: dict[str, Any] = field(default_factory=dict)
    group_by: list[str] = field(default_factory=list)
    aggregations: dict[str, str] = field(default_factory=dict)
    having: dict[str, Any] = field(default_factory=dict)
    computed: dict[str, str] = field(default_factory=dict)
    order_by: list[str] = field(default_factory=list)
    limit: int | None = 20
    offset: int = 0
    style: str = "suffix"

    def validate(self) -> None:
        if self.limit is not None and self.limit > MAX_LIMIT:
            raise QueryError(f"limit {self.limit} exceeds {MAX_LIMIT}")
        if self.offset < 0:
            raise QueryError("offset must be >= 0")


# ---- predicates --------------------------------------------------------------

def contains_ci(col: Column, text: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.contains(F.lower(col.cast("string")), F.lower(F.lit(text)))


def condition(col: Column, cond: Any) -> Column:
    """One where/having condition on a column; comparisons with null are false."""
    if isinstance(cond, list):
        return col.isin(*cond) if cond else F.lit(False)
    if not isinstance(cond, dict):
        return col == F.lit(cond)
    parts = []
    for op, arg in cond.items():
        op = op.lstrip("$")
        if op == "in":
            parts.append(col.isin(*arg) if arg else F.lit(False))
        elif op == "between":
            lo, hi = arg
            parts.append(col.between(F.lit(lo), F.lit(hi)))
        elif op == "gte":
            parts.append(col >= F.lit(arg))
        elif op == "lte":
            parts.append(col <= F.lit(arg))
        elif op == "gt":
            parts.append(col > F.lit(arg))
        elif op == "lt":
            parts.append(col < F.lit(arg))
        elif op == "ne":
            parts.append(col != F.lit(arg))
        elif op == "eq":
            parts.append(col == F.lit(arg))
        elif op == "contains":
            parts.append(contains_ci(col, str(arg)))
        else:
            raise QueryError(f"unknown operator {op!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return F.coalesce(out, F.lit(False))


def where_clause(where: dict[str, Any], columns: list[str]) -> Column:
    out = F.lit(True)
    for name, cond in where.items():
        if name not in columns:
            raise QueryError(f"unknown column {name!r}")
        out = out & condition(F.col(name), cond)
    return out


def having_condition(col: Column, cond: Any) -> Column:
    """HAVING: like where, but ``contains`` is case-sensitive."""
    if isinstance(cond, dict) and "contains" in cond:
        rest = {k: v for k, v in cond.items() if k != "contains"}
        base = F.coalesce(F.contains(col.cast("string"), F.lit(str(cond["contains"]))), F.lit(False))
        return base & condition(col, rest) if rest else base
    return condition(col, cond)


# ---- aggregation ---------------------------------------------------------------

def aggregate_name(column: str, func: str, style: str) -> str:
    suffix = AGGREGATES[func][0]
    return f"{column}_{suffix}" if style == "suffix" else f"{func}_{column}"


def aggregate(df: DataFrame, group_by: list[str], aggregations: dict[str, str],
              style: str = "suffix") -> DataFrame:
    """Grouped (or global) aggregation; group keys keep nulls as a group."""
    if not aggregations:
        measures = [m for m in MEASURES if m in df.columns]
        aggs = [F.sum(m).alias(m) for m in measures]
        out = df.groupBy(*group_by).agg(*aggs)
        if "MtCO2" not in df.columns and "emissions_tonnes" in df.columns:
            out = out.withColumn("MtCO2", F.col("emissions_tonnes") / 1e6)
        return out
    aggs = []
    for column, func in aggregations.items():
        func = func.lower()
        if func not in AGGREGATES:
            raise QueryError(f"unknown aggregate {func!r}")
        if column not in df.columns:
            raise QueryError(f"unknown column {column!r}")
        aggs.append(AGGREGATES[func][1](F.col(column)).alias(aggregate_name(column, func, style)))
    return df.groupBy(*group_by).agg(*aggs)


# ---- computed columns ------------------------------------------------------------

def computed_columns(df: DataFrame, specs: dict[str, str]) -> DataFrame:
    """Add user-computed columns, written as formulas over the result's columns."""
    try:
        return add_formulas(df, specs)
    except FormulaError as e:
        raise QueryError(str(e)) from e


# ---- ordering --------------------------------------------------------------------

def order_columns(order_by: list[str], columns: list[str], aliases: dict[str, str] | None = None) -> list[Column]:
    """'col [ASC|DESC]' items to sort columns with nulls last in both directions."""
    out = []
    for item in order_by:
        parts = item.split()
        name = parts[0]
        desc = len(parts) > 1 and parts[1].upper() == "DESC"
        if aliases and name not in columns and name in aliases:
            name = aliases[name]
        if name not in columns:
            raise QueryError(f"unknown order column {name!r}")
        out.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_last())
    return out


def run_query(facts: DataFrame, spec: QuerySpec, with_position: bool = False) -> DataFrame:
    """Build the plan of one dataset query (lazy)."""
    spec.validate()
    df = facts.where(F.col("file_id") == spec.file_id).drop("file_id")
    if "MtCO2" not in df.columns:
        df = df.withColumn("MtCO2", F.col("emissions_tonnes") / 1e6)
    df = df.where(where_clause(spec.where, df.columns))
    aliases: dict[str, str] = {}
    if spec.group_by or spec.aggregations:
        df = aggregate(df, spec.group_by, spec.aggregations, spec.style)
        for c, fn in spec.aggregations.items():
            aliases.setdefault(c, aggregate_name(c, fn.lower(), spec.style))
        if spec.having:
            cond = F.lit(True)
            for name, c in spec.having.items():
                if name not in df.columns:
                    raise QueryError(f"unknown having column {name!r}")
                cond = cond & having_condition(F.col(name), c)
            df = df.where(cond)
    elif spec.select:
        missing = [c for c in spec.select if c not in df.columns]
        if missing:
            raise QueryError(f"unknown columns {missing}")
        df = df.select(*spec.select)
    if spec.computed:
        df = computed_columns(df, spec.computed)
    order = order_columns(spec.order_by, df.columns, aliases)
    tiebreak = [F.col(c).asc_nulls_last() for c in df.columns]
    if spec.limit is None:
        return df.orderBy(*order, *tiebreak) if order else df
    if with_position:
        return numbered_page(df, [*order, *tiebreak], spec.offset, spec.limit)
    page = df.orderBy(*order, *tiebreak)
    return page.offset(spec.offset).limit(spec.limit) if spec.offset else page.limit(spec.limit)


def etag(file_id: str, row_count: int, columns: list[str]) -> str:
    """First 16 hex characters of sha1('file_id:row_count:columns')."""
    text = f"{file_id}:{row_count}:{','.join(columns)}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def etag_expr(file_id: Column, row_count: Column, columns: Column) -> Column:
    """Column form of ``etag`` (columns already joined with ',')."""
    return F.substring(F.sha1(F.concat_ws(":", file_id, row_count.cast("string"), columns)), 1, 16)


@dataclass
class QueryResult:
    rows: DataFrame
    row_count: int
    etag: str


def respond(facts: DataFrame, spec: QuerySpec, with_position: bool = False) -> QueryResult:
    """Run a query once and report its row count before the response is cut to RESPONSE_CAP rows, and its etag."""
    df = materialize(run_query(facts, spec, with_position))
    n = df.count()
    clamp = max(1, min(spec.limit or RESPONSE_CAP, RESPONSE_CAP))
    return QueryResult(df if n <= clamp else df.limit(clamp), n, etag(spec.file_id, n, df.columns))


# ---- jobs ------------------------------------------------------------------------

def _facts(spark: SparkSession, base: str) -> DataFrame:
    return tables.emission_facts(spark, base)


DATASET_QUERY = QuerySpec(
    file_id="transport-city-year",
    where={"year": {"between": [2015, 2020]}, "geo_name": {"contains": "a"}},
    group_by=["country_name"], aggregations={"emissions_tonnes": "sum"},
    having={"emissions_tonnes_sum": {"gte": 1e5}},
    order_by=["emissions_tonnes_sum DESC", "country_name"], limit=20, offset=2)


def dataset_query(spark: SparkSession, base: str) -> DataFrame:
    """Filter, group, aggregate, having, order and page one served dataset; its row count and etag are written beside it."""
    answer = respond(_facts(spark, base), DATASET_QUERY, with_position=True)
    report = spark.range(1).select(F.lit(DATASET_QUERY.file_id).alias("file_id"), F.lit(answer.row_count).alias("row_count"), F.lit(answer.etag).alias("etag"))
    report.write.mode("overwrite").parquet(output_path(spark, base, "dataset_query_response"))
    return answer.rows.select("country_name", "emissions_tonnes_sum", "position")


def agg_all_funcs(spark: SparkSession, base: str) -> DataFrame:
    """Every supported aggregate, named {column}_{function}."""
    df = _facts(spark, base).where(F.col("file_id") == "transport-city-year")
    funcs = ["sum", "avg", "min", "max", "count", "stddev", "variance"]
    aggs = [AGGREGATES[f][1](F.col("emissions_tonnes")).alias(aggregate_name("emissions_tonnes", f, "suffix"))
            for f in funcs]
    aggs.insert(5, F.countDistinct("geo_id").alias("geo_id_distinct_count"))
    return df.groupBy("country_name").agg(*aggs)


def agg_default_sum(spark: SparkSession, base: str) -> DataFrame:
    """Group-by without aggregations sums the emission measures."""
    df = _facts(spark, base).where(F.col("file_id") == "transport-admin1-month")
    return aggregate(df, ["country_name", "year"], {})


def agg_count_key(spark: SparkSession, base: str) -> DataFrame:
    """COUNT on the group key itself."""
    df = _facts(spark, base).where(F.col("file_id") == "transport-city-month")
    return aggregate(df, ["iso3"], {"iso3": "count"})


def agg_prefix_names(spark: SparkSession, base: str) -> DataFrame:
    """Aggregates named {function}_{column}."""
    df = _facts(spark, base).where(F.col("file_id") == "power-admin1-year")
    aggs = [F.sum("emissions_tonnes").alias("sum_emissions_tonnes"),
            F.avg("emissions_tonnes").alias("avg_emissions_tonnes"),
            F.max("emissions_tonnes").alias("max_emissions_tonnes"),
            F.count("geo_id").alias("count_geo_id")]
    return df.groupBy("year").agg(*aggs)


def agg_having(spark: SparkSession, base: str) -> DataFrame:
    """HAVING on aggregate aliases: greater-than, between, case-sensitive contains."""
    df = _facts(spark, base).where(F.col("file_id") == "transport-city-year")
    grouped = df.groupBy("country_name").agg(F.sum("emissions_tonnes").alias("emissions_tonnes_sum"),
                                             F.count("geo_id").alias("geo_id_count"))
    having = {"emissions_tonnes_sum": {"gt": 1e5}, "geo_id_count": {"between": [10, 100000]},
              "country_name": {"contains": "a"}}
    cond = F.lit(True)
    for name, c in having.items():
        cond = cond & having_condition(F.col(name), c)
    return grouped.where(cond)


def computed_columns_job(spark: SparkSession, base: str) -> DataFrame:
    """Rounded megatonnes, floor-divided kilotonnes and share of the result total."""
    df = (_facts(spark, base).where((F.col("file_id") == "transport-country-year") & (F.col("year") == 2020))
          .select("geo_id", "geo_name", "year", "emissions_tonnes"))
    return computed_columns(df, {
        "mt": "round(emissions_tonnes / 1e6, 3)",
        "kilo_floor": "emissions_tonnes // 1000",
        "share_pct": "emissions_tonnes / sum(emissions_tonnes) * 100",
    }).withColumn("kilo_floor", F.col("kilo_floor").cast("bigint"))


#: Users' formulas, with e for emissions_tonnes.
FORMULAS = {
    "floor_mix": "e * 2 // 1000",
    "bracketed": "(e + year) // 2",
    "power_mix": "-2 ** 2 + year % 7 * 3",
    "neg_mod": "-year % 7",
    "ratio": "e / (year - 2010)",
    "above_share": "e * 2 >= sum(e) / 100",
    "total_plus": "sum(e) + 1",
    "gap": "abs(e - max(e)) / 2",
}


def computed_expressions(spark: SparkSession, base: str) -> DataFrame:
    """Users' formulas over all rows of an annual dataset, with precedence, comparisons and column totals."""
    df = (_facts(spark, base).where(F.col("file_id") == "transport-country-year")
          .select("geo_id", "year", F.col("emissions_tonnes").alias("e")))
    return computed_columns(df, FORMULAS).withColumnRenamed("e", "emissions_tonnes")


def order_limit_offset(spark: SparkSession, base: str) -> DataFrame:
    """Ordered page with nulls last in both directions, offset 10, limit 20."""
    df = _facts(spark, base).where((F.col("file_id") == "transport-city-year") & (F.col("year") == 2020))
    order = [F.col("emissions_tonnes").desc_nulls_last(), F.col("geo_id").asc_nulls_last(),
             F.col("geo_name").asc_nulls_last()]
    page = numbered_page(df, order, 10, 20)
    return page.select("position", "geo_id", "geo_name", "emissions_tonnes")


def where_contains_literal(spark: SparkSession, base: str) -> DataFrame:
    """Literal case-insensitive contains over request dataset ids and place names."""
    log = tables.request_log(spark, base)
    facts = _facts(spark, base)
    a = (log.select(F.col("file_id").alias("value")).where(F.col("value").isNotNull()).distinct()
         .where(contains_ci(F.col("value"), "_city")).select(F.lit("request_log").alias("source"), "value"))
    b = (facts.select(F.col("geo_name").alias("value")).where(F.col("value").isNotNull()).distinct()
         .where(contains_ci(F.col("value"), "ville")).select(F.lit("emission_facts").alias("source"), "value"))
    return a.unionByName(b)


def distinct_values(spark: SparkSession, base: str, file_id: str = "transport-city-year",
                    column: str = "admin1_name", limit: int = 100) -> DataFrame:
    """Distinct non-null values of one column as text, sorted, first ``limit``."""
    df = _facts(spark, base).where(F.col("file_id") == file_id)
    vals = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    return numbered_page(vals, [F.col("value").asc()], 0, limit).select("position", "value")


# ---- reference SQL (DuckDB dialect) for the queries above ----------------------------------

COMPUTED_EXPRESSIONS_SQL = """
WITH r AS (SELECT geo_id, year, emissions_tonnes AS e FROM emission_facts WHERE file_id = 'transport-country-year'),
t AS (SELECT SUM(e) AS total, MAX(e) AS top FROM r)
SELECT geo_id, year, e AS emissions_tonnes, floor(e * 2 / 1000) AS floor_mix, floor((e + year) / 2) AS bracketed,
       CAST(-4 + year % 7 * 3 AS DOUBLE) AS power_mix, CAST((7 - year % 7) % 7 AS DOUBLE) AS neg_mod,
       e / NULLIF(year - 2010, 0) AS ratio, e * 2 >= total / 100 AS above_share, total + 1 AS total_plus,
       abs(e - top) / 2 AS gap
FROM r, t
"""

AGG_ALL_FUNCS_SQL = """
SELECT country_name, SUM(emissions_tonnes) AS emissions_tonnes_sum, AVG(emissions_tonnes) AS emissions_tonnes_avg,
       MIN(emissions_tonnes) AS emissions_tonnes_min, MAX(emissions_tonnes) AS emissions_tonnes_max,
       COUNT(emissions_tonnes) AS emissions_tonnes_count, COUNT(DISTINCT geo_id) AS geo_id_distinct_count,
       STDDEV_SAMP(emissions_tonnes) AS emissions_tonnes_stddev, VAR_SAMP(emissions_tonnes) AS emissions_tonnes_variance
FROM emission_facts WHERE file_id = 'transport-city-year' GROUP BY country_name
"""

AGG_DEFAULT_SUM_SQL = """
SELECT country_name, year, SUM(emissions_tonnes) AS emissions_tonnes, SUM(emissions_tonnes) / 1e6 AS "MtCO2"
FROM emission_facts WHERE file_id = 'transport-admin1-month' GROUP BY country_name, year
"""

AGG_COUNT_KEY_SQL = """
SELECT iso3, COUNT(iso3) AS iso3_count FROM emission_facts WHERE file_id = 'transport-city-month' GROUP BY iso3
"""

AGG_PREFIX_NAMES_SQL = """
SELECT year, SUM(emissions_tonnes) AS sum_emissions_tonnes, AVG(emissions_tonnes) AS avg_emissions_tonnes,
       MAX(emissions_tonnes) AS max_emissions_tonnes, COUNT(geo_id) AS count_geo_id
FROM emission_facts WHERE file_id = 'power-admin1-year' GROUP BY year
"""

AGG_HAVING_SQL = """
SELECT country_name, SUM(emissions_tonnes) AS emissions_tonnes_sum, COUNT(geo_id) AS geo_id_count
FROM emission_facts WHERE file_id = 'transport-city-year' GROUP BY country_name
HAVING SUM(emissions_tonnes) > 1e5 AND COUNT(geo_id) BETWEEN 10 AND 100000 AND contains(country_name, 'a')
"""

SELECT_FILTER_WHERE_SQL = """
SELECT * FROM emission_facts
WHERE file_id IN ('power-admin1-month', 'waste-admin1-month') AND year BETWEEN 2010 AND 2012
  AND month >= 3 AND month <= 10 AND emissions_tonnes > 1000
  AND iso3 <> (SELECT MIN(iso3) FROM emission_facts WHERE iso3 IS NOT NULL)
"""

DATASET_QUERY_SQL = """
WITH g AS (
  SELECT country_name, SUM(emissions_tonnes) AS emissions_tonnes_sum FROM emission_facts
  WHERE file_id = 'transport-city-year' AND year BETWEEN 2015 AND 2020 AND contains(lower(geo_name), 'a')
  GROUP BY country_name HAVING SUM(emissions_tonnes) >= 1e5),
o AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY emissions_tonnes_sum DESC NULLS LAST, country_name NULLS LAST)
                     AS INTEGER) AS position FROM g)
SELECT country_name, emissions_tonnes_sum, position FROM o WHERE position BETWEEN 3 AND 22
"""

ORDER_LIMIT_OFFSET_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY emissions_tonnes DESC NULLS LAST, geo_id NULLS LAST, geo_name NULLS LAST)
              AS INTEGER) AS position, geo_id, geo_name, emissions_tonnes
  FROM emission_facts WHERE file_id = 'transport-city-year' AND year = 2020)
WHERE position BETWEEN 11 AND 30
"""

DISTINCT_VALUES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value) AS INTEGER) AS position, value FROM (
  SELECT DISTINCT admin1_name AS value FROM emission_facts
  WHERE file_id = 'transport-city-year' AND admin1_name IS NOT NULL)
QUALIFY position <= 100
"""
