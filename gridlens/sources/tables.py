"""Readers for the input tables, always with a declared schema.

Declaring the schema avoids schema inference on every read and pins column
types (timestamps are UTC instants). Parquet scans keep predicate pushdown and
column pruning because every job selects and filters through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

EMISSION_GRID = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("time_raw", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

REGION_SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("geo_code", T.StringType()),
    T.StructField("geo_name", T.StringType()),
    T.StructField("admin1_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("ring_no", T.IntegerType()),
    T.StructField("vertices", T.ArrayType(POINT)),
])

CITY_PLACES = T.StructType([
    T.StructField("city_key", T.LongType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("admin1_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("outline", T.ArrayType(POINT)),
])

EMISSION_FACTS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("geo_id", T.StringType()),
    T.StructField("geo_name", T.StringType()),
    T.StructField("admin1_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("emissions_tonnes", T.DoubleType()),
])

CATALOG_COLUMN = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("units", T.StringType()),
])

DATASET_CATALOG = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("spatial_res", T.StringType()),
    T.StructField("temporal_res", T.StringType()),
    T.StructField("temporal_coverage", T.StringType()),
    T.StructField("columns", T.ArrayType(CATALOG_COLUMN)),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("path", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("execution_time_ms", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])

QUESTION_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("question_id", T.IntegerType()),
    T.StructField("question", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

ASSET_EMISSIONS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("sector", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("reports", T.ArrayType(T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("tonnes", T.DoubleType()),
    ]))),
])

SCHEMAS: dict[str, T.StructType] = {
    "emission_grid": EMISSION_GRID,
    "region_shapes": REGION_SHAPES,
    "city_places": CITY_PLACES,
    "emission_facts": EMISSION_FACTS,
    "dataset_catalog": DATASET_CATALOG,
    "request_log": REQUEST_LOG,
    "question_runs": QUESTION_RUNS,
    "asset_emissions": ASSET_EMISSIONS,
}


def table_path(base: str, name: str) -> str:
    """Location of a table below a data folder (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A pattern that matches ``path`` alone: given a pattern, a file stream accepts a single file as well as a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def emission_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "emission_grid")


def region_shapes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "region_shapes")


def city_places(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_places")


def emission_facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "emission_facts")


def dataset_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dataset_catalog")


def request_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_log")


def question_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "question_runs")


def asset_emissions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "asset_emissions")
