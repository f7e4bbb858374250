"""Writing several query results at once, as JSON lines, one folder per query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans import metrics
from gridlens.session import output_path

EXPORTED: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "yoy_change": metrics.yoy_change,
    "rankings": metrics.rankings,
    "trend_by_year": metrics.trend_by_year,
    "top_emitters": metrics.top_emitters,
    "concentration": metrics.concentration,
}


def export_json(results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each result as JSON lines below ``out_dir/<name>`` (overwrite) and list them."""
    spark = next(iter(results.values())).sparkSession
    rows = []
    for name, df in results.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
        rows.append((name, spark.read.schema(df.schema).json(path).count(), "json", path))
    return spark.createDataFrame(rows, "query_name string, n_rows bigint, format string, path string")


def multi_result_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export the headline metric results as JSON lines with a listing."""
    results = {name: fn(spark, base) for name, fn in EXPORTED.items()}
    return export_json(results, out_dir or output_path(spark, base, "multi_result_export"))
