"""Jobs that write tables: what they leave behind, and that a second run replaces it."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from gridlens.plans import catalog, etl, grid, query
from gridlens.session import output_path
from gridlens.sources.tables import EMISSION_GRID
from gridlens.streaming import grid as grid_stream


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_curated_grid_is_partitioned_and_replaced(spark, sf001):
    path = output_path(spark, sf001, "curated_grid")
    for _ in range(2):
        got = grid.grid_ingest(spark, sf001)
        want = grid.current_grid(spark.read.parquet(f"{sf001}/emission_grid.parquet"))
        assert same_rows(got, want.select(got.columns))
    stored = spark.read.parquet(path)
    assert {"sector", "year"} <= set(stored.columns)
    assert all("/sector=" in f and "/year=" in f for f in stored.inputFiles())


def test_region_tables_are_written(spark, sf001):
    for _ in range(2):
        months = etl.country_region_tables(spark, sf001)
    year = spark.read.parquet(output_path(spark, sf001, "regions") + "/country_year")
    want = months.groupBy("sector", "region_id", "year").agg(F.sum("emissions_tonnes").alias("want"))
    joined = year.join(want, ["sector", "region_id", "year"])
    assert joined.count() == year.count() == want.count()
    assert joined.where(F.abs(F.col("emissions_tonnes") - F.col("want")) > 1e-6 * F.abs("want")).isEmpty()


def test_content_hash_sees_a_value_move_into_a_null_column(spark):
    rows = [spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x"))]
    first, second = (r.agg(catalog.content_hash(["a", "b"])).first()[0] for r in rows)
    assert first != second


def test_region_stream_clears_totals_that_a_correction_removes(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("grid", "out", "state"))
    mapping = grid.cells(spark.createDataFrame([(1.05, 2.05)], "lat double, lon double")).select("cell_id", F.lit("AAA").alias("region_id"))

    def deliver(value: float, day: int) -> list:
        row = ("TRANSPORT", f"file{day}", 0.0, 1.05, 2.05, value, dt.datetime(2025, 1, day))
        spark.createDataFrame([dict(zip(("sector", "source_file", "time_raw", "lat", "lon", "value", "received_at"), row))],
                              EMISSION_GRID).write.mode("append").parquet(source)
        grid_stream.run_region_month_stream(spark, source, mapping, out, state)
        return [r.emissions_tonnes for r in grid_stream.read_region_month(spark, out).collect()]

    assert deliver(5.0, 1) == [5.0]
    assert deliver(7.0, 2) == [7.0]
    assert deliver(float("nan"), 3) == []


def test_dataset_query_reports_its_row_count_and_etag(spark, sf001):
    rows = query.dataset_query(spark, sf001).collect()
    report = spark.read.parquet(output_path(spark, sf001, "dataset_query_response")).collect()
    text = f"transport-city-year:{len(rows)}:country_name,emissions_tonnes_sum,position"
    assert [tuple(r) for r in report] == [("transport-city-year", len(rows), hashlib.sha1(text.encode()).hexdigest()[:16])]


def test_export_is_one_file_per_table_and_replaced(spark, tmp_path):
    rows = [(k, name) for k, name in enumerate(["a", 'say "b"', "c,d", "é", None] * 20)]
    table = spark.createDataFrame(rows, "id long, name string").repartitionByRange(4, "id")
    for named in ({"t": table.limit(3), "none": table}, {"t": table, "none": table.where("false")}):
        listing = {r.table_name: r for r in etl.export_csv(named, str(tmp_path)).collect()}
    for name, want in (("t", rows), ("none", [])):
        raw = (tmp_path / f"{name}.csv.gz").read_bytes()
        header, *got = csv.reader(gzip.decompress(raw).decode().splitlines(), escapechar="\\", doublequote=False)
        assert header == ["id", "name"] and got == [[str(k), v or ""] for k, v in want]
        assert (listing[name].n_rows, listing[name].n_columns, listing[name].sha256) == (len(want), 2, hashlib.sha256(raw).hexdigest())
    assert len(gzip.decompress((tmp_path / "manifest.csv.gz").read_bytes()).splitlines()) == 3
