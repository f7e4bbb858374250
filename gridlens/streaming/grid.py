"""Incremental country x month totals as grid files arrive.

The cell -> country mapping is computed once in batch and is static during
the stream. All files that wait make one micro-batch, so a backlog rewrites each
month once. Each micro-batch of delivered rows is merged into a current-value
store partitioned by (sector, month_start): the touched partitions are read
back, unioned with the batch, reduced to the latest received value per
(sector, cell, month) and overwritten. Country sums are then recomputed for
the touched (sector, month) partitions only and overwritten. Late files of
older years and corrected re-deliveries simply touch their own months again;
replays are idempotent because each write is a function of the store.
Each touched partition also gets a zero row without region, so it is replaced
even if no mapped value is left; zero sums are dropped when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.grid import staged_grid
from gridlens.session import scratch
from gridlens.sources.tables import EMISSION_GRID, stream_path
from gridlens.streaming.request_log import _exists


STORE = "cell_id long, received_at timestamp, value double, sector string, month_start date"
TOTALS = "region_id string, emissions_tonnes double, sector string, month_start date"


def grid_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming read of the grid table at ``path``: one Parquet file, or a folder in which files arrive."""
    return spark.readStream.schema(EMISSION_GRID).parquet(stream_path(path))


def _overwrite(df: DataFrame, path: str, parts: list[str]) -> None:
    """Replace the partitions that occur in ``df``, each by one file."""
    df.repartition(*parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


class RegionMonthSink:
    """foreachBatch handler maintaining the current store and the country-month totals."""

    def __init__(self, mapping: DataFrame, out_dir: str):
        self.mapping = mapping.select("cell_id", "region_id")
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = staged_grid(batch).select("sector", "cell_id", "month_start", "value", "received_at")
        touched = new.select("sector", "month_start").distinct()
        store_path = f"{self.out}/current"
        if _exists(spark, store_path):
            old = spark.read.schema(STORE).parquet(store_path).join(F.broadcast(touched), ["sector", "month_start"])
            rows = old.unionByName(new.select(*old.columns))
        else:
            rows = new
        latest = F.max(F.struct("received_at", "value")).alias("_l")
        current = (rows.groupBy("sector", "cell_id", "month_start").agg(latest)
                   .select("sector", "cell_id", "month_start", F.col("_l.received_at").alias("received_at"),
                           F.col("_l.value").alias("value")))
        with scratch(current) as current:
            _overwrite(current, store_path, ["sector", "month_start"])
            sums = (current.where(F.col("value").isNotNull()).join(self.mapping, "cell_id")
                    .groupBy("sector", "region_id", "month_start").agg(F.sum("value").alias("emissions_tonnes")))
            none = current.select("sector", F.lit(None).cast("string").alias("region_id"), "month_start",
                                  F.lit(0.0).alias("emissions_tonnes")).distinct()
            _overwrite(sums.unionByName(none), f"{self.out}/country_month", ["sector", "month_start"])


def run_region_month_stream(spark: SparkSession, path: str, mapping: DataFrame, out_dir: str,
                            checkpoint: str, available_now: bool = True):
    writer = (grid_stream(spark, path).writeStream.foreachBatch(RegionMonthSink(mapping, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_region_month(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.schema(TOTALS).parquet(f"{out_dir.rstrip('/')}/country_month")
    return df.where(F.col("emissions_tonnes") != 0).select(
        "sector", "region_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "emissions_tonnes")
