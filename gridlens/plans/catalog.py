"""Dataset catalog jobs: profiles, schema and coverage checks, fingerprints, publishing.

Every check runs over all datasets in one job: the facts are aggregated once
per ``file_id`` (partial aggregation) and joined to the catalog, which has
one row per declared dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridlens.functions import ids, labels
from gridlens.plans.query import etag_expr
from gridlens.session import materialize, output_path
from gridlens.sources import tables

FACT_COLUMNS = ["geo_id", "geo_name", "admin1_name", "country_name", "iso3", "year", "month", "emissions_tonnes"]

# Declared type names -> type family; served column types -> family.
TYPE_FAMILIES = {
    "VARCHAR": "VARCHAR", "TEXT": "VARCHAR", "CHAR": "VARCHAR",
    "INTEGER": "INTEGER", "INT": "INTEGER", "BIGINT": "INTEGER",
    "DOUBLE": "DOUBLE", "FLOAT": "DOUBLE", "REAL": "DOUBLE", "NUMERIC": "DOUBLE",
}
SERVED_FAMILIES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "INTEGER", "double": "DOUBLE"}

DEFAULT_COVERAGE = "2000-2023"


def family_of(type_name: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in TYPE_FAMILIES.items() for x in kv])
    t = F.upper(F.trim(type_name))
    return F.coalesce(mapping[t], t)


def fact_profile(facts: DataFrame) -> DataFrame:
    """Per file_id: rows, entities, year range and which columns have a value."""
    present = [F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in FACT_COLUMNS]
    return facts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("geo_id").alias("n_entities"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        *present)


def actual_columns(profile: DataFrame, facts_schema) -> Column:
    """Array of struct(name, family) for the columns with at least one value."""
    fam = {f.name: SERVED_FAMILIES.get(f.dataType.simpleString(), f.dataType.simpleString().upper())
           for f in facts_schema.fields}
    items = [F.when(F.col(f"_has_{c}"), F.struct(F.lit(c).alias("name"), F.lit(fam[c]).alias("family")))
             for c in FACT_COLUMNS]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def schema_report(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    prof = fact_profile(facts)
    joined = catalog.select("file_id", "columns").join(prof, "file_id", "left")
    declared = F.transform(F.col("columns"), lambda c: F.struct(c["name"].alias("name"),
                                                              family_of(c["type"]).alias("family")))
    actual = F.coalesce(actual_columns(prof, facts.schema),
                        F.array().cast("array<struct<name:string,family:string>>"))
    staged = joined.select("file_id", F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
                           declared.alias("_decl"), actual.alias("_act"))
    decl_names = F.transform("_decl", lambda x: x["name"])
    act_names = F.transform("_act", lambda x: x["name"])
    missing = F.array_sort(F.array_distinct(F.array_except(decl_names, act_names)))
    extra = F.array_sort(F.array_distinct(F.array_except(act_names, decl_names)))
    mismatch = F.array_sort(F.array_distinct(F.transform(
        F.filter("_decl", lambda d: F.exists("_act", lambda a: (a["name"] == d["name"]) & (a["family"] != d["family"]))),
        lambda d: d["name"])))
    out = staged.select("file_id", "row_count", missing.alias("missing"), extra.alias("extra"),
                        mismatch.alias("type_mismatch"))
    return out.select(
        "*", F.size("missing").alias("n_errors"),
        (F.size("extra") + F.size("type_mismatch") + F.when(F.col("row_count") == 0, 1).otherwise(0)).alias("n_warnings"),
        (F.size("missing") == 0).alias("valid"))


def coverage_report(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    prof = facts.groupBy("file_id").agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                                        F.count(F.lit(1)).alias("_n"))
    cov = F.col("temporal_coverage")
    start = F.try_to_number(F.regexp_extract(cov, r"^\s*(\d{4})\s*-", 1), F.lit("9999")).cast("int")
    end = F.try_to_number(F.regexp_extract(cov, r"-\s*(\d{4})\s*$", 1), F.lit("9999")).cast("int")
    staged = catalog.select("file_id", "temporal_coverage",
                            F.when(cov.isNotNull(), start).alias("declared_start"),
                            F.when(cov.isNotNull(), end).alias("declared_end")).join(prof, "file_id", "left")
    lo, hi, ds, de = F.col("min_year"), F.col("max_year"), F.col("declared_start"), F.col("declared_end")
    status = (F.when(F.col("_n").isNull(), "empty")
              .when(cov.isNull(), "undeclared")
              .when((lo < ds) | (hi > de), "extends beyond")
              .when((lo > ds) | (hi < de), "narrower")
              .otherwise("matches"))
    return staged.select("file_id", "declared_start", "declared_end", "min_year", "max_year", status.alias("status"))


def validation_report(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    sch = schema_report(catalog, facts)
    cov = coverage_report(catalog, facts).select("file_id", F.col("status").alias("coverage_status"))
    out = sch.join(cov, "file_id")
    extra_warn = F.when(~F.col("coverage_status").isin("matches", "empty"), 1).otherwise(0)
    return out.select("file_id", "row_count", "valid", "n_errors",
                      (F.col("n_warnings") + extra_warn).alias("n_warnings"), "coverage_status")


def validation_summary(report: DataFrame) -> DataFrame:
    return report.agg(F.count(F.lit(1)).alias("total"), F.count_if("valid").alias("valid"),
                      F.count_if(~F.col("valid")).alias("invalid"))


def content_hash(cols: list[str]) -> Column:
    """Order-insensitive 64-bit hash of a multiset of rows: sum of row hashes modulo 2^64.

    The sum is exact in DECIMAL(38,0) (no overflow for any realistic row
    count) and wrapped to a signed 64-bit value, so it does not depend on row
    order or partitioning. The hash function skips nulls; their places are hashed
    beside the values.
    """
    total = F.sum(F.xxhash64(*[F.col(c) for c in cols], *[F.isnull(c) for c in cols]).cast("decimal(38,0)"))
    two64 = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    wrapped = F.pmod(total, two64)
    return F.when(wrapped >= F.lit(str(2 ** 63)).cast("decimal(38,0)"), wrapped - two64).otherwise(wrapped).cast("bigint")


# ---- jobs ------------------------------------------------------------------------

def schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Declared columns and types of each dataset versus the served data."""
    return schema_report(tables.dataset_catalog(spark, base), tables.emission_facts(spark, base))


def temporal_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Actual year range of each dataset versus its declared coverage."""
    return coverage_report(tables.dataset_catalog(spark, base), tables.emission_facts(spark, base))


def validate_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Schema and coverage checks of every catalogued dataset in one job."""
    report = materialize(validation_report(tables.dataset_catalog(spark, base), tables.emission_facts(spark, base)))
    write_validation(report, output_path(spark, base, "validation"))
    return report


def write_validation(report: DataFrame, out_dir: str) -> None:
    """Write the per-dataset report and the total/valid/invalid summary (overwrite)."""
    report.write.mode("overwrite").json(f"{out_dir.rstrip('/')}/datasets")
    validation_summary(report).write.mode("overwrite").json(f"{out_dir.rstrip('/')}/summary")


def catalog_profile(spark: SparkSession, base: str) -> DataFrame:
    """Dataset listing with declared metadata and computed counts and year range."""
    cat = tables.dataset_catalog(spark, base)
    prof = tables.emission_facts(spark, base).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("geo_id").alias("n_entities"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return cat.join(prof, "file_id", "left").select(
        "file_id", ids.file_sector("file_id").alias("sector"), "level", "grain", "units", "spatial_res",
        F.coalesce(F.col("temporal_coverage"), F.lit(DEFAULT_COVERAGE)).alias("declared_coverage"),
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.col("n_entities"), F.lit(0)).alias("n_entities"), "min_year", "max_year")


def table_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Row count, etag and order-insensitive content hash per dataset."""
    cat = tables.dataset_catalog(spark, base)
    facts = tables.emission_facts(spark, base)
    prof = facts.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"),
                                        content_hash(["file_id", *FACT_COLUMNS]).alias("content_hash"))
    out = cat.select("file_id", F.concat_ws(",", F.transform("columns", lambda c: c["name"])).alias("columns")) \
        .join(prof, "file_id", "left")
    rc = F.coalesce(F.col("row_count"), F.lit(0))
    return out.select("file_id", rc.alias("row_count"), "columns",
                      etag_expr(F.col("file_id"), rc, F.col("columns")).alias("etag"),
                      F.coalesce(F.col("content_hash"), F.lit(0)).cast("bigint").alias("content_hash"))


# ---- served facts --------------------------------------------------------------------

def cleaned_facts(facts: DataFrame) -> DataFrame:
    """Label columns without BOMs and padding; missing names 'Unknown', codes ''."""
    country_ds = F.col("file_id").contains("-country-")
    return facts.select(
        "file_id", "geo_id",
        labels.unknown_if_missing("geo_name").alias("geo_name"),
        F.when(country_ds & F.col("admin1_name").isNull(), F.lit(None).cast("string"))
         .otherwise(labels.unknown_if_missing("admin1_name")).alias("admin1_name"),
        labels.unknown_if_missing("country_name").alias("country_name"),
        labels.iso_code("iso3").alias("iso3"),
        "year", "month", "emissions_tonnes")


def clean_labels(spark: SparkSession, base: str) -> DataFrame:
    """All served facts with cleaned labels (duplicates kept)."""
    return cleaned_facts(tables.emission_facts(spark, base))


def unit_mtco2(spark: SparkSession, base: str) -> DataFrame:
    """All served facts plus MtCO2 = emissions_tonnes / 1e6."""
    return tables.emission_facts(spark, base).withColumn("MtCO2", F.col("emissions_tonnes") / 1e6)


def published_facts(facts: DataFrame) -> DataFrame:
    out = cleaned_facts(facts).withColumn("MtCO2", F.col("emissions_tonnes") / 1e6).dropDuplicates()
    return out.withColumns({
        "units": F.lit("tonnes CO2"),
        "temporal_res": F.when(F.col("file_id").endswith("-month"), "monthly").otherwise("annual"),
    })


#: Database of the published tables.
PUBLISHED = "published_emissions"


def publish(published: DataFrame, catalog: DataFrame, path: str, database: str = PUBLISHED) -> DataFrame:
    """Write one table per dataset, by year and falling emissions, register each in the session's catalog, and return all rows as written.

    A table is named as its dataset, with _ for other characters than letters and
    digits, and has the declared title, roles and units as comments. Datasets that
    the catalog does not declare are published without. A second run replaces
    rows and tables. Ranges of years share the work, however large one dataset is.
    """
    spark = published.sparkSession
    name = F.regexp_replace("file_id", "[^A-Za-z0-9]+", "_")
    order = ["dataset", "year", F.desc_nulls_last("emissions_tonnes")]
    (published.withColumn("dataset", name).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("dataset").parquet(path))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{path}_database'")
    declared = {row["name"]: row for row in catalog.select(name.alias("name"), "title", "columns").collect()}  # one row per dataset
    written = spark.read.schema(StructType([*published.schema, StructField("dataset", StringType())])).parquet(path)
    for (dataset,) in written.select("dataset").distinct().collect():
        row = declared.get(dataset)
        comments = {c["name"]: ", ".join(filter(None, [c["role"], c["units"]])) for c in (row["columns"] or [] if row else [])}
        fields = [StructField(f.name, f.dataType, True, {"comment": comments[f.name]} if comments.get(f.name) else None) for f in published.schema]
        spark.sql(f"DROP TABLE IF EXISTS {database}.{dataset}")  # an external table: its files stay
        spark.catalog.createTable(f"{database}.{dataset}", f"{path}/dataset={dataset}", "parquet", StructType(fields), row["title"] if row else None)
    return written.drop("dataset")


def publish_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, de-duplicated facts with MtCO2 and stamps, published as one registered table per dataset."""
    return publish(published_facts(tables.emission_facts(spark, base)), tables.dataset_catalog(spark, base), output_path(spark, base, "published"))


def id_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Overlap between city ids of the served city datasets and gazetteer codes."""
    facts = tables.emission_facts(spark, base)
    cities = tables.city_places(spark, base)
    a = facts.where(F.col("file_id").contains("-city-") & F.col("geo_id").isNotNull()) \
        .select(F.col("geo_id").alias("id")).distinct().withColumn("_a", F.lit(True))
    b = cities.where(F.col("city_code").isNotNull()).select(F.col("city_code").alias("id")).distinct() \
        .withColumn("_b", F.lit(True))
    both = a.join(b, "id", "full")
    return both.agg(F.count_if(F.col("_a")).alias("n_facts_ids"), F.count_if(F.col("_b")).alias("n_gazetteer_ids"),
                    F.count_if(F.col("_a") & F.col("_b")).alias("n_both"),
                    F.count_if(F.col("_a") & F.col("_b").isNull()).alias("n_only_facts"),
                    F.count_if(F.col("_b") & F.col("_a").isNull()).alias("n_only_gazetteer"))


def coverage_index(spark: SparkSession, base: str, sample: int = 100) -> DataFrame:
    """Distinct place names per level over all datasets, with a sorted sample."""
    from gridlens.operators.topk import top_k
    facts = tables.emission_facts(spark, base)
    names = facts.select(ids.file_level("file_id").alias("level"), labels.clean("geo_name").alias("name")) \
        .where(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("level") != "")).distinct()
    counts = names.groupBy("level").agg(F.count(F.lit(1)).alias("n_names"))
    first = top_k(names, ["level"], [F.col("name").asc()], sample)
    samples = first.groupBy("level").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "name"))), lambda x: x["name"]).alias("sample"))
    return counts.join(samples, "level")


# ---- reference SQL (DuckDB dialect) for the queries above ----------------------------------

ID_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT geo_id AS id FROM emission_facts WHERE file_id LIKE '%-city-%' AND geo_id IS NOT NULL),
b AS (SELECT DISTINCT city_code AS id FROM city_places WHERE city_code IS NOT NULL)
SELECT (SELECT COUNT(*) FROM a) AS n_facts_ids, (SELECT COUNT(*) FROM b) AS n_gazetteer_ids,
       (SELECT COUNT(*) FROM a JOIN b USING (id)) AS n_both,
       (SELECT COUNT(*) FROM a WHERE id NOT IN (SELECT id FROM b)) AS n_only_facts,
       (SELECT COUNT(*) FROM b WHERE id NOT IN (SELECT id FROM a)) AS n_only_gazetteer
"""

UNIT_MTCO2_SQL = """
SELECT *, emissions_tonnes / 1e6 AS "MtCO2" FROM emission_facts
"""
