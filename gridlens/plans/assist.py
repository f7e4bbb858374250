"""Help for dataset queries that found nothing: a cascade of weaker questions, and names that may have been meant.

Equal questions are answered once. Each step is a join against rows counted per
dataset, country name and year, so its size depends on the names, not on the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import ids, labels
from gridlens.operators import textmatch
from gridlens.operators.topk import top_k
from gridlens.plans.requests import country_aliases, name_key, normalise_country, query_requests
from gridlens.session import materialize
from gridlens.sources import tables

STEPS = ("fuzzy", "rollup", "nearest_year", "similar_names", "preview")
SIMILAR, PREVIEW = 3, 5
ASKED = ["file_id", "name", "year"]


def name_words(name: str) -> F.Column:
    """Distinct lower-case words of a place name."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def similar_names(questions: DataFrame, facts: DataFrame, k: int = SIMILAR) -> DataFrame:
    """(file_id, name, similar): up to k places of the dataset that share a word with the name, largest emissions first.

    Per word only its k largest places are kept, as no other can be among the k largest of a name.
    """
    places = facts.where(F.col("geo_name").isNotNull()).groupBy("file_id", labels.clean("geo_name").alias("place")).agg(
        F.coalesce(F.sum("emissions_tonnes"), F.lit(0.0)).alias("tonnes"))
    order = [F.desc("tonnes"), F.asc("place")]
    index = top_k(places.select("file_id", "place", "tonnes", F.explode(name_words("place")).alias("word")), ["file_id", "word"], order, k).drop("rank")
    asked = questions.select("file_id", "name").distinct().select("file_id", "name", F.explode(name_words("name")).alias("word"))
    found = asked.join(index, ["file_id", "word"]).select("file_id", "name", "place", "tonnes").distinct()
    ranked = top_k(found, ["file_id", "name"], order, k)
    return ranked.groupBy("file_id", "name").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "place"))), lambda x: x["place"]).alias("similar"))


def coarser_datasets(file_id: str) -> F.Column:
    """(distance, file_id) of the same sector's and grain's datasets at every coarser level, nearest first."""
    level = ids.file_level(file_id)
    other = lambda away, name: F.struct(F.lit(away).alias("away"), F.concat_ws("-", ids.file_sector(file_id), F.lit(name), ids.file_grain(file_id)).alias("file_id"))
    return F.when(level == "city", F.array(other(1, "admin1"), other(2, "country"))).when(level == "admin1", F.array(other(1, "country")))


def assist(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """The first step that helps with each question (file_id, name, year) whose exact filter finds no row.

    name is a country's name and year may be null. The steps: names that contain
    the text; the same filter at the next coarser level that has rows; the
    nearest year with rows (the earlier of two); names of places that share a
    word; the dataset's latest and largest rows. Returns the question with step,
    used_file_id, used_year, n_rows, emissions_tonnes, similar and preview. step
    is null for an unknown dataset. Questions with rows are left out.
    """
    counts = materialize(facts.where(F.col("country_name").isNotNull()).groupBy("file_id", name_key("country_name").alias("found"), F.col("year").alias("at")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("emissions_tonnes").alias("tonnes")))
    right_year = F.col("year").isNull() | (F.col("year") == F.col("at"))
    asked = questions.select(*ASKED, name_key("name").alias("text")).distinct()
    same = counts.withColumnRenamed("found", "text")
    hits = asked.join(same, ["file_id", "text"]).where(right_year).select("file_id", "text", F.coalesce("year", F.lit(-1)).alias("y")).distinct()
    empty = materialize(asked.withColumn("y", F.coalesce("year", F.lit(-1))).join(hits, ["file_id", "text", "y"], "left_anti").drop("y"))

    def step(rows: DataFrame, number: int, **values: F.Column) -> DataFrame:
        kinds = {"away": "int", "used_file_id": "string", "used_year": "int", "n_rows": "long", "emissions_tonnes": "double", "similar": "array<string>"}
        return rows.select(*ASKED, F.struct(F.lit(number).alias("step"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()]).alias("help"))

    totals = [F.sum("n_rows").alias("n_rows"), F.sum("tonnes").alias("tonnes")]
    sums = {"n_rows": F.col("n_rows"), "emissions_tonnes": F.col("tonnes")}
    longest = empty.agg(F.max(F.length("text"))).first()[0] or 0
    parts = counts.select("file_id", "found").distinct().select("file_id", "found", F.explode(F.array_distinct(textmatch.substrings(F.col("found"), longest))).alias("text"))
    fuzzy = empty.join(parts, ["file_id", "text"]).join(counts, ["file_id", "found"]).where(right_year).groupBy(*ASKED).agg(*totals)
    wider = empty.select(*ASKED, "text", F.explode(coarser_datasets("file_id")).alias("up")).join(
        same.withColumnRenamed("file_id", "wide_id"), (F.col("up.file_id") == F.col("wide_id")) & (empty["text"] == same["text"])).where(right_year)
    wider = wider.groupBy(*ASKED, "up").agg(*totals)
    near = empty.where("year is not null").join(same, ["file_id", "text"]).groupBy(*ASKED).agg(
        F.min(F.struct(F.abs(F.col("at") - F.col("year")).alias("away"), "at", "n_rows", "tonnes")).alias("b"))
    latest = top_k(facts.select("file_id", "geo_name", F.col("year").alias("at"), "month", "emissions_tonnes"), ["file_id"],
                   [F.desc("at"), F.desc_nulls_last("emissions_tonnes"), F.asc_nulls_last("geo_name"), F.asc_nulls_last("month")], PREVIEW)
    latest = latest.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("rank", "geo_name", F.col("at").alias("year"), "month", "emissions_tonnes"))).alias("preview"))

    steps = reduce(DataFrame.unionByName, [
        step(fuzzy, 0, **sums),
        step(wider, 1, away=F.col("up.away"), used_file_id=F.col("up.file_id"), **sums),
        step(near, 2, used_year=F.col("b.at"), n_rows=F.col("b.n_rows"), emissions_tonnes=F.col("b.tonnes")),
        step(empty.join(similar_names(empty, facts), ["file_id", "name"]), 3, similar=F.col("similar")),
        step(empty.join(latest, "file_id"), 4, n_rows=F.size("preview")),
    ])
    first = steps.groupBy("file_id", "name", F.coalesce("year", F.lit(-1)).alias("y")).agg(F.min("help").alias("help"))
    out = empty.withColumn("y", F.coalesce("year", F.lit(-1))).join(first, ["file_id", "name", "y"], "left").join(latest, "file_id", "left")
    return out.select(*ASKED, F.coalesce(*[F.when(F.col("help.step") == k, F.lit(name)) for k, name in enumerate(STEPS)]).alias("step"),
                      F.coalesce("help.used_file_id", "file_id").alias("used_file_id"), F.coalesce("help.used_year", "year").alias("used_year"),
                      F.coalesce("help.n_rows", F.lit(0)).alias("n_rows"), "help.emissions_tonnes", "help.similar",
                      F.when(F.col("help.step") == 4, F.col("preview")).alias("preview"))


def assist_cascade(spark: SparkSession, base: str) -> DataFrame:
    """For every logged query with a country filter that finds nothing: what the first helpful step of the cascade gives."""
    asked = query_requests(spark, base).where("country is not null").select(
        "request_id", F.coalesce("file_id_norm", F.lit("")).alias("file_id"), F.col("country").alias("name"), F.col("target_year").alias("year"))
    asked = materialize(normalise_country(asked, "name", country_aliases(tables.region_shapes(spark, base))).select("request_id", *ASKED))
    helped = assist(asked, tables.emission_facts(spark, base)).withColumnsRenamed({c: f"_{c}" for c in ASKED})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ASKED])
    return asked.join(helped, same).drop(*[f"_{c}" for c in ASKED])
