"""Keyword tagging and routing of evaluation questions, as column expressions.

All rules run JVM-side with higher-order functions over token arrays; no
Python runs per question. Fixed-size vocabularies (the catalog's sectors and
the country layer's names, both bounded by the catalog and the map) are
collected into one small array and broadcast as a one-row table; the city
gazetteer grows with the data, so place lookup uses a substring-index join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import ids, labels
from gridlens.operators.attach import attach_row
from gridlens.session import materialize, output_path
from gridlens.sources import tables

# Sector keywords of the router, in the order they are tested (first hit wins).
SECTOR_KEYWORDS = ("transport", "power", "waste", "agriculture", "buildings", "fuel exploitation",
                   "industrial combustion", "industrial processes")
COMPARISON_WORDS = ("compare", "vs", "versus", "difference")
TREND_WORDS = ("change", "trend", "increase", "decrease")
SEASONAL_WORDS = ("seasonal", "monthly", "month")


def any_contains(text: Column, words: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.contains(text, F.lit(w))
    return out


def place_of(q: Column) -> Column:
    """Last run of tokens starting with an upper-case letter, stripped of ',.?' and joined."""
    tokens = F.split(q, r"\s+")
    state = F.struct(F.array().cast("array<string>").alias("cur"), F.array().cast("array<string>").alias("last"))

    def step(acc: Column, t: Column) -> Column:
        cap = F.substring(t, 1, 1).rlike(r"^\p{Lu}$")
        return (F.when(cap, F.struct(F.concat(acc["cur"], F.array(t)).alias("cur"), acc["last"].alias("last")))
                .when(F.size(acc["cur"]) > 0, F.struct(F.array().cast("array<string>").alias("cur"),
                                                       acc["cur"].alias("last")))
                .otherwise(acc))

    run = F.aggregate(tokens, state, step, lambda acc: F.when(F.size(acc["cur"]) > 0, acc["cur"]).otherwise(acc["last"]))
    stripped = F.transform(run, lambda t: F.regexp_replace(t, r"^[,.?]+|[,.?]+$", ""))
    return F.when(F.size(run) > 0, F.array_join(stripped, " "))


def year_of(q: Column) -> Column:
    tokens = F.split(q, r"\s+")
    years = F.filter(tokens, lambda t: t.rlike(r"^[0-9]{4}$") & t.cast("int").between(1900, 2100))
    return F.when(F.size(years) > 0, F.element_at(years, -1).cast("int"))


def years_named(text: Column) -> Column:
    """Every whole word of 20 and two digits, in text order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\b(20\d{2})\b"), 1), lambda y: y.cast("int"))


def grain_of(low: Column) -> Column:
    return F.when(any_contains(low, ("monthly", "per month")), "month").otherwise("year")


def tags(questions: DataFrame, col: str = "question") -> DataFrame:
    """Adds sector, grain, level, place and year."""
    q = labels.strip_ws(col)
    low = F.lower(q)
    sector = F.coalesce(*[F.when(F.contains(low, F.lit(s)), F.lit(s.replace(" ", "-"))) for s in SECTOR_KEYWORDS],
                        F.lit("transport"))
    grain = grain_of(low)
    place = place_of(q)
    level = (F.when(place.isNull(), "country")
             .when(any_contains(low, ("state", "province")), "admin1")
             .when((F.size(F.split(place, " ")) == 1) | F.contains(low, F.lit("city")), "city")
             .otherwise("country"))
    return questions.withColumns({"sector": sector, "grain": grain, "place": place, "level": level,
                                  "year": year_of(q)})


def distinct_questions(runs: DataFrame) -> DataFrame:
    return runs.select("question").distinct()


# ---- jobs --------------------------------------------------------------------------

def tag_questions(spark: SparkSession, base: str) -> DataFrame:
    """Sector, grain, level, place and year of each distinct question text."""
    out = tags(distinct_questions(tables.question_runs(spark, base)))
    return out.select("question", "sector", "grain", "level", "place", "year")


def question_routing(spark: SparkSession, base: str) -> DataFrame:
    """Dataset id routed from each question's tags, whether it exists, and run count."""
    runs = tables.question_runs(spark, base)
    per = runs.groupBy("question").agg(F.count(F.lit(1)).alias("n_runs"))
    tagged = tags(per).withColumn("file_id", F.concat_ws("-", "sector", "level", "grain"))
    known = tables.dataset_catalog(spark, base).select("file_id").distinct().withColumn("routed", F.lit(True))
    return (tagged.join(known, "file_id", "left")
            .select("question", "file_id", F.coalesce(F.col("routed"), F.lit(False)).alias("routed"), "n_runs"))


def vocabulary(df: DataFrame, col: str, name: str) -> DataFrame:
    """One-row table holding the sorted distinct values of a fixed-size vocabulary."""
    return df.select(col).distinct().agg(F.array_sort(F.collect_list(col)).alias(name))


def question_flags(spark: SparkSession, base: str) -> DataFrame:
    """Sectors, countries and years mentioned, and comparison / trend / seasonal flags."""
    qs = distinct_questions(tables.question_runs(spark, base))
    sectors = vocabulary(tables.dataset_catalog(spark, base).where(F.col("sector").isNotNull()), "sector", "_sectors")
    shapes = tables.region_shapes(spark, base)
    countries = vocabulary(shapes.where(F.col("layer") == "country")
                           .select(F.lower(labels.clean("geo_name")).alias("n")).where(F.col("n").isNotNull()),
                           "n", "_countries")
    vocab = attach_row(sectors, countries)
    low = F.lower(F.col("question"))
    out = attach_row(qs, vocab)
    return out.select(
        "question",
        F.filter("_sectors", lambda s: F.contains(low, F.regexp_replace(s, "-", " "))).alias("sectors"),
        F.filter("_countries", lambda c: F.contains(low, c)).alias("countries"),
        years_named(low).alias("years"),
        any_contains(low, COMPARISON_WORDS).alias("comparison"),
        any_contains(low, TREND_WORDS).alias("trend"),
        any_contains(low, SEASONAL_WORDS).alias("seasonal"))


def bounded_substrings(text: Column, min_len: int, max_len: Column) -> Column:
    """Substrings that start after a non-letter (or at the start) and end before one (or at the end)."""
    n = F.length(text)
    pos = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def is_letter(i: Column) -> Column:
        return F.substring(text, i, 1).rlike(r"^\p{L}$")

    starts = F.filter(pos, lambda i: (i == 1) | ~is_letter(i - 1))
    ends = F.filter(pos, lambda j: (j == n) | ~is_letter(j + 1))
    subs = F.flatten(F.transform(starts, lambda i: F.transform(
        F.filter(ends, lambda j: ((j - i + 1) >= min_len) & ((j - i + 1) <= max_len)),
        lambda j: F.substring(text, i, j - i + 1))))
    return F.when(n >= min_len, subs).otherwise(F.array().cast("array<string>"))


def place_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Longest gazetteer name (city or admin-1) named in each question, word-bounded."""
    qs = distinct_questions(tables.question_runs(spark, base))
    cities = tables.city_places(spark, base).select(labels.clean("city_name").alias("place"),
                                                    F.lit("city").alias("kind"))
    admin1 = tables.region_shapes(spark, base).where(F.col("layer") == "admin1").select(
        labels.clean("geo_name").alias("place"), F.lit("admin1").alias("kind"))
    gaz = (cities.unionByName(admin1).where(F.col("place").isNotNull() & (F.length("place") >= 3))
           .distinct().withColumn("_key", F.lower("place")))
    max_len = gaz.agg(F.max(F.length("_key")).alias("m")).first()["m"] or 3
    cand = qs.select("question", F.explode(F.array_distinct(
        bounded_substrings(F.lower(F.col("question")), 3, F.lit(int(max_len))))).alias("_key"))
    hits = cand.join(gaz, "_key")
    kind_rank = F.when(F.col("kind") == "admin1", 0).otherwise(1)
    best = hits.groupBy("question").agg(
        F.min(F.struct((-F.length("place")).alias("l"), kind_rank.alias("k"), F.col("place").alias("p"),
                       F.col("kind").alias("kind"))).alias("_b"))
    return best.select("question", F.col("_b.p").alias("place"), F.col("_b.kind").alias("kind"))


#: A number that 'MtCO2' follows.
ANSWER = r"((?:(?<![\w.])-)?\d[\d,]*(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*MtCO2"
ANSWERABLE = ("simple", "temporal")


def expected_answers(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """Add place, file_id and truth_mt to distinct (question, sector, year).

    The place is the longest name in the question that the sector's datasets
    serve at the question's grain; the truth is what they hold for it in the year.
    """
    asked = questions.withColumn("grain", grain_of(F.lower(labels.strip_ws("question"))))
    served = facts.select("file_id", ids.file_sector("file_id").alias("sector"), ids.file_level("file_id").alias("level"),
                          ids.file_grain("file_id").alias("grain"), labels.unknown_if_missing("geo_name").alias("place"))
    names = (served.where((F.col("level") != "") & (F.col("place") != "Unknown") & (F.length("place") >= 3)).distinct()
             .withColumn("_key", F.lower("place")))
    longest = names.agg(F.max(F.length("_key")).alias("m")).first()["m"] or 3
    found = asked.select("*", F.explode(F.array_distinct(
        bounded_substrings(F.lower("question"), 3, F.lit(int(longest))))).alias("_key")).join(names, ["sector", "grain", "_key"])
    level_rank = F.when(F.col("level") == "country", 0).when(F.col("level") == "admin1", 1).otherwise(2)
    keys = ["question", "sector", "year"]
    best = found.groupBy(*keys).agg(F.min(F.struct((-F.length("place")).alias("l"), level_rank.alias("r"), "place", "file_id")).alias("b"))
    totals = (facts.distinct().groupBy("file_id", labels.unknown_if_missing("geo_name").alias("place"), "year")
              .agg((F.sum("emissions_tonnes") / 1e6).alias("truth_mt")))
    return best.select(*keys, "b.place", "b.file_id").join(totals, ["file_id", "place", "year"], "left")


def answer_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Every assistant answer beside the figure that the served facts hold for its question.

    The expected answers are written to the table expected_answers.
    """
    years = F.array_distinct(years_named(F.lower("question")))
    year = F.when(F.col("category").isin(*ANSWERABLE) & (F.col("sector") != "multiple") & (F.size(years) == 1), years[0])
    runs = tables.question_runs(spark, base).select("run_id", "system", "question", "sector", "response", year.alias("year"))
    truth = materialize(expected_answers(runs.where(F.col("year").isNotNull()).select("question", "sector", "year").distinct(),
                                         tables.emission_facts(spark, base)))
    truth.write.mode("overwrite").parquet(output_path(spark, base, "expected_answers"))
    number = F.regexp_replace(F.regexp_extract("response", ANSWER, 1), ",", "").try_cast("double")
    out = runs.join(truth, ["question", "sector", "year"], "left").withColumn("answer_mt", F.when(F.col("year").isNotNull(), number))
    status = (F.when(F.col("year").isNull(), "manual").when(F.col("truth_mt").isNull(), "no_data")
              .when(F.col("answer_mt").isNull(), "no_answer").otherwise("scored"))
    error = F.try_divide(F.abs(F.col("answer_mt") - F.col("truth_mt")), F.abs("truth_mt")) * 100
    return out.select("run_id", "system", status.alias("status"), "file_id", "place", "year", "truth_mt", "answer_mt", error.alias("error_pct"))
