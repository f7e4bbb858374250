"""Find benchmark items in documents, re-parameterised ones included, with DataFrame functions only.

Numbers, units and names become typed placeholders, so a question keeps its
template when its values are changed. Non-overlapping template blocks of each
document are hash-joined with every window of the benchmark's templates. For
the pairs found, all windows are compared, and the values in the placeholders
must correspond: one value of the item stands for one value in the document.
Windows with a value that stands for several count only where they are verbatim.
Since names are known by their capitals, each text is also read without them,
which finds copies in other letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import stored

#: Private-use characters that mark a name, a number and a unit in front of its value.
NAME, NUMBER, UNIT = "\uE001", "\uE002", "\uE003"
UNITS = ("kg g mg t km m cm mm mi ft in lb oz l ml s ms min h kmh mph hour hours minute minutes second seconds day days "
         "week weeks month months year years percent usd eur dollars euros meters metres miles degrees").split()
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACES = "\t\n\x0b\f\r"


def marked(text: Column) -> Column:
    """Lower-case words without punctuation, one space apart; names, numbers and units carry their mark.

    A number is a word whose first letter or digit is a digit. A unit is a unit
    word after a number. A name is a capitalised word; words that begin a sentence count as
    names too, since a copied passage need not begin one.
    """
    text = F.translate(text, NAME + NUMBER + UNIT + SPACES, " " * (3 + len(SPACES)))
    text = F.regexp_replace(text, r"\p{Lu}(?=\p{Ll})(?<![\p{L}\p{N}]\p{Lu})", NAME + "$0")
    text = F.regexp_replace(text, r"\p{N}(?<=(?:^| )[^ \p{L}\p{N}]{0,9}\p{N})", NUMBER + "$0")
    text = F.translate(F.lower(text), PUNCTUATION, "")
    text = F.trim(F.regexp_replace(text, " {2,}", " "))
    return F.regexp_replace(text, f"(?<={NUMBER}[^ ]{{1,20}} ){NAME}?({'|'.join(UNITS)})(?= |$)", UNIT + "$1")


def readings(words: Column) -> Column:
    """Marked words, and the same with names as plain words, which do not depend on letter case."""
    return F.array(words, F.translate(words, NAME, ""))


def template(words: Column) -> Column:
    """Marked words with every value left out."""
    return F.regexp_replace(words, f"([{NAME}{NUMBER}{UNIT}])[^ ]+", "$1")


def blocks(words: Column, size: int) -> Column:
    """Non-overlapping runs of `size` words."""
    return F.regexp_extract_all(words, F.lit(f"(?<![^ ])[^ ]++(?: [^ ]++){{{size - 1}}}"), F.lit(0))


def windows(words: Column, size: int) -> Column:
    """Every run of `size` words; its index is the index of its first word."""
    return F.regexp_extract_all(words, F.lit(f"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{size - 1}}}))"), F.lit(1))


def placed_windows(table: DataFrame, key: str, size: int, prefix: str) -> DataFrame:
    """(key, reading, {prefix}_at, template, {prefix}_values) for every window of both readings of the marked column `words`."""
    both = F.arrays_zip(windows(template(F.col("words")), size).alias("template"), windows(F.col("words"), size).alias("values"))
    read = table.select(key, F.posexplode(readings(F.col("words"))).alias("reading", "words"))
    return read.select(key, "reading", F.posexplode(both).alias("at", "w")).select(
        key, "reading", F.col("at").alias(f"{prefix}_at"), "w.template",
        F.regexp_extract_all("w.values", F.lit(f"[{NAME}{NUMBER}{UNIT}][^ ]+"), F.lit(0)).alias(f"{prefix}_values"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 5, similarity: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items for which the document holds at least `similarity` of the item's windows.

    Takes doc_id and text of docs, item_id and text of benchmark, and ignores all
    other columns. Letter case does not matter, but only capitalised names can be
    replaced. Returns doc_id, item_id, n_windows (of the item), n_matched,
    similarity, and values_changed (some of its numbers, units or names stand
    there only with other values). A pair appears once, however often it or its
    rows repeat. Null texts and items of fewer than `window` words match nothing;
    rows with a null id are ignored. Texts may be of any length.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = stored(benchmark.filter("item_id is not null").select("item_id", marked(F.col("text")).alias("words")).distinct(), spark)()
    length = F.size(F.split("words", " "))
    shortest = items.filter(length >= window).agg(F.min(length)).first()[0] or window
    block = min(window, (shortest + 1) // 2)  # the longest block of which every run of so many words holds a whole one

    index = items.filter(length >= window).select("item_id", F.explode(readings(F.col("words"))).alias("words"))
    index = index.select("item_id", F.explode(windows(template(F.col("words")), block)).alias("block"))
    index = index.select("item_id", F.xxhash64("block").alias("h")).distinct()
    probes = docs.select("doc_id", marked(F.col("text")).alias("words"))  # explode() would compute each array twice, to drop empty ones first
    probes = probes.select("doc_id", F.explode_outer(readings(F.col("words"))).alias("words"))
    probes = probes.select("doc_id", F.explode_outer(blocks(template(F.col("words")), block)).alias("block")).select("doc_id", F.xxhash64("block").alias("h"))
    pairs = stored(probes.join(index, "h").select("doc_id", "item_id").distinct(), spark)()

    of_items = placed_windows(items, "item_id", window, "item")
    found = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", marked(F.col("text")).alias("words"))
    of_docs = placed_windows(found, "doc_id", window, "doc")
    matches = of_docs.join(of_items, ["template", "reading"]).join(pairs, ["doc_id", "item_id"], "left_semi").withColumn("shift", F.col("doc_at") - F.col("item_at"))
    place = ["doc_id", "item_id", "reading", "shift"]
    verbatim = F.when(F.col("item_values") == F.col("doc_values"), F.col("item_at"))
    values = matches.select(*place, "item_at", verbatim.alias("verbatim_at"), F.explode_outer(F.arrays_zip("item_values", "doc_values")).alias("v"))
    agreed = values.groupBy(*place, "v.item_values").agg(
        F.collect_set("item_at").alias("at"), F.collect_set("verbatim_at").alias("verbatim"),
        (F.min("v.doc_values") != F.max("v.doc_values")).alias("clash"))
    joined = lambda places: F.flatten(F.collect_list(places))
    aligned = agreed.groupBy(*place).agg(joined("at").alias("at"), joined("verbatim").alias("verbatim"), joined(F.when(F.col("clash"), F.col("at"))).alias("unclear"))
    matched = aligned.groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(joined(F.array_union(F.array_except("at", "unclear"), "verbatim")))).cast("long").alias("n_matched"),
        (F.size(F.array_except(joined("at"), joined("verbatim"))) > 0).alias("values_changed"))
    sizes = items.groupBy("item_id").agg(F.max(length - (window - 1)).cast("long").alias("n_windows"))
    return matched.join(sizes, "item_id").withColumn("similarity", F.col("n_matched") / F.col("n_windows")).filter(
        F.col("similarity") >= similarity).select("doc_id", "item_id", "n_windows", "n_matched", "similarity", "values_changed")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return find_benchmark(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
