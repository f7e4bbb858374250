"""Keep documents whose words look more like trusted documents than like the raw corpus.

Hashed unigrams and bigrams of all trusted documents give one multinomial and
those of all documents another. A document's score is the mean log-likelihood
ratio of its n-grams, so its length does not matter. Every document is judged
by one threshold: a low quantile of the scores that trusted documents reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import stored
from gridlens.llm.words import SPLIT, WORD, WORD_OR_SYMBOL, Words, mix, small_batches, windows

BUCKETS = 1 << 16
IN_LINE = np.ones(256, np.uint8)
IN_LINE[10] = 0
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each lower-cased unigram and bigram, symbols being tokens of their own, and the row it belongs to."""
    tokens = Words(text, WORD_OR_SYMBOL, lower=True)
    single = tokens.hashes()
    double, at = windows(single, tokens.rows, 2)
    row = np.repeat(np.arange(len(text)), np.diff(tokens.rows))
    return np.concatenate((single, double)) % np.uint64(BUCKETS), np.concatenate((row, row[at]))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every bucket, counted over all trusted and all documents, with one added to each count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in small_batches(batches):
            bucket, row = grams(batch["text"])
            counts[1] += np.bincount(bucket.astype(np.int64), minlength=BUCKETS)
            chosen = batch["trusted"].to_numpy(zero_copy_only=False)[row]
            counts[0] += np.bincount(bucket[chosen].astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "target", "raw"])

    # Trusted documents grow with the corpus, so their ids are merged with the texts at every size rather than broadcast.
    flags = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct().hint("merge")
    rows = docs.join(flags, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    sums = rows.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target"), F.sum("raw")).collect()  # at most BUCKETS rows
    counts = np.ones((BUCKETS, 2))
    for bucket, target, raw in sums:
        counts[bucket] += target, raw
    share = np.log(counts / counts.sum(axis=0))
    return share[:, 0] - share[:, 1]


def measure(text: pa.Array) -> list[np.ndarray]:
    """The FEATURES of each text."""
    words = Words(text)
    rows, data = words.rows, words.data

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[words.offsets])

    def seen_before(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, whether its row has it earlier, and whether it has it more than once."""
        _, first, back, count = np.unique(mix(hashes + row.astype(np.uint64) * SPLIT), return_index=True, return_inverse=True, return_counts=True)
        return np.arange(len(hashes)) != first[back], count[back] > 1

    lines = Words(text, IN_LINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row = np.repeat(np.arange(len(text)), np.diff(lines.rows))[filled]
    again = seen_before(lines.hashes()[filled], line_row)[0]
    five, at = windows(words.hashes(), rows, 5)
    several = seen_before(five, np.repeat(np.arange(len(text)), np.diff(rows))[at])[1]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[at[several]] += 1
    cover[at[several] + 5] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    return [np.diff(rows), per_text((WORD[data] > 0) & (data & 0xC0 != 0x80)), per_text(IS_SYMBOL[data]),
            np.bincount(line_row[again], minlength=len(text)), np.diff(covered[rows])]


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.02) -> DataFrame:
    """doc_id, the FEATURES, base_failed, score, threshold and kept for every document.

    Takes doc_id and text of docs and doc_id of trusted; all other columns are
    ignored. base_failed: fewer than 10 words, or over a fifth of them in
    repeated five-word windows. A null or empty text has score 0 and fails. If
    no trusted document exists, the threshold is 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = spark.sparkContext.broadcast(log_ratios(docs, trusted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bucket, row = grams(batch["text"])
            size = np.bincount(row, minlength=batch.num_rows)
            scores = np.bincount(row, table.value[bucket.astype(np.int64)], batch.num_rows) / np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(m, pa.int64()) for m in measure(batch["text"])), pa.array(scores)],
                                             ["doc_id", *FEATURES, "score"])

    scored = stored(docs.mapInArrow(score, "doc_id long, " + ", ".join(f"{f} long" for f in FEATURES) + ", score double"), spark)()
    threshold = scored.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").agg(F.percentile_approx("score", quantile, 10_000)).first()[0] or 0.0
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumns({"base_failed": failed, "threshold": F.lit(threshold), "kept": ~failed & (F.col("score") >= threshold)})


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is worth keeping, with the counts behind the verdict; trusted are those labelled as good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").filter("quality = 1")
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), good).select(
        "doc_id", *FEATURES, "base_failed", "kept", "score", "threshold")
