"""Toxicity scores from subword embeddings.

Every character n-gram of a word has a vector. A passage is the mean of its
n-grams' vectors, a linear softmax judges it, and a document is as toxic as its
worst passage. Vectors and classifier are trained together. Misspellings of a
word share most of its n-grams, so forms never seen in training score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.words import WORD, mix, multipliers, small_batches, text_buffers

BUCKETS, DIMENSIONS, SIZES = 1 << 17, 8, (3, 4, 5)
#: Passages of so many bytes, a few words; the next one begins half a passage later.
PASSAGE = 32
#: Labelled documents, at most, that a model is trained on, and those that must share an n-gram for it to get a vector.
SAMPLE, SHARED_BY = 3000, 3


def subwords(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and byte position of each n-gram, and the rows' byte offsets.

    A-Z are lower-cased. White space marks a word's edge, so n-grams may begin
    or end with it but not run across it.
    """
    data, offsets = text_buffers(text)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    space = WORD[data] == 0
    data = np.where(space, np.uint8(32), data).astype(np.uint64)
    edges = np.concatenate(([0], np.cumsum(space)))
    row_end = np.repeat(offsets[1:], np.diff(offsets))
    buckets, places = [], []
    for size in SIZES:
        n = max(0, len(data) - size + 1)
        start = np.arange(n)
        at = start[(edges[start + size - 1] == edges[start + 1]) & (start + size <= row_end[:n])]
        total = np.full(len(at), size, np.uint64)
        for k, m in enumerate(multipliers(size, size)):
            total += data[at + k] * m
        buckets.append((mix(total) % np.uint64(BUCKETS)).astype(np.int32))
        places.append(at.astype(np.int32))
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(buckets)[order], np.concatenate(places)[order], offsets


def passages(place: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 n-gram of each passage, and its row; every row has one at least, and together they cover it."""
    count = np.maximum(1, -(-(np.diff(offsets) - PASSAGE // 2) // (PASSAGE // 2)))
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * (PASSAGE // 2)
    end = np.minimum(start + PASSAGE, offsets[row + 1])
    return np.searchsorted(place, start), np.searchsorted(place, end), row


class Subwords:
    """N-gram buckets of some texts; the n-grams of text k are those from whole[k] to whole[k + 1]."""

    def __init__(self, text: pa.Array):
        self.bucket, place, offsets = subwords(text)
        self.first, self.last, self.row = passages(place, offsets)
        self.whole = np.searchsorted(place, offsets)

    def worst(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the passage whose mean n-gram weight is highest, and that mean."""
        sums = np.concatenate(([0.0], np.cumsum(weight[self.bucket], dtype=np.float64)))
        mean = (sums[self.last] - sums[self.first]) / np.maximum(1, self.last - self.first)
        order = np.lexsort((-mean, self.row))
        top = order[np.searchsorted(self.row, np.arange(len(self.whole) - 1))]
        return top, mean[top]

    def bags(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams from begin[k] to end[k] for every text k, and their k."""
        size = end - begin
        return self.bucket[np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)], np.repeat(np.arange(len(size)), size)


def train(text: pa.Array, toxic: np.ndarray, steps: int = 40, whole_steps: int = 3, rate: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train n-gram vectors and the softmax together; returns each n-gram's share in the toxic logit, and the bias.

    A document is the mean of all its n-grams for the first steps, then its worst
    passage. Each step moves the vectors by `rate` in the entry with the steepest
    slope and by less elsewhere, so rare n-grams stay near zero. With labels of
    one class only, no n-gram has any weight.
    """
    share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    bias = np.array([0.0, np.log(share / (1 - share))])
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(BUCKETS, np.float32), float(bias[1])
    parts, edges = [], [0]
    for batch in small_batches(iter([pa.RecordBatch.from_arrays([text], ["text"])]), max_bytes=1 << 20):
        parts.append(Subwords(batch["text"]))
        edges.append(edges[-1] + batch.num_rows)
    documents = np.zeros(BUCKETS)
    for part in parts:
        bucket, row = part.bags(part.whole[:-1], part.whole[1:])
        documents += np.bincount(np.unique(row * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS)
    vectors = np.zeros((DIMENSIONS, BUCKETS), np.float32)
    softmax = np.random.default_rng(seed).normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    for step in range(steps):
        slope, softmax_slope, bias_slope = np.zeros_like(vectors), np.zeros_like(softmax), np.zeros(2)
        weight = (softmax[1] - softmax[0]) @ vectors
        for part, start, stop in zip(parts, edges, edges[1:]):
            top = part.worst(weight)[0] if step >= whole_steps else None
            begin, end = (part.whole[:-1], part.whole[1:]) if top is None else (part.first[top], part.last[top])
            used, own = part.bags(begin, end)
            size = np.maximum(1, end - begin)
            mean = np.stack([np.bincount(own, v[used], len(size)) for v in vectors]) / size
            logits = softmax @ mean + bias[:, None]
            odds = np.exp(logits - logits.max(axis=0))
            wrong = (odds / odds.sum(axis=0) - np.stack((1 - toxic[start:stop], toxic[start:stop]))) / len(toxic)
            slope += np.stack([np.bincount(used, back[own], BUCKETS) for back in softmax.T @ wrong / size])
            softmax_slope += wrong @ mean.T
            bias_slope += wrong.sum(axis=1)
        slope[:, documents < SHARED_BY] = 0
        vectors -= rate * slope / max(float(np.abs(slope).max()), 1e-12)
        softmax -= 0.05 * softmax_slope / max(float(np.abs(softmax_slope).max()), 1e-12)
        bias -= 0.5 * bias_slope
    return (softmax[1] - softmax[0]) @ vectors, float(bias[1] - bias[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The same rows and columns of docs with `toxicity`, from 0 to 1; a column of that name is replaced.

    labels has doc_id and toxic (0 or 1; null rows are ignored). The model is
    trained on at most `sample` labelled documents, taken in the order of a hash
    of their id. A null or empty text gets the share that its lack of n-grams
    implies.
    """
    spark = docs.sparkSession
    docs = docs.drop("toxicity")
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    text = known["text"].combine_chunks() if known.num_rows else pa.array([], pa.string())
    model = spark.sparkContext.broadcast(train(text, np.array(known["toxic"].to_pylist(), np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = model.value
        for batch in small_batches(batches, max_bytes=2 << 20):
            _, worst = Subwords(batch["text"]).worst(weight)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-(worst + bias))))], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(0.0)).schema)


def held_out(column: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, whose labels are for testing only."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), labels.filter(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
