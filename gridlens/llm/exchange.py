"""Questions that every document asks of the whole corpus.

Some operators must know, for millions of word sequences in each document, how
the rest of the corpus uses them. Documents are dealt into chunks of a few
megabytes of text. A chunk asks about each distinct key once, so a key that a
third of all documents share costs one entry per chunk, and packs its keys by
bucket. One task per bucket sees every entry of its keys and answers them in
the order asked; the answers return to their chunks as packed arrays.
"""

from __future__ import annotations

import gc
import math
import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import work_path

CHUNK_BYTES = 4 << 20
#: Stands in the place of a chunk's number where a row holds figures of a whole bucket.
TOTALS = -1
ASKED = "chunk long, bucket int, size long, keys binary, extra binary"
ANSWERED = "chunk long, bucket int, answer binary"


def stored(df: DataFrame, spark: SparkSession) -> Callable[[], DataFrame]:
    """Write df below the shared checkpoint folder and return a function that reads it.

    The copy cuts lineage, so a lost executor repeats one stage only. The
    JVM's garbage collector then lets Spark delete the shuffle files behind df,
    if the caller keeps no reference to it.
    """
    path = work_path(spark, "llm")
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return lambda: spark.read.schema(schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished stages that nothing refers to.

    The first collection frees the query, and only the next one its shuffles.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Documents (doc_id, text) with the chunk each belongs to, and the number of chunks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(chunks))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       place.alias("chunk")), chunks


def buckets_for(chunks: int) -> int:
    """Buckets for the keys of so many chunks: four chunks' worth of keys in each, but enough to use a small cluster."""
    return max(16, chunks // 4)


def planes(values: np.ndarray) -> bytes:
    """Values with their bytes grouped by significance, so that the shuffle's compression removes leading zeros."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack(chunk: int, bucket: np.ndarray, buckets: int, keys: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with that bucket's keys and extra values, in their given order."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(ends))
    parts = [order[ends[b]:ends[b + 1]] for b in used]
    return pa.table({"chunk": pa.array([chunk] * len(used), pa.int64()), "bucket": pa.array(used, pa.int32()),
                     "size": pa.array([len(p) for p in parts], pa.int64()),
                     "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     "extra": pa.array([planes(extra[p]) if extra is not None else b"" for p in parts], pa.binary())})


def answers_in_order(answers: pa.Table, bucket: np.ndarray, buckets: int, kind: type) -> np.ndarray:
    """The answers to one chunk's keys, in the order in which pack() was given them."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    out = np.zeros(len(bucket), kind)
    for b, raw in zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist()):
        places = order[ends[b]:ends[b + 1]]
        if kind is bool:
            out[places] = np.unpackbits(np.frombuffer(raw, np.uint8), count=len(places)).astype(bool)
        else:
            out[places] = from_planes(raw, kind)
    return out


def answered(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], key_kind: type,
             extra_kind: type, total: Callable[[np.ndarray, np.ndarray], list[int]] | None = None) -> DataFrame:
    """Answer every packed key.

    answer(keys, extra, chunk) sees all entries of one bucket and returns one
    value per entry: bool, or an unsigned integer type. total(keys, extra) may
    add figures of the bucket, in a row of its own with chunk TOTALS.
    """
    def one_bucket(table: pa.Table) -> pa.Table:
        sizes = np.array(table["size"].to_pylist(), np.int64)
        chunk = np.array(table["chunk"].to_pylist(), np.int64)
        keys = np.concatenate([np.frombuffer(x.as_buffer(), key_kind) for x in table["keys"]])
        extra = np.concatenate([from_planes(x.as_buffer(), extra_kind) for x in table["extra"]])
        found = answer(keys, extra, np.repeat(chunk, sizes))
        parts = np.split(found, np.cumsum(sizes)[:-1])
        packed = [np.packbits(p).tobytes() if p.dtype == bool else planes(p) for p in parts]
        chunks, buckets = table["chunk"].to_pylist(), table["bucket"].to_pylist()
        if total:
            chunks, buckets = [*chunks, TOTALS], [*buckets, buckets[0]]
            packed.append(np.array(total(keys, extra), np.int64).tobytes())
        return pa.table({"chunk": pa.array(chunks, pa.int64()), "bucket": pa.array(buckets, pa.int32()), "answer": pa.array(packed, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(one_bucket, ANSWERED)
