"""Substring deduplication: remove passages that already occurred earlier in the corpus.

Non-overlapping blocks of each document are the reference index, and every
rolling window of the same length probes it. A hit can only be part of a
repeat of `window` words if the words around it agree too, so each hit is
extended to all windows that contain it and these are compared whole.
Overlapping repeated windows merge into maximal exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import ASKED, answered, answers_in_order, buckets_for, chunked, pack, release_shuffles, stored
from gridlens.llm.words import Words, windows

LAST = np.iinfo(np.int64).max
RESULT = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start:long,end:long>>"


class Passages:
    """The word windows of one chunk, in ascending order of document id."""

    def __init__(self, table: pa.Table, window: int):
        table = table.combine_chunks()
        ids = np.array(table["doc_id"].fill_null(LAST).to_numpy(), np.int64)
        table = table.take(pa.array(np.argsort(ids, kind="stable")))
        self.ids, self.order = table["doc_id"].combine_chunks(), np.sort(ids)
        text = table["text"].combine_chunks()
        self.words, self.window, self.block = Words(text), window, (window + 1) // 2
        self.hashes = self.words.hashes()
        self.probe, self.at = windows(self.hashes, self.words.rows, self.block)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct probe hashes, where each probe finds its own, and flags: 1 for a reference block, 2 for several places."""
        key, back, count = np.unique(self.probe, return_inverse=True, return_counts=True)
        row = np.searchsorted(self.words.rows, self.at, side="right") - 1
        flags = np.where(count > 1, 2, 0).astype(np.uint8)
        flags[back[(self.at - self.words.rows[row]) % self.block == 0]] |= 1
        return key, back, flags

    def candidates(self, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and first-half hash of each whole window that contains a probe hit."""
        whole, start = windows(self.hashes, self.words.rows, self.window, seed=2)
        place = np.zeros(len(self.words) + 1, np.int64)
        place[self.at[hit] + 1] = 1
        seen = np.cumsum(place)
        keep = seen[np.minimum(start + self.window - self.block + 1, len(self.words))] > seen[start]
        half = self.probe[np.searchsorted(self.at, start[keep])]
        return whole[keep], start[keep], half


def is_repeated(keys: np.ndarray, flags: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Probes that meet a reference block at another place."""
    key, back, count = np.unique(keys, return_inverse=True, return_counts=True)
    block, several = np.zeros(len(key), bool), count > 1
    block[back[(flags & 1) > 0]] = True
    several[back[(flags & 2) > 0]] = True
    return (block & several)[back]


def is_later(keys: np.ndarray, doc: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Windows whose words also start in an earlier document."""
    order = np.lexsort((chunk, doc, keys))
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Takes the columns doc_id and text and ignores all others. Returns doc_id,
    text (kept words joined by one space), n_words, n_removed and repeats (word
    ranges removed, end exclusive). A null text has no words; a null doc_id
    counts as last; of rows with equal doc_id one counts as earlier. Windows are
    compared by 64 hash bits besides those that choose their bucket.
    """
    spark = docs.sparkSession
    texts, chunks = chunked(docs)
    buckets = buckets_for(chunks)

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _, flags = Passages(table, window).anchors()
        return pack(key[0].as_py(), bucket_of(hashes), buckets, hashes.astype(np.uint32), flags)

    def repeated_windows(table: pa.Table, hits: pa.Table) -> tuple:
        passages = Passages(table, window)
        hashes, back, _ = passages.anchors()
        hit = answers_in_order(hits, bucket_of(hashes), buckets, bool)[back]
        whole, start, half = passages.candidates(hit)
        _, first, back = np.unique(whole, return_index=True, return_inverse=True)
        return passages, whole[first], start, half[first], first, back

    def ask_windows(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pack(0, np.zeros(0, np.int64), buckets, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        passages, whole, start, half, first, _ = repeated_windows(table, hits)
        row = np.searchsorted(passages.words.rows, start[first], side="right") - 1
        return pack(key[0].as_py(), bucket_of(half), buckets, whole, passages.order[row])

    def keep_rest(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({k: pa.array([], t) for k, t in OUT.items()})
        asked = np.array(replies["step"].to_pylist(), np.int64)
        passages, whole, start, half, first, back = repeated_windows(table, replies.filter(pa.array(asked == 1)))
        later = answers_in_order(replies.filter(pa.array(asked == 2)), bucket_of(half), buckets, bool)[back]
        later |= np.arange(len(start)) != first[back]
        cover = np.zeros(len(passages.words) + 1, np.int64)
        np.add.at(cover, start[later], 1)
        np.add.at(cover, start[later] + window, -1)
        return passages_without(passages, np.cumsum(cover[:-1]) > 0)

    hits = stored(texts.groupBy("chunk").applyInArrow(ask_anchors, ASKED).transform(answered, is_repeated, np.uint32, np.uint8), spark)
    release_shuffles(spark)
    later = stored(texts.groupBy("chunk").cogroup(hits().groupBy("chunk")).applyInArrow(ask_windows, ASKED)
                   .transform(answered, is_later, np.uint64, np.int64), spark)
    release_shuffles(spark)
    replies = hits().withColumn("step", F.lit(1)).union(later().withColumn("step", F.lit(2)))
    return texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(keep_rest, RESULT)


OUT = {"doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64(),
       "repeats": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}


def passages_without(passages: Passages, removed: np.ndarray) -> pa.Table:
    """One row per document, with the words that are left and the ranges that are not."""
    words, rows = passages.words, passages.words.rows
    raw, texts, repeats = words.data.tobytes(), [], []
    for k in range(len(rows) - 1):
        gone = removed[rows[k]:rows[k + 1]]
        own = raw[words.offsets[k]:words.offsets[k + 1]].split()
        texts.append(b" ".join(compress(own, ~gone) if gone.any() else own).decode())
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
        repeats.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    total = np.concatenate(([0], np.cumsum(removed)))
    return pa.table({"doc_id": passages.ids, "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(rows), pa.int64()),
                     "n_removed": pa.array(np.diff(total[rows]), pa.int64()), "repeats": pa.array(repeats, OUT["repeats"])})


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words an earlier 20-word passage repeats, and a digest of the words that are left."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")
