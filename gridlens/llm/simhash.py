"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by the generalised pigeonhole
principle. The 64 bits are split into parts, with bits that tend to agree
across the corpus in the same part. With thresholds t_i for which the sum of
(t_i + 1) is the allowed distance plus one, two linked fingerprints differ in
at most t_i bits of some part i. The thresholds that promise the fewest
candidates are chosen by dynamic programming on the counts of part values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import release_shuffles, stored
from gridlens.llm.words import small_batches

BITS, PARTS, HASH_SEED = 64, 4, 42
#: Fingerprints of one key that one group compares; more are dealt into blocks and compared by pairs of blocks.
BLOCK = 2048
GROUP_ROWS = 100_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the shingles' XXH64 values: a bit is set if more than half of them have it; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint of each text; A-Z are lower-cased first, and a null text has no words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint((text or "").encode(), shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        compute, "doc_id long, fingerprint long")


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """For each pair of the 64 bits, how far their correlation over all fingerprints is from none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, rows = both + bits.T @ bits, rows + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), float(rows)))], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    if not cells or not cells[-1].n:
        return np.zeros((BITS, BITS))
    share = np.array([c.n for c in cells[:-1]]).reshape(BITS, BITS) / cells[-1].n
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    return np.abs((share - np.outer(p, p)) / np.outer(spread, spread))


def correlated_parts(agreement: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Split the bits into equal parts; each starts with the first free bit and takes those that agree most with it."""
    free, out = list(range(BITS)), []
    for _ in range(parts):
        part = [free.pop(0)]
        while len(part) < BITS // parts:
            best = max(free, key=lambda bit: agreement[bit, part].sum())
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def masks_of(part: list[int], threshold: int) -> list[int]:
    """Masks that leave out any `threshold` bits of the part: two values within that distance agree under one of them."""
    return [sum(1 << bit for bit in part if bit not in gone) for gone in combinations(part, threshold)] if threshold >= 0 else []


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def allocate(costs: np.ndarray, distance: int) -> list[int]:
    """Thresholds from -1 (part unused) whose sum of (t + 1) is distance + 1, at the least total cost.

    costs[i, t + 1] is the estimated work for part i at threshold t.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step = {}
        for used, (cost, chosen) in best.items():
            for more in range(min(distance + 1 - used, costs.shape[1] - 1) + 1):
                option = (cost + part[more], [*chosen, more - 1])
                step[used + more] = min(step.get(used + more, option), option)
        best = step
    return best[distance + 1][1]


def probe_plan(prints: DataFrame, distance: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The masks to group fingerprints by, and (mask number, masked value, blocks) of values with over BLOCK fingerprints.

    What reaches the driver is bounded: a part has at most 2^16 values.
    """
    parts = correlated_parts(bit_agreement(prints))
    whole = [sum(1 << bit for bit in part) for part in parts]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("value"))
                               for i, m in enumerate(whole)))).alias("key")
    found = prints.select(keys).groupBy("key").count().select("key.part", "key.value", "count").toPandas()
    counts = [found[found.part == i] for i in range(len(parts))]

    def under(i: int, mask: int) -> tuple[np.ndarray, np.ndarray]:
        value, back = np.unique(counts[i]["value"].to_numpy(np.int64) & np.int64(signed(mask)), return_inverse=True)
        return value, np.bincount(back, counts[i]["count"], len(value))

    costs = np.zeros((len(parts), distance + 2))
    for i, part in enumerate(parts):
        for t in range(min(distance, 1) + 1):
            costs[i, t + 1] = sum(float((n * n + n).sum()) for _, n in (under(i, m) for m in masks_of(part, t)))
        costs[i, 3:] = np.inf  # more than one free bit in a part needs over a hundred masks
    masks = [(i, m) for i, t in enumerate(allocate(costs, distance)) for m in masks_of(parts[i], t)]
    large = [(k, int(v), int(-(-n // BLOCK))) for k, (i, m) in enumerate(masks) for v, n in zip(*under(i, m)) if n > BLOCK]
    return [signed(m) for _, m in masks], large


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of a[k] and b[k] for every k; label holds each item's group, named by its smallest item."""
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (root != root[root]).any():
            root = root[root]
        label = root[label]
    return label


def local_links(table: pa.Table, distance: int) -> pa.Table:
    """Link the fingerprints that share a group and differ in at most `distance` bits: one row (lower, upper) per item outside its group's smallest."""
    order = np.lexsort((table["first_id"].to_numpy(), table["place"].to_numpy()))
    place, prints, ids = (table[c].to_numpy()[order] for c in ("place", "fingerprint", "first_id"))
    label, live, step = np.arange(len(ids)), np.arange(len(ids)), 1
    while len(live := live[live + step < len(ids)]) and len(live := live[place[live] == place[live + step]]):
        near = live[label[live] != label[live + step]]
        near = near[np.bitwise_count((prints[near] ^ prints[near + step]).view(np.uint64)) <= distance]
        label = join_labels(label, near, near + step)
        step += 1
    moved = label != np.arange(len(ids))
    return pa.table({"lower": ids[label[moved]], "upper": ids[moved]})


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (lower, upper) of first_id that connect the fingerprints (fingerprint, first_id) exactly as all pairs within `distance` would."""
    spark = prints.sparkSession
    masks, large = probe_plan(prints, distance)
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                               for k, m in enumerate(masks)))).alias("key")
    rows = prints.select("fingerprint", "first_id", keys).select("fingerprint", "first_id", "key.mask", "key.value")
    if large:
        blocks = spark.createDataFrame(large, "mask int, value long, blocks int")
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b.cast("long"), own).alias("a"), F.greatest(b.cast("long"), own).alias("b")))
        rows = rows.join(F.broadcast(blocks), ["mask", "value"], "left").fillna(1, ["blocks"]).withColumn("pair", F.explode(pair))
    else:
        rows = rows.withColumn("pair", F.lit(0))
    groups = max(1, -(-prints.count() * len(masks) // GROUP_ROWS), spark.sparkContext.defaultParallelism)
    placed = rows.select("fingerprint", "first_id", F.xxhash64("mask", "value", "pair").alias("place"))
    return placed.groupBy(F.pmod("place", F.lit(groups)).alias("task")).applyInArrow(
        lambda table: local_links(table, distance), "lower long, upper long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id: (id, component_id) for every id that has a link, smallest ones excepted.

    Alternates large-star and small-star steps; both keep connections, and they
    end in stars around the smallest ids. Each round is written, as its input
    would else be computed again and again.
    """
    spark, before = edges.sparkSession, None
    edges = stored(edges.select("lower", "upper"), spark)()
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("lower", "upper").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("upper").alias("id"), F.col("lower").alias("component_id"))
        before = state
        ends = edges.union(edges.select(F.col("upper").alias("lower"), F.col("lower").alias("upper"))).toDF("a", "b")
        least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = ends.filter("b > a").join(least, "a").select(F.col("m").alias("lower"), F.col("b").alias("upper")).distinct()
        low = large.groupBy(F.col("upper").alias("a")).agg(F.min("lower").alias("m"))
        joined = large.withColumnRenamed("upper", "a").join(low, "a")
        small = joined.select(F.col("m").alias("lower"), F.col("a").alias("upper")).union(
            joined.filter("lower > m").select(F.col("m").alias("lower"), F.col("lower").alias("upper"))).distinct()
        edges = stored(small, spark)()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links of at most `distance` differing bits.

    Takes doc_id and text and ignores all other columns. Texts without words
    have fingerprint 0 and link like any other. A null doc_id is kept and never
    names a component, unless no document of the component has an id.
    """
    prints = stored(fingerprints(docs, shingle), docs.sparkSession)()
    release_shuffles(docs.sparkSession)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    known = stored(firsts.filter("first_id is not null"), docs.sparkSession)()
    groups = known.join(components(links(known, distance)), F.col("first_id") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles that differ in three bits or fewer."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
