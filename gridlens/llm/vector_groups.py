"""Near-duplicate groups of embedding vectors.

Vectors of one label are looked up in several tables. In each, random projections
of a vector are rounded to points of the E8 lattice, the densest in eight
dimensions; two such points name a cell. A vector also enters the neighbouring
cells that it is closest to. Vectors that meet in a cell are linked if their
cosine is high enough. The links of each connected group are then counted among
all its members, so a link that no cell showed still counts there.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.exchange import answered, answers_in_order, buckets_for, pack, stored
from gridlens.llm.simhash import components, join_labels
from gridlens.llm.words import mix, multipliers

TABLES, LATTICES, NEIGHBOURS = 8, 2, 2
#: Standard deviation of a unit vector's projections, in units of the lattice. A cell then holds about one in two million unrelated vectors.
SPREAD = 0.7
CHUNK_BYTES = 4 << 20
#: Vectors whose cells are computed at once; their distances to neighbouring points then stay in the processor's cache.
STEP = 64
#: Vectors of one cell or group that are compared at once; more are dealt into blocks and compared by pairs of blocks.
BLOCK = 512
#: Copies of a large group's size, so that its members find it in several tasks.
SALTS = 16
#: The 240 shortest vectors of E8: two coordinates of 1 or -1, or eight of 1/2 or -1/2 with an even number of minus signs.
SHORTEST = np.array([[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
                    + [s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])


def closest_point(x: np.ndarray) -> np.ndarray:
    """The closest point of E8 to each row: whole coordinates with an even sum, or the same shifted by 1/2."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(x - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


@lru_cache(maxsize=8)
def projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and shifts for vectors of one size, the same in every process."""
    rng = np.random.default_rng(size)
    return rng.normal(scale=SPREAD, size=(size, TABLES * LATTICES * 8)), rng.uniform(0, 2, TABLES * LATTICES * 8)


def cells(units: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Codes of the cells that each unit vector enters: (vectors, TABLES, cells of a table), its own cell first.

    Only vectors with equal `kind` share cells.
    """
    n, size = units.shape
    towards, shift = projections(size)
    x = (units @ towards + shift).reshape(-1, 8)
    own = closest_point(x)
    away = ((own - x) @ SHORTEST.T).astype(np.float32)
    nearest = np.argpartition(away, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
    points = np.concatenate([own[:, None], own[:, None] + SHORTEST[nearest]], axis=1)
    codes = ((2 * points).astype(np.int64).view(np.uint64) * multipliers(8)).sum(axis=2, dtype=np.uint64)
    codes = mix(codes).reshape(n, TABLES, LATTICES, NEIGHBOURS + 1)
    place = multipliers(TABLES, 1)[None, :, None]
    out = kind.view(np.uint64)[:, None, None] + place
    for k in range(LATTICES):
        out = mix(out[..., None] + codes[:, :, k, None, :] * multipliers(LATTICES, 2)[k]).reshape(n, TABLES, -1)
    return out


def unit_vectors(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal vector size and their vectors, in double precision and scaled to length one."""
    lists = table["embedding"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().astype(np.float64)
    start, out = np.cumsum(sizes) - sizes, []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = values[start[rows][:, None] + np.arange(size)]
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is too large or too small
        out.append((rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    return out


def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the row's own cell, for every cell that the rows of a chunk enter."""
    kind, parts = table["kind"].to_numpy(), []
    for rows, units in unit_vectors(table):
        found = np.concatenate([cells(units[k:k + STEP], kind[rows[k:k + STEP]]) for k in range(0, len(rows), STEP)])
        own = np.broadcast_to(np.arange(found.shape[2]) == 0, found.shape)
        parts.append((np.repeat(rows, found[0].size), found.ravel(), own.ravel()))
    return tuple(map(np.concatenate, zip(*parts)))


def met(cell: np.ndarray, own: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """How many entries each entry's cell has, or 0 if none but itself, or none at home, is there."""
    _, back = np.unique(cell, return_inverse=True)
    total, home = np.bincount(back), np.bincount(back, own)
    return np.where((total > 1) & (home > 0), total, 0)[back].astype(np.uint32)


def places(table: pa.Table) -> list[np.ndarray]:
    """The rows of each place, in order of first_id."""
    place = table["place"].to_numpy()
    order = np.lexsort((table["first_id"].to_numpy(), place))
    return [rows for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(rows) > 1]


def by_row(table: pa.Table) -> np.ndarray:
    """Unit vectors of a table, filled with zeros to one size, which changes no cosine."""
    parts = unit_vectors(table)
    out = np.zeros((table.num_rows, max(units.shape[1] for _, units in parts)))
    for rows, units in parts:
        out[rows, :units.shape[1]] = units
    return out


def linked(classes: DataFrame, cosine: float) -> DataFrame:
    """Edges (lower, upper) between classes that share a cell and reach the cosine, enough to connect what they connect."""
    spark = classes.sparkSession
    size = classes.agg(F.sum(4 * F.size("embedding"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    buckets = buckets_for(4 * chunks)
    dealt = classes.select("first_id", "kind", "embedding", F.pmod(F.xxhash64("first_id"), F.lit(chunks)).alias("chunk"))

    def ask(table: pa.Table) -> pa.Table:
        _, cell, own = entries(table)
        return pack(table["chunk"][0].as_py(), (cell % np.uint64(buckets)).astype(np.int64), buckets, cell, own.astype(np.uint8))

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Each vector once for every cell where it meets others, or once for every pair of blocks of a large cell."""
        row, cell, _ = entries(table)
        n = answers_in_order(answers, (cell % np.uint64(buckets)).astype(np.int64), buckets, np.uint32).astype(np.int64)
        row, cell, blocks = row[n > 0], cell[n > 0], -(-n[n > 0] // BLOCK)
        first = table["first_id"].to_numpy()[row]
        own = (mix(first.view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
        other = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        row, cell, own = (np.repeat(x, blocks) for x in (row, cell, own))
        pair = np.minimum(own, other) * 1_000_003 + np.maximum(own, other)
        place = mix(cell + pair.astype(np.uint64)).view(np.int64)
        return pa.table({"place": place, "first_id": table["first_id"].combine_chunks().take(pa.array(row)), "embedding": table["embedding"].combine_chunks().take(pa.array(row))})

    def link(table: pa.Table) -> pa.Table:
        ids, units, lower, upper = table["first_id"].to_numpy(), by_row(table), [], []
        for rows in places(table):
            a, b = np.nonzero(np.triu(units[rows] @ units[rows].T >= cosine, 1))
            if len(a):
                label = join_labels(np.arange(len(rows)), a, b)
                moved = label != np.arange(len(rows))
                lower.append(ids[rows[label[moved]]])
                upper.append(ids[rows[moved]])
        return pa.table({"lower": np.concatenate([np.zeros(0, np.int64), *lower]), "upper": np.concatenate([np.zeros(0, np.int64), *upper])})

    asked = dealt.groupBy("chunk").applyInArrow(ask, "chunk long, bucket int, size long, keys binary, extra binary")
    answers = stored(answered(asked, met, np.uint64, np.uint8), spark)()
    vectors = f"place long, first_id long, embedding {classes.schema['embedding'].dataType.simpleString()}"
    sent = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(send, vectors)
    return sent.groupBy(F.pmod("place", F.lit(max(16, 8 * chunks))).alias("task")).applyInArrow(link, "lower long, upper long").distinct()


def link_counts(classes: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """first_id and the vectors of other classes linked to it, by comparing all members (first_id, component_id) of each group."""
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1").select(
        "component_id", "blocks", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    members = groups.withColumn("salt", F.pmod(F.xxhash64("first_id"), F.lit(SALTS)).cast("int")).join(sizes, ["component_id", "salt"], "left").fillna(1, ["blocks"])
    members = members.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(classes, "first_id")
    dealt = members.select("first_id", "copies", "embedding", F.xxhash64("component_id", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "own",
                           (F.col("own") == F.col("other")).alias("inner"))
    tasks = max(classes.sparkSession.sparkContext.defaultParallelism, groups.count() // 5000)

    def count(table: pa.Table) -> pa.Table:
        ids, copies, own, inner = (table[c].to_numpy() for c in ("first_id", "copies", "own", "inner"))
        units = by_row(table)
        links = np.zeros(len(ids), np.int64)
        for rows in places(table):
            near = units[rows] @ units[rows].T >= cosine
            np.fill_diagonal(near, False)
            if not inner[rows[0]]:  # a pair of blocks: what lies inside one block has a place of its own
                near &= own[rows][:, None] != own[rows]
            links[rows] = near @ copies[rows]
        return pa.table({"first_id": ids, "links": links})

    return dealt.groupBy(F.pmod("place", F.lit(tasks)).alias("task")).applyInArrow(count, "first_id long, links long").groupBy("first_id").agg(F.sum("links").alias("links"))


def vector_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of vectors (vec_id, embedding, label).

    Vectors link if their labels are equal and not null and their cosine, in
    double precision, is at least `cosine`; n_links counts the other rows linked
    directly, component_id is the smallest vec_id reachable over links, and the
    row with that id is kept. Vectors of different sizes don't link. Those that
    are null, empty, zero or hold a null or a value that isn't finite, and rows
    without vec_id or label, link with nothing. Equal vectors are compared once.
    Repeated ids count as rows of their own.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.expr(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"), F.lit(False))
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn(
        "kind", F.when(usable, F.xxhash64("label", F.size("embedding")))).withColumn(
        "code", F.when(usable, F.struct(F.xxhash64(F.lit(1), "label", "embedding").alias("a"), F.xxhash64(F.lit(2), "label", "embedding").alias("b"))))
    classes = stored(named.filter("code IS NOT NULL").groupBy("code").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("embedding").alias("embedding")), spark)()
    found = stored(components(linked(classes, cosine)), spark)()
    groups = found.toDF("first_id", "component_id").union(found.select("component_id", "component_id").distinct())
    counts = link_counts(classes.select("first_id", "copies", "embedding"), groups, cosine)
    known = stored(classes.select("code", "first_id", "copies").join(groups, "first_id", "left").join(counts, "first_id", "left").select(
        "code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")), spark)()
    return named.select("vec_id", "code").join(known, "code", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
