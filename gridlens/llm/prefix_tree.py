"""The tree of shared beginnings of conversations, with totals of every subtree.

Two conversations share a node for every sequence of first turns that they have
in common. A model that keeps its state after a node reads that node's last turn
once instead of once per conversation, so the totals say where caching pays.

Subtree totals come from parallel tree contraction. Each round rakes the leaves,
whose totals are complete, into their parents, and compresses unary chains by
taking out nodes between their parent and their only child. A tree of n nodes
is gone after about log n rounds, however deep it is. The rounds are then undone
in reverse, and each node taken out gets its total from the child that was left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.exchange import stored
from gridlens.session import scratch

#: Turns of one conversation that one window looks at; longer conversations are cut, and each part starts from the codes before it.
SEGMENT = 100_000
#: Conversation ids that are joined into one string before a node's digest is taken.
ID_BLOCK = 1000
#: In branched conversations: ids that share a first conversation, and the turns that they may take from it.
FAMILY, LENT_TURNS = 100, 5
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its `place` in its conversation (from 1), two codes of its role and text, its length, and the conversation's number of turns.

    The turns are sorted by range, so that one long conversation may lie in
    several partitions, and then counted on from partition to partition.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                                F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("conv_id is not null")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    lines = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("line"), F.xxhash64(F.lit(1), "role", "text").alias("code"),
        F.xxhash64(F.lit(2), "role", "text").alias("check"), F.length("text").cast("long").alias("chars")), conversations.sparkSession)()
    lines = lines.withColumn("part", F.shiftrightunsigned("line", 33))  # the partition that gave the row its number
    whole = Window.partitionBy("conv_id")
    spans = lines.groupBy("conv_id", "part").agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", F.sum("n").over(whole).alias("turns"), (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first") + 1).alias("shift"))
    return lines.join(spans, ["conv_id", "part"]).select("conv_id", (F.col("line") + F.col("shift")).alias("place"), "code", "check", "chars", "turns")


def whole_conversations(turns: DataFrame) -> DataFrame:
    """The conversations as they stand: conv_id, depth, code, check, chars, length. Depth 0 comes before the first turn."""
    start = turns.filter("place = 1").selectExpr("conv_id", "0L as depth", "0L as code", "0L as check", "0L as chars", "turns as length")
    return start.union(turns.selectExpr("conv_id", "place as depth", "code", "check", "chars", "turns as length"))


def branched_conversations(turns: DataFrame) -> DataFrame:
    """Like whole_conversations, but each conversation takes its first turns from the first one of its family.

    Conversation c replaces its own first h turns by those of conversation
    c - c % FAMILY, where h is the CRC-32 of c in decimal modulo LENT_TURNS + 1.
    If that one has fewer turns, all are taken; if it doesn't exist, none.
    """
    turn = "array<struct<place:long,code:long,check:long,chars:long>>"
    part = lambda place: F.floor(F.col(place) / SEGMENT)
    lent = turns.filter(F.pmod("conv_id", F.lit(FAMILY)) == 0).filter(F.col("place") <= LENT_TURNS).groupBy(F.col("conv_id").alias("family")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code", "check", "chars"))).alias("lent"))
    plans = turns.filter("place = 1").select(
        "conv_id", "turns", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LENT_TURNS + 1)).alias("replaced"),
        (F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))).alias("family")).join(lent, "family", "left").select(
        "conv_id", "turns", "replaced", F.coalesce(F.slice("lent", F.lit(1), F.col("replaced").cast("int")), F.array().cast(turn)).alias("lent"))
    plans = plans.withColumn("length", F.size("lent") + F.greatest(F.col("turns") - F.col("replaced"), F.lit(0)))
    start = F.array(F.struct(*(F.lit(0).cast("long").alias(c) for c in ("place", "code", "check", "chars"))))
    taken = plans.select("conv_id", "length", F.inline(F.concat(start, "lent"))).selectExpr("conv_id", "place as depth", "code", "check", "chars", "length")
    shifts = plans.select("conv_id", "length", "replaced", (F.size("lent") - F.col("replaced")).alias("shift"), F.explode(F.sequence(F.lit(0), part("turns"))).alias("part"))
    own = turns.drop("turns").withColumn("part", part("place")).join(shifts, ["conv_id", "part"]).filter("place > replaced")
    return taken.union(own.selectExpr("conv_id", "place + shift as depth", "code", "check", "chars", "length"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Name the sequence of turns up to each turn by `key`, and the sequence before that turn by `parent_key`.

    A key is the exclusive or, in two independent 64-bit parts, of codes of each
    turn with its depth. Equal sequences have equal keys; others differ but for
    a chance of about one in 2^128 per pair.
    """
    coded = turns.select("conv_id", "depth", "chars", "length", F.floor(F.col("depth") / SEGMENT).alias("part"), *(
        F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64(F.lit(k), "depth", c)).alias(c) for k, c in enumerate(("code", "check"))))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = stored(coded.select("*", F.bit_xor("code").over(so_far).alias("x"), F.bit_xor("check").over(so_far).alias("y")), turns.sparkSession)()
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = keys.filter(F.col("length") >= SEGMENT).groupBy("conv_id", "part").agg(F.bit_xor("code").alias("a"), F.bit_xor("check").alias("b"))
    carried = ends.select("conv_id", "part", F.bit_xor("a").over(before).alias("a"), F.bit_xor("b").over(before).alias("b"))
    keys = keys.join(carried, ["conv_id", "part"], "left").select(
        "conv_id", "depth", "chars", "length", "code", "check", F.col("x").bitwiseXOR(F.coalesce("a", F.lit(0))).alias("x"), F.col("y").bitwiseXOR(F.coalesce("b", F.lit(0))).alias("y"))
    return keys.select("conv_id", "depth", "chars", "length", F.struct("depth", "x", "y").alias("key"), F.when(F.col("depth") > 0, F.struct(
        (F.col("depth") - 1).alias("depth"), F.col("x").bitwiseXOR(F.col("code")).alias("x"), F.col("y").bitwiseXOR(F.col("check")).alias("y"))).alias("parent_key"))


def digests_of_ends(prefixes: DataFrame) -> DataFrame:
    """key and the SHA-256 of the ids, in order and joined by commas, of the conversations that end there.

    Blocks of ids are joined first; a node's digest then reads its blocks as a stream.
    """
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(ID_BLOCK))
    blocks = prefixes.filter("depth = length").groupBy("key", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, text = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] == key:
                    text.update(b"," + row["ids"].encode())
                    continue
                if text:
                    done.append({**key, "ends_sha256": text.hexdigest()})
                key, text = row["key"], hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, FOUND)
        if text:
            yield pa.RecordBatch.from_pylist([{**key, "ends_sha256": text.hexdigest()}], FOUND)

    ordered = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids")
    return ordered.mapInArrow(digest, "depth long, x long, y long, ends_sha256 string").select(F.struct("depth", "x", "y").alias("key"), "ends_sha256")


FOUND = pa.schema([("depth", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])


#: One round of contraction. Leaves are raked into their parents, and what is left under each node is counted. A node is
#: taken out if its random rank is higher than those of its parent and its only child, so no two neighbours go at once. The
#: child is then hung below the parent, keeps the node's figures for it in `up`, and remembers in `passed` how the node's
#: total follows from its own.
CONTRACT = """
    WITH nodes AS (
        SELECT node, max(turn) + 1 AS turn, max(parent) AS parent, sum(leaves) AS leaves, sum(saved) AS saved,
               sum(up_leaves) AS up_leaves, sum(up_saved) AS up_saved, count(child) AS children, min(child) AS child
        FROM (SELECT node, turn, parent, leaves, saved, up_leaves, up_saved, NULL AS child FROM {tree} WHERE NOT leaf
              UNION ALL
              SELECT parent, turn, NULL, if(leaf, leaves + up_leaves, 0), if(leaf, saved + up_saved, 0), 0, 0, if(leaf, NULL, node)
              FROM {tree} WHERE parent IS NOT NULL)
        GROUP BY node),
    ranked AS (
        SELECT *, children = 1 AND parent IS NOT NULL
                  AND xxhash64(turn, node) > greatest(xxhash64(turn, child), xxhash64(turn, parent)) AS taken
        FROM nodes)
    SELECT n.node, n.turn, if(o.node IS NULL, n.parent, o.parent) AS parent, n.children = 0 AS leaf, n.leaves, n.saved,
           n.up_leaves + coalesce(o.leaves + o.up_leaves, 0) AS up_leaves, n.up_saved + coalesce(o.saved + o.up_saved, 0) AS up_saved,
           if(o.node IS NULL, NULL, struct(o.node AS node, o.leaves + n.up_leaves AS leaves, o.saved + n.up_saved AS saved)) AS passed
    FROM ranked n LEFT JOIN ranked o ON n.node = o.child AND o.taken
    WHERE NOT n.taken"""

#: Undo one round: totals of the nodes before it from the totals of the nodes after it.
EXPAND = """
    WITH complete AS (
        SELECT t.node, passed, if(leaf, t.leaves, k.leaves) AS leaves, if(leaf, t.saved, k.saved) AS saved
        FROM {tree} t LEFT JOIN {known} k ON t.node = k.node)
    SELECT inline(filter(array(
        struct(node, leaves, saved),
        if(passed IS NULL, NULL, struct(passed.node AS node, leaves + passed.leaves AS leaves, saved + passed.saved AS saved))), n -> n IS NOT NULL))
    FROM complete"""


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sum `leaves` and `saved` over the subtree of each node of the tree (node, parent, leaf, leaves, saved)."""
    spark, node = tree.sparkSession, tree.schema["node"].dataType.simpleString()
    first = tree.selectExpr("node", "0 AS turn", "parent", "leaf", "leaves", "saved", "0L AS up_leaves", "0L AS up_saved",
                            f"CAST(NULL AS struct<node:{node},leaves:long,saved:long>) AS passed")
    with ExitStack() as copies:
        rounds = [copies.enter_context(scratch(first))]
        while not rounds[-1].filter("NOT leaf").isEmpty():
            rounds.append(copies.enter_context(scratch(spark.sql(CONTRACT, tree=rounds[-1]))))
        known = rounds.pop().select("node", "leaves", "saved")
        while rounds:
            known = copies.enter_context(scratch(spark.sql(EXPAND, tree=rounds.pop(), known=known)))
        return stored(known, spark)()


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the turns that whole_conversations or branched_conversations return.

    A node is named by conv_id, the smallest conversation that begins with it,
    and depth. n_convs counts those conversations, n_children the nodes one turn
    longer, n_leaves the childless nodes of its subtree. saved_tokens sums, over
    the subtree, the characters that all but one conversation need not read
    again. ends_sha256 is the digest of the ids of conversations that end there.

    Rows without conv_id are left out. A null role or text counts as empty.
    Turns come in order of turn (null first), role and text; equal rows are
    turns of their own. Texts and conversations may be of any length. Without
    conversations there is no node.
    """
    spark = turns.sparkSession
    found = prefixes(turns)
    nodes = stored(found.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
                                            F.max("parent_key").alias("parent_key")), spark)()
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(children, "key", "left").join(digests_of_ends(found), "key", "left").join(parents, "parent_key", "left").select(
        "conv_id", F.col("key.depth").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")), spark)()
    leaf = F.col("n_children") == 0
    totals = subtree_totals(linked.select(
        F.struct("conv_id", "depth").alias("node"), F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        leaf.alias("leaf"), leaf.cast("long").alias("leaves"), "saved"))
    return linked.join(totals.select("node.*", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def shared_beginnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each branching off the first one of its family."""
    turns = stored(ordered_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet")), spark)()
    return prefix_tree(branched_conversations(turns))
