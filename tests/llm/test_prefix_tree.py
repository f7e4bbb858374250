"""The tree of shared conversation beginnings against a tree built in memory."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from gridlens.llm import prefix_tree as trees

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the tree over rebuilt conversations, by walking every beginning."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        own = (len(ids) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], digest(node))
            for node, ids in members.items()}


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    out = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[c].append((role or "", text or ""))
    return dict(out)


def branched(own: dict[int, list]) -> dict[int, list]:
    heads = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:h] + own[c][h:] for c, h in heads.items()}


def made_up_rows() -> list[tuple]:
    """Chat turns made up for the test: few distinct texts, so that beginnings are shared; nulls, repeated rows and equal turns included."""
    rnd = random.Random(5)
    rows = [(c, t, rnd.choice(["user", "assistant"]), rnd.choice(["hi", "yes", "é𝄞", ""])) for c in [*range(80), *range(100, 160), *range(230, 260)]
            for t in range(rnd.randint(1, 9))]
    rows += [(7, None, "user", "first"), (8, 2, None, None), (9, 3, "user", None), *rows[:20], (500, None, None, None)]
    return rows + [(901, t, "user", "la" * t) for t in range(150)] + [(902, t, "user", "la" * t) for t in range(140)] + [(903, t, "user", "la" * t) for t in range(150)]


def frame(spark, rows):
    """The rows with a column whose name the operator uses itself."""
    return spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(3)


def result(df) -> set[tuple]:
    rows = df.select(COLUMNS).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("segment", [trees.SEGMENT, 4])
def test_tree_of_branched_and_whole_conversations(spark, monkeypatch, segment):
    monkeypatch.setattr(trees, "SEGMENT", segment)
    monkeypatch.setattr(trees, "ID_BLOCK", 7)
    rows = made_up_rows()
    lines = trees.stored(trees.ordered_turns(frame(spark, [*rows, (None, 1, "user", "of no conversation")])), spark)()
    assert result(trees.prefix_tree(trees.branched_conversations(lines))) == expected(branched(in_order(rows)))
    assert result(trees.prefix_tree(trees.whole_conversations(lines))) == expected(in_order(rows))


def test_each_conversation_extends_the_one_before(spark):
    rows = [(c, t, "user", str(t)) for c in range(1, 60) for t in range(c)]
    lines = trees.stored(trees.ordered_turns(frame(spark, rows)), spark)()
    assert result(trees.prefix_tree(trees.whole_conversations(lines))) == expected(in_order(rows))


def test_no_conversations(spark):
    lines = trees.ordered_turns(frame(spark, [(None, 1, "user", "of no conversation")]))
    assert trees.prefix_tree(trees.branched_conversations(lines)).count() == 0
