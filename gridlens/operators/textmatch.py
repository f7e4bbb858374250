"""Name matching through an index that keeps only the best few names of each key.

Matching every query against every known name is a cross product, and a short
query is contained in a large share of the names. So each name is expanded to
the keys under which a query can find it (the whole name, its beginnings, its
substrings), and of each key that is asked for only the first k names stay. A
query looks up its own few keys. That loses nothing: a query's better matches
are also found under the key of each weaker tier, so k names of that key are
enough to fill the places that the better tiers leave free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.topk import top_k


def substrings(s: Column, max_len: Column | int) -> Column:
    """All non-empty substrings of ``s`` with length <= max_len (array, duplicates possible)."""
    n = F.length(s)
    m = F.lit(max_len) if isinstance(max_len, int) else max_len
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(F.lit(1), F.least(m, n - i + 1)), lambda ln: F.substring(s, i, ln))))
    return F.when((n > 0) & (m > 0), subs).otherwise(F.array().cast("array<string>"))


def tier(q: Column, lv: Column) -> Column:
    """0 equal, 1 starts with, 2 contains, 3 three-letter overlap either way, else null."""
    q3 = F.substring(q, 1, 3)
    lv3 = F.substring(lv, 1, 3)
    return (F.when(lv == q, 0).when(lv.startswith(q), 1).when(F.contains(lv, q), 2)
            .when(F.contains(lv, q3) | F.contains(q, lv3), 3))


def labelled(kind: str, keys: Column) -> Column:
    """An array of keys as (kind, key) pairs, so that one join serves all kinds."""
    return F.transform(keys, lambda key: F.struct(F.lit(kind).alias("_kind"), key.alias("_key")))


def first_names(names: DataFrame, keys: Column, asked: DataFrame, scope: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Rows of ``asked`` with the first ``k`` names of each of their keys.

    ``keys`` gives the (kind, key) pairs of a name; ``asked`` has the columns
    ``scope``, ``_kind`` and ``_key``. Keys that nobody asks for are left out
    before anything is sorted.
    """
    on = [*scope, "_kind", "_key"]
    index = names.select("*", F.inline(F.array_distinct(keys))).join(asked.select(*on).distinct(), on, "left_semi")
    return asked.join(top_k(index, on, order, k, rank_col="_r").drop("_r"), on).drop("_kind", "_key").distinct()


def best_matches(queries: DataFrame, key_cols: Sequence[str], q_col: str, values: DataFrame, v_col: str,
                 k: int = 10, scope: Sequence[str] = ()) -> DataFrame:
    """First ``k`` matches per query row by (tier, lower(value), value); blank queries list the first values.

    ``scope`` columns must be equal on both sides. Equal queries are matched
    once; null queries match nothing. Returns key_cols + [position, value, tier].
    """
    scope = list(scope)
    q = F.col("_q")
    rows = queries.select(*dict.fromkeys([*key_cols, *scope]), F.col(q_col).alias("_q")).distinct()
    texts = rows.select(*scope, "_q").where(q.isNotNull()).distinct()
    longest = texts.agg(F.max(F.length(q))).first()[0] or 0
    asked = texts.select(*scope, "_q", F.inline(F.when(q == "", labelled("any", F.array(F.lit("")))).otherwise(F.array_distinct(F.concat(
        labelled("whole", F.array(q)), labelled("start", F.array(q)), labelled("part", F.array(q, F.substring(q, 1, 3))),
        labelled("first", F.concat(F.array(F.lit("")), substrings(q, 3))))))))
    lv = F.col("_lv")
    beginnings = F.when(F.length(lv) > 0, F.transform(F.sequence(F.lit(1), F.length(lv)), lambda n: F.substring(lv, F.lit(1), n)))
    keys = F.concat(labelled("any", F.array(F.lit(""))), labelled("whole", F.array(lv)), labelled("start", F.coalesce(beginnings, F.array().cast("array<string>"))),
                    labelled("part", substrings(lv, max(int(longest), 3))), labelled("first", F.array(F.substring(lv, 1, 3))))
    names = values.select(*scope, F.col(v_col).alias("value"), F.lower(F.col(v_col)).alias("_lv")).distinct()
    order = [lv.asc(), F.col("value").asc()]
    found = first_names(names, keys, asked, scope, order, k)
    tiers = found.withColumn("tier", F.when(q == "", 0).otherwise(tier(q, lv)).cast("int")).where(F.col("tier").isNotNull())
    ranked = top_k(tiers, [*scope, "_q"], [F.col("tier").asc(), *order], k, rank_col="position")
    return rows.join(ranked, [*scope, "_q"]).select(*key_cols, "position", "value", "tier")
