"""Exact rank statistics per group, computed without sorting whole groups in one task.

The p-th nearest-rank value of n ascending values v[0..n-1] is v[k] with a
0-based index k chosen by the caller (``floor(p/100*(n-1))``, the upper median
``floor(n/2)``, ...). Sorting a whole group in one window does not survive a
group that holds a third of all rows, so the operator works in three passes:

1. one partial-aggregating pass over the groups of at least ``small_n`` rows:
   ``percentile_approx`` brackets [lo, hi] around each target probability, wide
   enough to contain v[k] given the sketch's rank error;
2. one pass counts the rows of each distinct value inside a bracket, and those
   of each gap between brackets as one; smaller groups have no gaps;
3. a window adds up these counts in the order of the values, and picks the
   value at which the total passes k.

Only the brackets are joined to the rows. There are at most rows / ``small_n``
of them, so they are broadcast and no row moves for it.

Every returned value is one of the input values, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RankTarget:
    """One output column: its name, the probability it approximates and its 0-based index."""
    name: str
    prob: float
    index: Callable[[Column], Column]


def nearest_rank(name: str, pct: float) -> RankTarget:
    """v[floor(pct/100 * (n-1))]."""
    p = pct / 100.0
    return RankTarget(name, p, lambda n: F.floor(F.lit(p) * (n - 1)).cast("bigint"))


def upper_median(name: str) -> RankTarget:
    """v[floor(n/2)]."""
    return RankTarget(name, 0.5, lambda n: F.floor(n / 2).cast("bigint"))


def rank_values(df: DataFrame, by: Sequence[str], value: str, targets: Sequence[RankTarget],
                accuracy: int = 100_000, small_n: int = 100_000,
                count_col: str = "n") -> DataFrame:
    """One row per group with ``count_col`` (non-null values) and one column per target.

    Groups without a non-null value are absent; callers left-join them back.
    Group keys may be null (null is its own group).
    """
    by = list(by)
    whole = not by
    if whole:
        df = df.withColumn("_all", F.lit(0))
        by = ["_all"]
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy + 1.0 / small_n
    probs_lo = [max(0.0, t.prob - margin) for t in targets]
    probs_hi = [min(1.0, t.prob + margin) for t in targets]

    brackets = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probs_lo + probs_hi, accuracy).alias("_q")).where(F.col("_n") >= small_n)
    brackets = brackets.select(*[F.col(c).alias(f"_k_{c}") for c in by], "_q")
    same_group = [vals[c].eqNullSafe(brackets[f"_k_{c}"]) for c in by]

    v, lo, hi = F.col("_v"), [F.col("_q")[i] for i in range(len(targets))], [F.col("_q")[len(targets) + i] for i in range(len(targets))]
    # How many brackets begin at or before the value, and how many end before it: both grow with the value.
    begun = sum((F.when(v >= x, 1).otherwise(0) for x in lo), F.lit(0))
    ended = sum((F.when(v > x, 1).otherwise(0) for x in hi), F.lit(0))
    counts = (vals.join(F.broadcast(brackets), same_group, "left")
              .select(*by, (begun + ended).alias("_part"), F.when(F.col("_q").isNull() | (begun > ended), v).alias("_v"))
              .groupBy(*by, "_part", "_v").agg(F.count(F.lit(1)).alias("_c")))

    group = Window.partitionBy(*by)
    upto = F.sum("_c").over(group.orderBy("_part", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*by, "_v", "_c", upto.alias("_upto"), F.sum("_c").over(group).alias("_n"))

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("_upto") > k) & (F.col("_upto") - F.col("_c") <= k), v))

    out = ranked.groupBy(*by).agg(F.max("_n").alias(count_col), *[at(t.index(F.col("_n"))).alias(t.name) for t in targets])
    return out.drop("_all") if whole else out
