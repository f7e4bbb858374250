"""Top-k per group without sending a whole group to one task.

A plain ``row_number() over (partition by g order by v)`` puts every row of a
group in one task, which fails when one group holds a large share of the data.
``top_k`` first ranks inside (group, salt) sub-groups, keeps k rows from each,
and ranks the surviving k * buckets candidates per group in a second window.
The result is exact because every global top-k row is in the top k of its
sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | Column,
          rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the first ``k`` rows per ``by`` group in ``order``; adds ``rank_col`` (1-based).

    ``order`` must be a total order (append unique tie-breakers) for a
    deterministic result. ``k`` may be a column that is the same for all rows
    of a group. With an empty ``by`` this is an ordered limit
    (TakeOrderedAndProject), numbered afterwards on the k kept rows.
    """
    by = list(by)
    if not by:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    staged = df.withColumn("_salt", salt)
    local = Window.partitionBy(*by, "_salt").orderBy(*order)
    candidates = (staged.withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*by).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))


def numbered_page(df: DataFrame, order: Sequence[Column], offset: int, limit: int,
                  position_col: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of a total order with their 1-based position.

    Planned as an ordered limit of ``offset + limit`` rows, so only that many
    rows per partition reach the final sort.
    """
    head = df.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col(position_col) > offset)
