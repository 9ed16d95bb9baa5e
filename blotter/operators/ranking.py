"""Top-k per group and level ranking.

Rank filters are written straight after the window on a literal bound, so
Spark plans a WindowGroupLimit on both sides of the shuffle and discards
losing rows before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKERS = {
    "dense": F.dense_rank,
    "rank": F.rank,
    "first": F.row_number,
}


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          ties: str = "dense", rank_col: str = "rank") -> DataFrame:
    """Keep the top ``k`` rows of each ``by`` group under ``order``.

    ``ties="dense"`` keeps every row whose dense rank is at most k, so a group
    may return more than k rows; ``"rank"`` uses standard competition ranks;
    ``"first"`` numbers rows and keeps at most k (give ``order`` a total order
    to make the choice deterministic).
    """
    if ties not in RANKERS:
        raise ValueError(f"ties must be one of {sorted(RANKERS)}, not {ties!r}")
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, RANKERS[ties]().over(window))
    return ranked.where(F.col(rank_col) <= k)


def level_ranks(levels: DataFrame, measure: str, ascending: bool = True,
                rank_col: str = "level_rank") -> DataFrame:
    """Dense-rank the distinct values of ``measure`` over the whole table.

    A global rank has no partition key, so Spark runs it in one task. Callers
    therefore pass a table already aggregated to one row per value (or per
    value and category), never fact rows.
    """
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    return levels.withColumn(rank_col, F.dense_rank().over(Window.orderBy(order)))
