"""Equi-joins under a caller-chosen physical strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark's join hints; None leaves the choice to the planner and adaptive execution.
STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")

def check_strategy(strategy: str | None) -> str | None:
    """Validate a strategy name up front, before any data is read."""
    if strategy is None or strategy == "none":
        return None
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; choose one of {', '.join(STRATEGIES)} or none")
    return strategy


def hinted_join(left: DataFrame, right: DataFrame, on: Sequence[str] | object,
                how: str = "inner", strategy: str | None = None) -> DataFrame:
    """Join with ``strategy`` applied as a hint on the right (dimension) side.

    Without a strategy the choice is left to Spark, which broadcasts a side
    only below its own size threshold.
    """
    strategy = check_strategy(strategy)
    return left.join(right if strategy is None else right.hint(strategy), on, how)
