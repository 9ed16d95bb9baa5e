"""Merging versioned rows into stored tables: latest-version upserts and history.

A version is a distinct (key, published_at); redelivered copies are equal and
collapse to one. Merges are idempotent and order-free: applying a batch twice,
or batches in any split and order, gives the same table, because the newest
``published_at`` always wins and never depends on arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_versions(rows: DataFrame, key: str = "dr_no", order: str = "published_at") -> DataFrame:
    """One row per (key, order); copies of a version are equal, so any one is kept."""
    return rows.dropDuplicates([key, order])


def newest_rows(rows: DataFrame, keys: Sequence[str] = ("dr_no",), order: str = "published_at") -> DataFrame:
    """Of each key with any version, the row of the newest one; of all others, every row.

    Rows that were never versioned have a null ``order``. Those without a key
    are no report's former rows, so all of them stay.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    ranked = rows.withColumn("_latest", F.first(order).over(newest_first)).withColumn("_n", F.row_number().over(newest_first))
    unversioned = F.col(order).isNull() & F.col(keys[-1]).isNull()
    return ranked.where(F.col("_latest").isNull() | (F.col("_n") == 1) | unversioned).drop("_latest", "_n")


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str = "dr_no",
                 order: str = "published_at") -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``, keeping only the newest version.

    ``target`` rows carry ``order`` too; rows that were never versioned have
    it null. For a key with any version, exactly one row remains, the one
    with the latest ``order``, replacing all other rows of that key. Keys
    without versions keep all their rows, repeated rows included.
    """
    return newest_rows(with_versions(target, updates, key, order), [key], order)


def with_versions(target: DataFrame | None, updates: DataFrame, key: str = "dr_no", order: str = "published_at") -> DataFrame:
    """The rows of ``target``, if any, and each version in ``updates`` once, from which newest_rows makes the merged table."""
    fresh = distinct_versions(updates, key, order)
    return fresh if target is None else target.unionByName(fresh.select(*target.columns))


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``updates`` and add new keys.

    Keys must be unique within ``updates``. An absent target is created from
    the updates alone.
    """
    if target is None:
        return updates
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates.select(*target.columns))


def history_intervals(versions: DataFrame, key: str = "dr_no", start: str = "valid_from") -> DataFrame:
    """Add ``valid_to`` (the next version's start) and ``is_current`` per key."""
    nxt = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame | None, batch: DataFrame, key: str = "dr_no",
                  start: str = "valid_from") -> DataFrame:
    """Merge a batch of versions into a validity-interval history.

    ``batch`` has the history's columns except ``valid_to`` and
    ``is_current``. Only keys touched by the batch are recomputed; a late
    version lands between its neighbours and splits their interval.
    """
    fresh = batch.dropDuplicates([key, start])
    if history is None:
        return history_intervals(fresh, key, start)
    base_cols = [c for c in history.columns if c not in ("valid_to", "is_current")]
    touched = fresh.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    redo = (history.join(touched, key, "left_semi").select(*base_cols)
                   .unionByName(fresh.select(*base_cols)).dropDuplicates([key, start]))
    return untouched.unionByName(history_intervals(redo, key, start).select(*history.columns))
