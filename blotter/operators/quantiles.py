"""Exact nearest-rank percentiles per group without gathering a group in one task.

Spark's exact percentile aggregates hold every value of a group in one task's
memory, which fails when one group holds a large share of the rows. Here the
values are first counted per distinct value (map-side combined, so repeated
values, such as every report at one busy coordinate, collapse to one row),
then per coarse bin. Cumulative counts over the small bin table locate the bin
holding the wanted rank; only the distinct values of that one bin per group
are then ranked. Every step is an aggregation or a window over small tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, by: Sequence[str], value: str,
                             percents: Mapping[str, int], bin_width: float = 0.01,
                             weight: str | None = None) -> DataFrame:
    """Per group: ``n`` and, for each ``name: percent``, the value at 1-based
    position ceil(percent / 100 * n) of the sorted non-null values.

    With ``weight``, each row stands for that many values. The rank is
    computed in integers, so no rounding of ``percent * n`` can shift it.
    """
    by = list(by)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"), w.alias("_w"))
    per_value = vals.groupBy(*by, "_v").agg(F.sum("_w").alias("_c")).withColumn(
        "_bin", F.floor(F.col("_v") / bin_width))
    per_bin = per_value.groupBy(*by, "_bin").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    per_bin = per_bin.withColumn("_cum", F.sum("_bc").over(running)).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(*by)))
    totals = per_bin.select(*by, "_n").distinct()
    out = totals
    for name, pct in percents.items():
        if not 0 < pct <= 100:
            raise ValueError("percent must be in (0, 100]")
        target = per_bin.withColumn("_k", F.expr(f"(_n * {int(pct)} + 99) div 100"))
        hit = target.where((F.col("_cum") - F.col("_bc") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        hit = hit.select(*by, "_bin", (F.col("_k") - (F.col("_cum") - F.col("_bc"))).alias("_off"))
        inside = per_value.join(hit, [*by, "_bin"])
        w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        inside = inside.withColumn("_vc", F.sum("_c").over(w))
        chosen = inside.where((F.col("_vc") - F.col("_c") < F.col("_off")) & (F.col("_off") <= F.col("_vc")))
        out = out.join(chosen.select(*by, F.col("_v").alias(name)), by, "left")
    return out.withColumnRenamed("_n", "n")
