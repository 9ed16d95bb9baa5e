"""Nearest listed point on a flat map, for lists of points as large as the data.

Coordinates are whole steps on a grid, so distances compare exactly (up to some
900 km in units of a centimetre; farther ones as rounded doubles). Most places
have a listed point close by: they look at the small cells around their own,
which hold a limited number of grid points however long the list is. A place
that finds none near enough searches from the top instead: it starts from the
largest cells and, level by level, goes on only into those that can still hold
its nearest point. Every step is a join on cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Grid steps across a cell of level 0; each level's cells are four times as wide.
CELL = 16
# At this level the four cells around 0,0 hold every coordinate in ten-thousandths of a degree.
TOP = 9


def squared(dy: Column, dx: Column, step_y: int, step_x: int) -> Column:
    dy, dx = dy.cast("double") * step_y, dx.cast("double") * step_x
    return dy * dy + dx * dx


def cell_of(step: str, level: int = 0) -> Column:
    return F.floor(F.col(step) / (CELL * 4 ** level))


def nearest_listed(places: DataFrame, listed: DataFrame, step_y: int, step_x: int) -> DataFrame:
    """Per distinct (y, x) of ``places``: ``gap``, the squared distance to the nearest point of ``listed``, and
    its ``label``, the smallest among equally near ones.

    ``y`` and ``x`` are whole grid steps, of ``step_y`` and ``step_x`` units of
    length each. Places without coordinates, and all where nothing is listed, have no row.
    """
    shared_dir(places.sparkSession)
    places = places.where("y is not null and x is not null").select("y", "x").distinct().checkpoint()
    points = (listed.where("y is not null and x is not null").groupBy(F.col("y").alias("py"), F.col("x").alias("px"))
              .agg(F.min("label").alias("label")).checkpoint())
    gap = squared(F.col("py") - F.col("y"), F.col("px") - F.col("x"), step_y, step_x)
    best = F.min(F.struct(gap.alias("gap"), F.col("label"))).alias("best")
    leaves = points.select("*", cell_of("py").alias("cy"), cell_of("px").alias("cx"))

    side = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    around = (places.select("*", F.explode(side).alias("dy")).select("*", F.explode(side).alias("dx"))
              .select("y", "x", (cell_of("y") + F.col("dy")).alias("cy"), (cell_of("x") + F.col("dx")).alias("cx")))
    # Points beyond those cells are more than a cell's width away.
    sure = (CELL * min(step_y, step_x)) ** 2
    close = around.join(leaves, ["cy", "cx"]).groupBy("y", "x").agg(best).where(F.col("best.gap") <= sure).checkpoint()
    far = places.join(close, ["y", "x"], "left_anti").checkpoint()
    if far.isEmpty():
        return close.select("y", "x", "best.gap", "best.label")

    half = F.array(F.lit(-1), F.lit(0))
    reached = (far.select("*", F.explode(half).alias("cy")).select("*", F.explode(half).alias("cx"))
               .select("y", "x", F.col("cy").cast("long"), F.col("cx").cast("long")))
    for level in range(TOP - 1, -1, -1):
        width = CELL * 4 ** level
        cells = leaves.select(cell_of("py", level).alias("ny"), cell_of("px", level).alias("nx")).distinct().select(
            "*", F.floor(F.col("ny") / 4).alias("cy"), F.floor(F.col("nx") / 4).alias("cx"))
        sides = {a: (F.col(f"n{a}") * width - F.col(a), F.col(f"n{a}") * width + (width - 1) - F.col(a)) for a in "yx"}
        least = squared(*[F.greatest(low, -high, F.lit(0)) for low, high in sides.values()], step_y, step_x)
        most = squared(*[F.greatest(-low, high) for low, high in sides.values()], step_y, step_x)
        reached = (reached.join(cells, ["cy", "cx"]).select("y", "x", F.col("ny").alias("cy"), F.col("nx").alias("cx"), least.alias("least"), most.alias("most"))
                   .withColumn("bound", F.min("most").over(Window.partitionBy("y", "x"))).where("least <= bound").select("y", "x", "cy", "cx"))
    distant = reached.join(leaves, ["cy", "cx"]).groupBy("y", "x").agg(best)
    return close.unionByName(distant).select("y", "x", "best.gap", "best.label")
