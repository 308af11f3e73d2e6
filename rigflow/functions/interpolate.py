"""Piecewise-linear lookup of a property table, such as conductivity against temperature."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Knots up to which the segments are broadcast; a larger table is joined as the planner decides.
BROADCAST_KNOTS = 100_000


def _segments(knots: DataFrame, low: float, high: float, count: int) -> tuple[DataFrame, Callable[[Column], Column]]:
    """The straight lines between neighbouring knots, one row per cell that they touch, and the cell of a value.

    A line holds from its knot up to the next one, which belongs to the line after it, so every value
    lies on one line at most.  The last knot is a line of its own.  There are as many cells as knots.
    """
    width = (high - low) / count or 1.0

    def cell(x: Column) -> Column:
        return F.floor((x - low) / width)

    # The next knot is looked for within a stretch of cells first and then among the first knots of all
    # stretches.  There are about as many stretches as each has cells, so neither list grows like the table.
    stretch = F.floor(cell(F.col("_x0")) / math.isqrt(count))
    placed = knots.withColumn("_stretch", stretch)
    point = F.struct("_x0", "_y0")
    within = placed.withColumn("_near", F.lead(point).over(Window.partitionBy("_stretch").orderBy("_x0")))
    firsts = sorted(placed.groupBy("_stretch").agg(F.min(point).alias("_first")).collect())
    far = [(one["_stretch"], next_ and next_["_first"]) for one, next_ in zip(firsts, [*firsts[1:], None])]
    later = knots.sparkSession.createDataFrame(far, "_stretch long, _far struct<_x0: double, _y0: double>")
    lines = within.join(F.broadcast(later), "_stretch").withColumn("_next", F.coalesce("_near", "_far"))
    lines = lines.select(
        "_x0", "_y0", F.col("_next._x0").alias("_x1"),
        F.coalesce((F.col("_next._y0") - F.col("_y0")) / (F.col("_next._x0") - F.col("_x0")), F.lit(0.0)).alias("_slope"),
    )
    return lines.withColumn("_cell", F.explode(F.sequence(cell(F.col("_x0")), cell(F.coalesce("_x1", "_x0"))))), cell


def interpolate_column(df: DataFrame, x: str, table: DataFrame, table_x: str, table_y: str, out: str) -> DataFrame:
    """Add ``out`` = the table's ``table_y`` interpolated at ``df[x]``; null outside the table.

    The table may have any size: values meet the line they lie on in an equi-join on cells of x.
    A repeated table x counts once, with its smallest y.  Table rows without a finite x or without y are left out.
    """
    knots = table.select(F.col(table_x).cast("double").alias("_x0"), F.col(table_y).cast("double").alias("_y0"))
    knots = knots.filter("_y0 is not null and abs(_x0) < double('infinity')").groupBy("_x0").agg(F.min("_y0").alias("_y0"))
    extent = knots.agg(F.min("_x0").alias("low"), F.max("_x0").alias("high"), F.count("*").alias("count")).first()
    if not extent["count"]:
        return df.withColumn(out, F.lit(None).cast("double"))
    lines, cell = _segments(knots, *extent)
    if extent["count"] <= BROADCAST_KNOTS:
        lines = F.broadcast(lines)
    value = F.col(f"`{x}`").cast("double")
    on_line = (cell(value) == F.col("_cell")) & (value >= F.col("_x0")) & ((value < F.col("_x1")) | (value == F.col("_x0")))
    found = F.col("_y0") + (value - F.col("_x0")) * F.col("_slope")
    return df.join(lines, on_line, "left").withColumn(out, found).drop(*lines.columns)
