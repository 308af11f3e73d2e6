"""Ordered scans over long sequences of runs without a single-task window.

Records are ordered by ``scope``, then by the run (``block``) they belong to,
then by position within the run.  A scan over such an order (a forward fill,
a running row number) would naively be one window partitioned by ``scope``,
which puts a whole trial -- or, with no scope, the whole table -- into one
task.  Instead each scan runs in three levels, each a small window:

1. rows within one run (a run is bounded by what one log file holds),
2. run summaries within one calendar day of the scope (bounded by how many
   runs a rig can start in a day),
3. day summaries within the scope (bounded by the length of the calendar).

Each level hands a one-row-per-group summary to the next, and the carries are
joined back on the run key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = ["run_start", "run_id"]
ROW_ORDER = "line_no"


def _bucket(block: list[str]) -> Column:
    return F.to_date(F.col(block[0]))


def _window(partition: list[str], order: list[str]) -> Window:
    w = Window.partitionBy(*partition) if partition else Window
    return w.orderBy(*order)


def carry_forward(
    df: DataFrame,
    valid: dict[str, Callable[[Column], Column]],
    scope: list[str],
    block: list[str] = BLOCK,
    row_order: str = ROW_ORDER,
    suffix: str = "__filled",
) -> DataFrame:
    """For each column ``c`` in ``valid``, add ``c + suffix``: the latest valid value of ``c``
    at or before the row, in the order (scope, *block, row_order), never crossing ``scope``.

    ``valid[c](col)`` says whether a value is valid; rows with no valid value
    before them get null.
    """
    cols = list(valid)
    vname = {c: f"__v_{c}" for c in cols}
    rows = df.withColumns({vname[c]: F.when(valid[c](F.col(c)), F.col(c)) for c in cols})

    # Level 1: running last valid value within each run.
    w_rows = _window(scope + block, [row_order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"__in_{c}": F.last(vname[c], ignorenulls=True).over(w_rows) for c in cols})

    # Run summaries: the last valid value of each run.
    runs = rows.groupBy(*scope, *block).agg(
        *[F.max_by(vname[c], F.when(F.col(vname[c]).isNotNull(), F.col(row_order))).alias(f"__blk_{c}") for c in cols]
    ).withColumn("__bucket", _bucket(block))

    # Level 2: carry between runs of the same day.
    w_runs = _window(scope + ["__bucket"], block).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({f"__prev_{c}": F.last(f"__blk_{c}", ignorenulls=True).over(w_runs) for c in cols})
    order_key = F.struct(*[F.col(b) for b in block])
    days = runs.groupBy(*scope, "__bucket").agg(
        *[F.max_by(f"__blk_{c}", F.when(F.col(f"__blk_{c}").isNotNull(), order_key)).alias(f"__day_{c}") for c in cols]
    )

    # Level 3: carry between days of the scope.
    w_days = _window(scope, ["__bucket"]).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *scope, "__bucket", *[F.last(f"__day_{c}", ignorenulls=True).over(w_days).alias(f"__before_{c}") for c in cols]
    )

    carries = runs.join(days, [*scope, "__bucket"], "left").select(
        *scope, *block, *[F.coalesce(f"__prev_{c}", f"__before_{c}").alias(f"__carry_{c}") for c in cols]
    )
    out = rows.join(carries, [*scope, *block], "left")
    out = out.withColumns({f"{c}{suffix}": F.coalesce(f"__in_{c}", f"__carry_{c}") for c in cols})
    helper = [x for c in cols for x in (vname[c], f"__in_{c}", f"__carry_{c}")]
    return out.drop(*helper)


def block_offsets(
    df: DataFrame,
    scope: list[str],
    block: list[str] = BLOCK,
    weight: str | None = None,
) -> DataFrame:
    """One row per (scope, block): ``offset`` = total weight of earlier blocks in the scope
    and ``total`` = total weight of the scope.

    Without ``weight`` every row of ``df`` weighs 1, so ``offset`` is the
    0-based position of the block's first row within its scope.
    """
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    runs = df.groupBy(*scope, *block).agg(w.cast("long").alias("__n")).withColumn("__bucket", _bucket(block))
    w_runs = _window(scope + ["__bucket"], block).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__in_day", F.coalesce(F.sum("__n").over(w_runs), F.lit(0)))
    days = runs.groupBy(*scope, "__bucket").agg(F.sum("__n").alias("__day_n"))
    w_days = _window(scope, ["__bucket"]).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*scope) if scope else Window.partitionBy()
    days = days.select(
        *scope,
        "__bucket",
        F.coalesce(F.sum("__day_n").over(w_days), F.lit(0)).alias("__before"),
        F.sum("__day_n").over(w_all.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    return runs.join(days, [*scope, "__bucket"]).select(
        *scope, *block, (F.col("__before") + F.col("__in_day")).cast("long").alias("offset"), F.col("__n").alias("n"), F.col("total").cast("long")
    )
