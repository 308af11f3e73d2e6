"""Exact medians that never gather a whole group into one buffer.

An exact percentile aggregate keeps every distinct value of a group in one
task.  Here a mergeable quantile sketch first brackets the needed ranks of
each group between two values whose ranks are guaranteed to straddle them;
only the values inside that narrow band are then ranked, by a sort that can
spill, and the one or two neighbours are picked and interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
# Largest group for which the built-in exact percentile (one buffer per group) is used.
SMALL_GROUP = 100_000
# Groups up to this size are ranked whole on the banded path.
WHOLE_BAND = 8_000
# Margin, in rank fraction, around each percentile; several times the
# sketch's rank error so the band always holds the needed ranks.
BAND = 5.0 / SKETCH_ACCURACY


def exact_median(df: DataFrame, group: list[str], value: str, small_group: int | None = None) -> DataFrame:
    """Per group: ``n`` values counted and ``med``, their exact median (mean of the two middle values for even n).

    Null values are ignored; the caller removes values that must not count.
    """
    out = exact_percentiles(df, group, value, [0.5], small_group)
    return out.select(*group, "n", F.col("p0").alias("med"))


def approx_median(df: DataFrame, group: list[str], value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: ``n`` and ``med_approx``, a value whose rank is within ``n / accuracy`` of the middle."""
    values = df.select(*group, F.col(value).alias("__v")).filter(F.col("__v").isNotNull())
    return values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("__v", 0.5, accuracy).alias("med_approx")
    )


def groups_are_small(values: DataFrame, group: list[str], max_group_size: int | None = None, small_group: int | None = None) -> bool:
    """Whether every group holds at most ``SMALL_GROUP`` rows: from a known bound, else one small aggregate."""
    if max_group_size is None:
        max_group_size = values.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    return max_group_size <= (SMALL_GROUP if small_group is None else small_group)


def exact_percentiles(
    df: DataFrame,
    group: list[str],
    value: str,
    probs: list[float],
    small_group: int | None = None,
    max_group_size: int | None = None,
) -> DataFrame:
    """Per group: ``n`` and ``p0``, ``p1``, ... -- exact percentiles at ``probs``, interpolating
    linearly between the values at positions ``(n - 1) * q`` of the sorted values.

    Groups all at most ``SMALL_GROUP`` values long (one small aggregate checks)
    use the built-in exact percentile; a caller that knows an upper bound of
    the group sizes passes it as ``max_group_size`` and saves the check.
    Otherwise each percentile is found
    like the median: a sketch brackets the two ranks around ``(n - 1) * q``,
    only the values inside that band are ranked, and the two neighbours are
    interpolated.
    """
    values = df.select(*group, F.col(value).alias("__v")).filter(F.col("__v").isNotNull())
    names = [f"p{i}" for i in range(len(probs))]
    if groups_are_small(values, group, max_group_size, small_group):
        pct = F.percentile(F.col("__v"), F.array(*[F.lit(float(q)) for q in probs]))
        out = values.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), pct.alias("__p"))
        return out.select(*group, "n", *[F.col("__p")[i].alias(name) for i, name in enumerate(names)])
    edges = sorted({min(1.0, max(0.0, q + d)) for q in probs for d in (-BAND, BAND)})
    sketch = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
        F.percentile_approx("__v", edges, SKETCH_ACCURACY).alias("__e"),
    )
    result = sketch.select(*group, "n")
    for i, q in enumerate(probs):
        lo_edge = edges.index(min(1.0, max(0.0, q - BAND)))
        hi_edge = edges.index(min(1.0, max(0.0, q + BAND)))
        # A group shorter than WHOLE_BAND is ranked whole; longer ones only
        # between the sketch's edges, which then lie several ranks outside the
        # two neighbours of (n - 1) * q.
        whole = F.col("n") <= F.lit(WHOLE_BAND)
        bounds = sketch.select(
            *group,
            "n",
            F.when(whole, F.col("__min")).otherwise(F.col("__e")[lo_edge]).alias("__lo"),
            F.when(whole, F.col("__max")).otherwise(F.col("__e")[hi_edge]).alias("__hi"),
        )
        joined = values.join(bounds, group)
        below = joined.groupBy(*group).agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"))
        band = joined.filter((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
        w = Window.partitionBy(*group).orderBy("__v")
        ranked = band.withColumn("__r", F.row_number().over(w)).join(below, group)
        h = (F.col("n") - 1) * F.lit(float(q))
        rank = F.col("__r") + F.col("__below")
        lo_rank, hi_rank = F.floor(h) + 1, F.ceil(h) + 1
        picked = ranked.filter((rank == lo_rank) | (rank == hi_rank)).groupBy(*group).agg(
            F.min("__v").alias("__a"), F.max("__v").alias("__b"), F.first(h - F.floor(h)).alias("__f")
        )
        between = F.col("__a") + (F.col("__b") - F.col("__a")) * F.col("__f")
        # Equal neighbours are the answer themselves; for infinities their difference would not be a number.
        value_q = F.when(F.col("__a") == F.col("__b"), F.col("__a")).otherwise(between).alias(names[i])
        result = result.join(picked.select(*group, value_q), group, "left")
    return result
