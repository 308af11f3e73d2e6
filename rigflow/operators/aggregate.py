"""Per-run aggregation of records, driven by declared aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.spec import MEASURES, RIG_MODEL, ROD_SENSORS, UNITS


def first_non_null(c: str, order: str = "line_no") -> Column:
    """Value of ``c`` at the lowest ``order`` where ``c`` is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def first_value(c: str, order: str = "line_no") -> Column:
    """Value of ``c`` at the lowest ``order``, even when that value is null."""
    return F.min_by(F.col(c), F.col(order))


# Spark expressions for the declared aggregate names of a column spec.
AGGREGATES = {
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "size": lambda c: F.count(F.lit(1)),
    "count": lambda c: F.count(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
    "sem": lambda c: F.try_divide(F.stddev_samp(c), F.sqrt(F.count(c))),
    "first": lambda c: first_non_null(c),
    "last": lambda c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("line_no"))),
}


def describe_struct(c: str) -> Column:
    """Count, mean, sample deviation, extremes and interpolated quartiles of ``c`` as one struct."""
    q = F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return F.struct(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q[0].alias("p25"),
        q[1].alias("p50"),
        q[2].alias("p75"),
        F.max(c).alias("max"),
    )


AGGREGATES["describe"] = describe_struct
NTH_RANK = "__nth_rank"


def aggregate_by_spec(
    records: DataFrame,
    spec: dict[str, str],
    key: str = "run_id",
    carried: list[str] = ["trial_id", "run_start"],
    extra: list[Column] = [],
    order: str = "line_no",
) -> DataFrame:
    """One row per ``key`` with each column aggregated by its declared aggregate name.

    Names: mean, min, max, sum, size, count, std, var, sem, first, last,
    describe, and ``nth:<n>`` (the value at 0-based position ``n`` in
    ``order``, null past the end).  Columns the run shares (``carried``) are
    taken once per run; ``extra`` aggregates ride along in the same pass.  One
    partial plus one final hash aggregate, so a hot run is pre-aggregated
    map-side; only ``nth`` adds a per-run row number first.
    """
    exprs = [F.min(c).alias(c) for c in carried]
    exprs.append(F.count(F.lit(1)).cast("int").alias("n_records"))
    needs_rank = any(agg.startswith("nth:") for agg in spec.values())
    if needs_rank:
        w = Window.partitionBy(key).orderBy(order)
        records = records.withColumn(NTH_RANK, F.row_number().over(w) - 1)
    for c, agg in spec.items():
        if agg.startswith("nth:"):
            n = int(agg.split(":", 1)[1])
            exprs.append(F.max_by(F.col(c), F.when(F.col(NTH_RANK) == n, F.col(NTH_RANK))).alias(c))
        else:
            exprs.append(AGGREGATES[agg](c).alias(c))
    return records.groupBy(key).agg(*exprs, *extra)


RUN_SPEC: dict[str, str] = {**{m: "mean" for m in MEASURES}, "T_w": "mean", "T_w_diff": "mean", "k": "first"}


RUN_COLUMNS = ["run_id", "trial_id", "run_start", "n_records", *MEASURES, "T_w", "T_w_diff", "k"]


def run_summary(records: DataFrame, k_default: float = RIG_MODEL.k_default) -> DataFrame:
    """Everything later steps need from a run's repaired records, in one aggregate.

    Run means and first conductivity (the results columns), the mean
    conductivity used as the fit's fixed ``k_fit``, and per rod sensor the
    number of readings ``n_1`` ... ``n_5`` that weight the fit.
    """
    extra = [F.coalesce(F.avg("k"), F.lit(k_default)).alias("k_fit")]
    extra += [F.count(s).alias(f"n_{i + 1}") for i, s in enumerate(ROD_SENSORS)]
    return aggregate_by_spec(records, RUN_SPEC, extra=extra)


def aggregate_runs(records: DataFrame) -> DataFrame:
    """Run means of measured and derived columns and the first available conductivity."""
    return aggregate_by_spec(records, RUN_SPEC).select(*RUN_COLUMNS)


def resolve_fixed_params(records: DataFrame, k_default: float = RIG_MODEL.k_default, h_w: float = RIG_MODEL.h_w) -> DataFrame:
    """Fixed fit parameters per run: the run's mean conductivity (or the default) and ``h_w``."""
    return records.groupBy("run_id").agg(
        F.coalesce(F.avg("k"), F.lit(k_default)).alias("k_fit"), F.lit(h_w).cast("double").alias("h_w")
    )


def describe_per_run(
    records: DataFrame, measures: list[str] = MEASURES, key: str = "run_id", max_group_size: int | None = None
) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per run and measure.

    The wide-to-long step runs before aggregation so each (run, measure) is
    one group.  Quartiles are exact: when every group is small (``max_group_size``,
    an upper bound of any run's record count, or else a size check) one
    aggregate computes everything with the built-in percentile; otherwise the
    quartiles come from the banded method, so no single run's values need one
    buffer.
    """
    from rigflow.operators.quantiles import exact_percentiles, groups_are_small

    stack = ", ".join(f"'{m}', `{m}`" for m in measures)
    long = records.selectExpr(key, f"stack({len(measures)}, {stack}) as (measure, value)")
    moments = [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if groups_are_small(long.filter(F.col("value").isNotNull()), [key, "measure"], max_group_size):
        q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        out = long.groupBy(key, "measure").agg(*moments, q.alias("__q"))
        out = out.select("*", *[F.col("__q")[i].alias(f"p{i}") for i in range(3)])
    else:
        quartiles = exact_percentiles(long, [key, "measure"], "value", [0.25, 0.5, 0.75], small_group=0).drop("n")
        out = long.groupBy(key, "measure").agg(*moments).join(quartiles, [key, "measure"], "left")
    return out.select(
        key,
        "measure",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        "max",
    )


def label_units(runs: DataFrame, columns: list[str], key: str = "run_id", units: dict[str, str] = UNITS) -> DataFrame:
    """Long form of run values labelled ``name (units)``; null values are left out."""
    stack = ", ".join(f"'{c}', '{units[c]}', `{c}`" for c in columns)
    long = runs.selectExpr(key, f"stack({len(columns)}, {stack}) as (name, units, value)")
    return long.filter(F.col("value").isNotNull()).select(
        key, "name", "units", F.concat(F.col("name"), F.lit(" ("), F.col("units"), F.lit(")")).alias("label"), "value"
    )


def split_label(label: Column) -> tuple[Column, Column]:
    """Split ``name (units)`` at its last `` (`` back into name and units."""
    name = F.regexp_extract(label, r"^(.*) \((.*)\)$", 1)
    unit = F.regexp_extract(label, r"^(.*) \((.*)\)$", 2)
    return name, unit


def first_values(records: DataFrame, columns: list[str], key: str = "run_id", order: str = "line_no") -> DataFrame:
    """Per group: each column's value at the first record even when null (``<c>_first_row``),
    and its first non-null value (``<c>_first``)."""
    exprs = []
    for c in columns:
        exprs.append(first_value(c, order).alias(f"{c}_first_row"))
        exprs.append(first_non_null(c, order).alias(f"{c}_first"))
    return records.groupBy(key).agg(*exprs)
