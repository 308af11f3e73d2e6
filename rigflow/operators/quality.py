"""Validation reports: schema and null checks, range rules, trial keys and ingest health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rigflow.operators.repair import failed_rules, in_range
from rigflow.spec import MEASURES, RANGE_RULES, READINGS_REQUIRED, READINGS_SCHEMA, TRIAL_ATTRIBUTES


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def validate_table(
    df: DataFrame,
    declared: list[tuple[str, str]] = READINGS_SCHEMA,
    required: list[str] = READINGS_REQUIRED,
) -> DataFrame:
    """One row per declared column: type agreement, null count (NaN included), and repeated rows.

    Identical rows are first collapsed with their multiplicity (a hash
    aggregate, so heavily repeated rows shrink map-side); null counts and the
    repeat count are then weighted sums over that collapsed table.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c, _ in declared if c in types]
    collapsed = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    sums = [F.sum(F.when(_is_missing(df, c), F.col("__copies")).otherwise(0)).alias(c) for c in present]
    totals = collapsed.agg(*sums, F.sum(F.col("__copies") - 1).alias("__dups"))
    rows = []
    for c, t in declared:
        n_null = F.coalesce(F.col(c), F.lit(0)) if c in types else F.lit(None)
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(t).alias("declared_type"),
                F.lit(types.get(c) == t).alias("type_ok"),
                F.lit(c in required).alias("required"),
                n_null.cast("bigint").alias("n_null"),
                F.coalesce(F.col("__dups"), F.lit(0)).cast("bigint").alias("n_dup_rows"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def assert_valid(report: DataFrame) -> None:
    """Raise when a required column has nulls or any declared type differs.

    The report has one row per declared column, so collecting it is bounded.
    """
    bad = report.filter(~F.col("type_ok") | (F.col("required") & (F.col("n_null") > 0))).collect()
    if bad:
        details = ", ".join(f"{r['column']} (type_ok={r['type_ok']}, nulls={r['n_null']})" for r in bad)
        raise ValueError(f"input fails validation: {details}")


def validate_ranges(records: DataFrame, rules: list[tuple[str, float, float]] = RANGE_RULES) -> DataFrame:
    """Quarantine: records failing a range rule (a null fails), with the failed column names in rule order."""
    cols = [c for c, _, _ in rules]
    flagged = records.select("run_id", "line_no", failed_rules(rules).alias("failed"), *cols)
    return flagged.filter(F.size("failed") > 0)


def range_violation_report(records: DataFrame, rules: list[tuple[str, float, float]] = RANGE_RULES) -> DataFrame:
    """Per trial and checked column: clean records, missing values and out-of-range values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c, lo, hi in rules:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~in_range(lo, hi)(F.col(c))).alias(f"{c}__out"))
    per_trial = records.groupBy("trial_id").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__out`" for c, _, _ in rules)
    return per_trial.selectExpr(
        "trial_id", f"stack({len(rules)}, {stack}) as (column, n_null, n_out)", "n_rows"
    ).select("trial_id", "column", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), F.col("n_out").cast("bigint"))


def validate_trial_keys(trials: DataFrame, readings: DataFrame, allowed: dict[str, list[str]] = TRIAL_ATTRIBUTES) -> DataFrame:
    """Problems with trial keys: readings naming unknown trials, and trial attributes outside their lists.

    Matching is exact (case and spaces count); ``sample`` may also be null.
    """
    unknown = (
        readings.select("trial_id")
        .distinct()
        .join(trials.select("trial_id"), "trial_id", "left_anti")
        .select(
            F.lit("unknown_trial").alias("kind"),
            "trial_id",
            F.lit(None).cast("string").alias("attribute"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    stack = ", ".join(f"'{a}', `{a}`" for a in allowed)
    long = trials.selectExpr("trial_id", f"stack({len(allowed)}, {stack}) as (attribute, value)")
    ok = None
    for attr, values in allowed.items():
        cond = (F.col("attribute") == attr) & F.col("value").isin(values)
        if attr == "sample":
            cond = (F.col("attribute") == attr) & (F.col("value").isNull() | F.col("value").isin(values))
        ok = cond if ok is None else ok | cond
    bad = long.filter(~F.coalesce(ok, F.lit(False))).select(F.lit("bad_value").alias("kind"), "trial_id", "attribute", "value")
    return unknown.unionByName(bad)


def ingest_quality_report(readings: DataFrame, trials: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Per trial: rows logged, rows repeated, distinct rows dropped as empty, runs, late runs, configured or not.

    Identical rows collapse first (with their count) in a hash aggregate, then
    two more aggregates roll up to runs and to trials.
    """
    collapsed = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("__copies"))
    empty = F.col("time").isNull()
    all_missing = F.lit(True)
    for m in MEASURES:
        all_missing = all_missing & (F.col(m).isNull() | F.isnan(m))
    late = F.col("ingested_at") > F.col("run_start") + F.expr(f"INTERVAL {late_after}")
    per_run = collapsed.groupBy("trial_id", "run_id").agg(
        F.sum("__copies").alias("n_rows"),
        F.sum(F.col("__copies") - 1).alias("n_repeated"),
        F.count_if(empty | all_missing).alias("n_dropped"),
        F.max(late.cast("int")).alias("late"),
    )
    per_trial = per_run.groupBy("trial_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_repeated").cast("bigint").alias("n_repeated"),
        F.sum("n_dropped").cast("bigint").alias("n_dropped"),
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.sum(F.coalesce(F.col("late"), F.lit(0))).cast("bigint").alias("n_late_runs"),
    )
    known = trials.select("trial_id", F.lit(True).alias("known")).dropDuplicates(["trial_id"])
    return per_trial.join(known, "trial_id", "left").select(
        "trial_id", "n_rows", "n_repeated", "n_dropped", "n_runs", "n_late_runs", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )
