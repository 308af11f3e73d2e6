"""Repair of out-of-range water and pressure readings by forward fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.operators.ordered import carry_forward
from rigflow.spec import RANGE_RULES


def in_range(lo: float, hi: float):
    def check(c: Column) -> Column:
        return c.isNotNull() & c.between(F.lit(lo), F.lit(hi))

    return check


def in_range_sql(c: str, lo: float, hi: float) -> str:
    return f"(`{c}` IS NOT NULL AND `{c}` BETWEEN {lo!r}D AND {hi!r}D)"


def failed_rules(rules: list[tuple[str, float, float]] = RANGE_RULES) -> Column:
    """Names of the columns whose value is missing or out of range, in rule order."""
    checks = [F.when(~in_range(lo, hi)(F.col(c)), F.lit(c)) for c, lo, hi in rules]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def repair_forward_fill(
    records: DataFrame,
    scope: list[str] = ["trial_id"],
    rules: list[tuple[str, float, float]] = RANGE_RULES,
) -> DataFrame:
    """Replace missing or out-of-range values with the last valid earlier value.

    Rows are ordered by run start, run and line within ``scope`` (the trial by
    default; an empty scope carries over the whole table).  A value with no
    valid predecessor stays null.  ``n_repaired`` counts the replaced (or
    unfillable) values per row.  Repairing the output again changes nothing.
    """
    valid = {c: in_range(lo, hi) for c, lo, hi in rules}
    n_bad = F.expr(" + ".join(f"CASE WHEN {in_range_sql(c, lo, hi)} THEN 0 ELSE 1 END" for c, lo, hi in rules))
    columns = list(records.columns)
    filled = carry_forward(records.withColumn("n_repaired", n_bad.cast("int")), valid, scope)
    return filled.select(
        *[F.col(f"{c}__filled").alias(c) if c in valid else F.col(c) for c in columns],
        "n_repaired",
    )


def repair_report(records: DataFrame, scope: list[str] = ["trial_id"], rules: list[tuple[str, float, float]] = RANGE_RULES) -> DataFrame:
    """Per checked column: how many values an earlier valid one replaced, and how many stayed missing.

    Every valid value stays as it is, so a column's repaired values are those valid after the repair
    but not before it.  Both counts are 0 for a column that needed nothing, and for no records at all.
    """
    after = repair_forward_fill(records, scope, rules)
    stack = ", ".join(f"'{c}', `{c}`, n - `{c}`" for c, _, _ in rules)

    def count_valid(table: DataFrame) -> DataFrame:
        counts = table.agg(F.count("*").alias("n"), *[F.count_if(in_range(lo, hi)(F.col(c))).alias(c) for c, lo, hi in rules])
        return counts.selectExpr(f"stack({len(rules)}, {stack}) as (column, n_valid, n_missing)")

    before = count_valid(records).select("column", F.col("n_valid").alias("n_before"))
    return count_valid(after).join(before, "column").select("column", (F.col("n_valid") - F.col("n_before")).alias("n_replaced"), "n_missing")
