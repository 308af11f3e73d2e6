"""Fit-quality reports over the results table: summaries, metrics, histograms and chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.operators.quantiles import approx_median, exact_median
from rigflow.spec import FIT_ERRORS

# Preset lower and upper chart limits of each fit error.
ERROR_LIMITS: dict[str, tuple[float, float]] = {"T_s_err": (0.0, 10.0), "q_s_err": (0.0, 5.0), "h_a_err": (0.0, 40.0)}
# Preset x extent of error-against-temperature charts.
TEMPERATURE_LIMITS = (50.0, 300.0)
HISTOGRAM_BINS = 16


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def errors_long(results: DataFrame, errors: list[str] = FIT_ERRORS, carry: list[str] = []) -> DataFrame:
    """One row per run and fit error: ``error`` (the column name) and ``value``."""
    stack = ", ".join(f"'{e}', `{e}`" for e in errors)
    return results.selectExpr(*carry, f"stack({len(errors)}, {stack}) as (error, value)")


def fit_error_summary(results: DataFrame, errors: list[str] = FIT_ERRORS) -> DataFrame:
    """Per fit error: values counted (neither null nor NaN; infinities count), exact median and maximum."""
    long = errors_long(results, errors).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    med = exact_median(long, ["error"], "value")
    mx = long.groupBy("error").agg(F.max("value").alias("max"))
    names = results.sparkSession.createDataFrame([(e,) for e in errors], "error string")
    return (
        names.join(med, "error", "left")
        .join(mx, "error", "left")
        .select("error", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "med", "max")
    )


def fit_error_median_approx(results: DataFrame, errors: list[str] = FIT_ERRORS) -> DataFrame:
    """Per fit error: count and a sketch median whose rank is within 1/10000 of the count of the middle."""
    long = errors_long(results, errors).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    approx = approx_median(long, ["error"], "value")
    names = results.sparkSession.createDataFrame([(e,) for e in errors], "error string")
    return names.join(approx, "error", "left").select(
        "error", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "med_approx"
    )


def fit_metrics(results: DataFrame, errors: list[str] = FIT_ERRORS) -> DataFrame:
    """One row: ``{med, max}`` of each fit error and the share of runs whose first error is not finite."""
    summary = fit_error_summary(results, errors)
    wide = summary.groupBy().agg(
        *[
            F.first(F.when(F.col("error") == e, F.struct(F.col("med").alias("med"), F.col("max").alias("max"))), ignorenulls=True).alias(e)
            for e in errors
        ]
    )
    first = errors[0]
    rate = results.agg(
        F.try_divide(F.count_if(~is_finite(F.col(first))).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "fit_failure_rate"
        )
    )
    return _one_row_join(wide, rate)


def fit_failure_rate(results: DataFrame, error: str = FIT_ERRORS[0]) -> DataFrame:
    """One row: runs, failed fits (``error`` null, NaN or infinite) and their share (null without runs)."""
    return results.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(~is_finite(F.col(error))).alias("n_failed"),
        F.try_divide(F.count_if(~is_finite(F.col(error))).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "fit_failure_rate"
        ),
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row frames side by side on a constant key."""
    return left.withColumn("__k", F.lit(1)).join(right.withColumn("__k", F.lit(1)), "__k").drop("__k")


def metrics_json(metrics: DataFrame, errors: list[str] = FIT_ERRORS) -> DataFrame:
    """The metrics row rendered as one JSON document; nulls stay, non-finite numbers are written as such."""
    doc = F.to_json(F.struct(*[F.col(e) for e in errors], F.col("fit_failure_rate")), {"ignoreNullFields": "false"})
    # Every value is a number, so quoted non-finite tokens are unquoted to the
    # JSON extension spelling (Infinity, -Infinity, NaN).
    doc = F.regexp_replace(doc, r'"(-?Infinity|NaN)"', "$1")
    return metrics.select(doc.alias("json"))


def error_histogram(results: DataFrame, errors: list[str] = FIT_ERRORS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of each fit error's finite values in ``bins`` equal-width bins between its min and max.

    Every bin is listed, empty ones with n = 0; the maximum falls in the last
    bin and a constant error puts everything in bin 1.
    """
    long = errors_long(results, errors).filter(is_finite(F.col("value")))
    ranges = long.groupBy("error").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.col("hi") - F.col("lo")
    binned = long.join(ranges, "error").withColumn(
        "bin",
        F.when(width == 0, F.lit(1)).otherwise(
            F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("value") - F.col("lo")) / width)).cast("int"))
        ),
    )
    counts = binned.groupBy("error", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return all_bins.join(counts, ["error", "bin"], "left").select(
        "error",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width / F.lit(float(bins))).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width / F.lit(float(bins))).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def error_scatter_points(results: DataFrame, errors: list[str] = FIT_ERRORS, x: str = "T_5") -> DataFrame:
    """Chart points: each fit error against the surface-side temperature, one per run and error, by joint."""
    long = errors_long(results, errors, carry=["run_id", "joint", x])
    return long.filter(is_finite(F.col(x)) & is_finite(F.col("value"))).select("run_id", "joint", "error", x, "value")


def error_scatter_extents(
    results: DataFrame,
    errors: list[str] = FIT_ERRORS,
    x: str = "T_5",
    limits: dict[str, tuple[float, float]] = ERROR_LIMITS,
    x_limits: tuple[float, float] = TEMPERATURE_LIMITS,
) -> DataFrame:
    """Per fit error and joint: point count and chart extents widened to the preset limits."""
    points = error_scatter_points(results, errors, x)
    lo_lim = F.create_map(*[v for e in errors for v in (F.lit(e), F.lit(limits[e][0]))])
    hi_lim = F.create_map(*[v for e in errors for v in (F.lit(e), F.lit(limits[e][1]))])
    agg = points.groupBy("error", "joint").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("__xmin"),
        F.max(x).alias("__xmax"),
        F.min("value").alias("__ymin"),
        F.max("value").alias("__ymax"),
    )
    return agg.select(
        "error",
        "joint",
        F.col("n").cast("bigint"),
        F.least(F.col("__xmin"), F.lit(x_limits[0])).alias("x_lo"),
        F.greatest(F.col("__xmax"), F.lit(x_limits[1])).alias("x_hi"),
        F.least(F.col("__ymin"), F.try_element_at(lo_lim, F.col("error"))).alias("y_lo"),
        F.greatest(F.col("__ymax"), F.try_element_at(hi_lim, F.col("error"))).alias("y_hi"),
    )
