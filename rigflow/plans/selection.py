"""Run selection, record slices, step analysis of runs and fitted-profile chart data."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rigflow.operators.aggregate import run_summary
from rigflow.operators.clean import clean_tail_per_run, tail_per_run
from rigflow.operators.fitting import (
    fit_per_record as fit_records,
    fit_per_run as fit_runs,
    fit_residuals as residuals,
    fit_rows,
    fit_summary,
    profile_points,
    record_fit_inputs,
    unpivot_sensors,
)
from rigflow.operators.groups import RUN_INCREMENTS_SCHEMA, apply_per_group as apply_groups, run_increments
from rigflow.operators.ordered import block_offsets
from rigflow.operators.properties import add_conductivity, add_record_properties
from rigflow.operators.repair import repair_forward_fill
from rigflow.operators.steps import first_threshold_crossing as crossing, normalize_step as normalize
from rigflow.operators.uncertainty import confidence_interval
from rigflow.operators.dimension import attach_trial_metadata
from rigflow.plans.rig import clean_records, geometry, readings, repaired_with_properties
from rigflow.session import materialize, read_table
from rigflow.spec import RIG_MODEL, ROD_SENSORS

SLOTS = ["first", "middle", "last"]


def flagged_runs(records: DataFrame, trials: DataFrame) -> DataFrame:
    """Distinct runs (run_id, trial_id, run_start) of trials whose plot flag is set; a null flag is false."""
    runs = records.groupBy("run_id").agg(F.min("trial_id").alias("trial_id"), F.min("run_start").alias("run_start"))
    flagged = trials.filter(F.coalesce(F.col("plot"), F.lit(False))).select("trial_id")
    return runs.join(flagged, "trial_id", "left_semi").select("run_id", "trial_id", "run_start")


def pick_representatives(runs: DataFrame) -> DataFrame:
    """Per trial, the runs at positions 0, (n div 2 - 1) mod n and n - 1 in (run_start, run_id) order.

    Positions come from a three-level ordered count, not one window over a
    whole trial; each slot is its own row even when slots pick the same run.
    """
    pos = block_offsets(runs, ["trial_id"], ["run_start", "run_id"])
    n = F.col("total")
    slots = F.array(
        F.when(F.col("offset") == 0, F.lit("first")),
        F.when(F.col("offset") == F.pmod(F.floor(n / 2) - 1, n), F.lit("middle")),
        F.when(F.col("offset") == n - 1, F.lit("last")),
    )
    picked = pos.select("trial_id", "run_id", "run_start", "total", F.explode(F.filter(slots, lambda s: s.isNotNull())).alias("slot"))
    return picked.select("trial_id", "slot", "run_id", "run_start", F.col("total").cast("int").alias("n_runs"))


def filter_flagged_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return flagged_runs(clean_records(spark, base_dir), read_table(spark, base_dir, "trials"))


def representative_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return pick_representatives(filter_flagged_trials(spark, base_dir))


def slice_records(spark: SparkSession, base_dir: str, start: int = 4000, picks: tuple[int, ...] = (4000, 6000)) -> DataFrame:
    """Each trial's records from position ``start`` on, in (run_start, run_id, line_no) order, marking ``picks``."""
    recs = clean_records(spark, base_dir).select("trial_id", "run_start", "run_id", "line_no")
    offsets = block_offsets(recs, ["trial_id"], ["run_start", "run_id"])
    w = Window.partitionBy("trial_id", "run_start", "run_id").orderBy("line_no")
    numbered = recs.withColumn("__k", F.row_number().over(w)).join(offsets, ["trial_id", "run_start", "run_id"])
    pos = (F.col("offset") + F.col("__k") - 1).cast("long")
    out = numbered.select("trial_id", "run_id", "line_no", pos.alias("pos"))
    return out.filter(F.col("pos") >= start).withColumn("picked", F.col("pos").isin(list(picks)))


def normalize_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(clean_records(spark, base_dir)).select("run_id", "line_no", "T_0", "norm")


def first_threshold_crossing(spark: SparkSession, base_dir: str) -> DataFrame:
    return crossing(normalize(clean_records(spark, base_dir)))


def apply_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user table function per run: elapsed seconds and T_0 increments of every clean record."""
    recs = clean_records(spark, base_dir).select("run_id", "line_no", "time", "T_0")
    return apply_groups(recs, ["run_id"], run_increments, RUN_INCREMENTS_SCHEMA, order_by=["line_no"])


def fit_per_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted rod-model fit of every complete clean record, k fixed at the default."""
    return fit_records(clean_records(spark, base_dir), geometry(spark, base_dir))


def compare_fit_to_logged(spark: SparkSession, base_dir: str, set_points: tuple[float, float] = (102.0, 101.0)) -> DataFrame:
    """Each record's fitted surface temperature beside its logged surface-side temperature and the set-points.

    The record's time and T_5 ride through the fit, so no join back is needed.
    """
    inputs = record_fit_inputs(clean_records(spark, base_dir), geometry(spark, base_dir))
    fitted = fit_rows(inputs, ["run_id", "line_no", "time", "T_5"], None)
    return fitted.select(
        "run_id",
        "line_no",
        "time",
        "T_5",
        F.col("T_s").alias("T_s_fitted"),
        (F.col("T_s") - F.col("T_5")).alias("diff"),
        F.lit(set_points[0]).alias("sp"),
        F.lit(set_points[1]).alias("sp2"),
    )


def fit_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = repaired_with_properties(spark, base_dir)
    geo = geometry(spark, base_dir)
    summary = run_summary(recs)
    fits = fit_runs(summary, geo)
    return residuals(unpivot_sensors(recs, geo), fits, summary.select("run_id", "k_fit"))


def predict_profile(spark: SparkSession, base_dir: str, x_max: float = 0.120, step: float = 0.001) -> DataFrame:
    """Model profile along the rod and measured sensor means for each representative run with a fit.

    Only records of flagged trials are read into tails, which name the runs to choose from (a run with clean
    records has a tail), and only the chosen runs are fitted.
    """
    trials = read_table(spark, base_dir, "trials")
    flagged = trials.filter("plot").select("trial_id")
    tails = materialize(clean_tail_per_run(readings(spark, base_dir).join(flagged, "trial_id", "left_semi")), "tails")
    reps = materialize(pick_representatives(tails.select("run_id", "trial_id", "run_start").distinct()), "representatives").select("trial_id", "slot", "run_id")
    # The repair may carry a value over from any earlier run of the trial, so it comes before the choice.
    chosen = repair_forward_fill(tails).join(reps.select("run_id"), "run_id", "left_semi")
    summary = materialize(run_summary(add_record_properties(chosen, read_table(spark, base_dir, "conductivity"))), "summary")
    geo = geometry(spark, base_dir)
    fits = fit_runs(summary, geo).filter(F.col("T_s").isNotNull())
    fitted_reps = materialize(reps.join(fits, "run_id").join(summary.select("run_id", "k_fit"), "run_id"), "fits")
    model = profile_points(fitted_reps, x_max, step).select(
        "trial_id", "slot", "run_id", F.lit("model").alias("kind"), "x_m", "T", F.lit(None).cast("double").alias("T_err")
    )
    known = attach_trial_metadata(summary.select("run_id", "trial_id"), trials)
    ci = confidence_interval(known, read_table(spark, base_dir, "rod_sensors"))
    means = summary.select("run_id", *ROD_SENSORS).join(ci, "run_id")
    stack = ", ".join(f"'{s}', `{s}`, `{s}_err`" for s in ROD_SENSORS)
    long = means.selectExpr("run_id", f"stack({len(ROD_SENSORS)}, {stack}) as (sensor, T, T_err)")
    measured = (
        fitted_reps.select("trial_id", "slot", "run_id")
        .join(long, "run_id")
        .join(geo.select("trial_id", "sensor", "x_m"), ["trial_id", "sensor"])
        .select("trial_id", "slot", "run_id", F.lit("measured").alias("kind"), "x_m", "T", "T_err")
    )
    return model.unionByName(measured)


def settings_study(
    spark: SparkSession, base_dir: str, records: tuple[int, ...] = (5, 9), water_losses: tuple[float, ...] = (0.0, 10.0, 100.0)
) -> DataFrame:
    """Every run of a configured trial fitted under other numbers of averaged records and heat losses to the water.

    The longest tails are stored once and cut shorter for each setting.
    """
    tails = clean_tail_per_run(readings(spark, base_dir), max(records)).join(read_table(spark, base_dir, "trials").select("trial_id"), "trial_id", "left_semi")
    tails = materialize(add_conductivity(tails, read_table(spark, base_dir, "conductivity")), "tails")
    # The fit uses neither water temperature nor pressure, so nothing needs repair.
    complete = tails.withColumns({name: F.lit(None).cast("double") for name in ("T_w", "T_w_diff")})
    geo = geometry(spark, base_dir)
    studies = []
    for count in records:
        summary = materialize(run_summary(tail_per_run(complete, count)), "summary")
        for loss in water_losses:
            fits = fit_summary(summary, geo, ["run_id"], replace(RIG_MODEL, h_w=loss))
            studies.append(fits.select("run_id", F.lit(count).alias("records"), F.lit(loss).alias("h_w"), "T_s", "q_s", "h_a"))
    return reduce(DataFrame.unionAll, studies)
