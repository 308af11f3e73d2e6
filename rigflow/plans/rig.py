"""The rig pipeline: logged records to repaired tails, run means, fits and the boiling curve.

Every function takes a session and the folder holding the tables
(``<base_dir>/<table>.parquet``, or ``catalog:<database>``) and returns a
DataFrame.  The results queries write their fitted run rows once to the shared
checkpoint folder, because three later steps read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators.aggregate import RUN_COLUMNS, describe_per_run as describe_runs, label_units as label_long, run_summary
from rigflow.operators.clean import clean_tail_per_run, drop_empty_records as drop_empty, select_by_role as project_role
from rigflow.operators.dimension import (
    assign_uncertainty as sensor_uncertainty,
    attach_sensor_geometry as trial_geometry,
    attach_trial_metadata as with_trial_metadata,
    sensor_geometry,
    trial_dimension as trials_with_defaults,
)
from rigflow.operators.fitting import FIT_COLUMNS, fit_per_run as fit_runs, fit_summary, unpivot_sensors as observations
from rigflow.operators.properties import (
    add_blended_water_temperature,
    add_conductivity,
    add_record_properties,
    add_saturation_temperature,
    add_water_mean,
)
from rigflow.operators.repair import repair_forward_fill as forward_fill, repair_report as report_repairs
from rigflow.operators.uncertainty import confidence_interval as sensor_ci
from rigflow.session import materialize, read_table
from rigflow.functions.thermo import KELVIN_OFFSET
from rigflow.spec import MEASURES, RANGE_RULES, READINGS_SCHEMA, RESULT_COLUMNS, ROD_TEMPERATURES, WATER_SENSORS

TRIAL_SCOPE = ["trial_id"]
GLOBAL_SCOPE: list[str] = []


def check_columns(df: DataFrame, declared: list[tuple[str, str]], name: str) -> DataFrame:
    """Fail fast when a declared column is missing or has another type (metadata only, no scan)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = [f"{c} ({t} expected, {types.get(c, 'missing')})" for c, t in declared if types.get(c) != t]
    if wrong:
        raise ValueError(f"{name} does not match its declared schema: " + ", ".join(wrong))
    return df


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged records, after checking their declared columns and types."""
    return check_columns(read_table(spark, base_dir, "readings"), READINGS_SCHEMA, "readings")


def clean_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged records with NaN read as null, copies removed and empty records dropped."""
    return drop_empty(readings(spark, base_dir))


def run_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last nine clean records of every run, in file order."""
    return clean_tail_per_run(readings(spark, base_dir))


def repaired_tails(spark: SparkSession, base_dir: str, scope: list[str] = TRIAL_SCOPE) -> DataFrame:
    """Run tails with water and pressure repaired by forward fill within ``scope``.

    The repair reads the tails twice, for the last valid values and for the rows; they are stored in
    between, so the logged records are scanned once.
    """
    return forward_fill(materialize(run_tails(spark, base_dir), "tails"), scope=scope)


def repaired_with_properties(spark: SparkSession, base_dir: str, scope: list[str] = TRIAL_SCOPE) -> DataFrame:
    """Repaired tail records with ``T_w``, ``T_w_diff``, ``T_K`` and ``k``."""
    return add_record_properties(repaired_tails(spark, base_dir, scope), read_table(spark, base_dir, "conductivity"))


def run_means(spark: SparkSession, base_dir: str, scope: list[str] = TRIAL_SCOPE) -> DataFrame:
    """One row per run: record count, means of every measured and derived column, first conductivity."""
    return run_summary(repaired_with_properties(spark, base_dir, scope)).select(*RUN_COLUMNS)


def geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_geometry(
        read_table(spark, base_dir, "trials"),
        read_table(spark, base_dir, "rod_sensors"),
        read_table(spark, base_dir, "coupons"),
    )


def assemble_results(
    summary: DataFrame,
    trials: DataFrame,
    rod_sensors: DataFrame,
    coupons: DataFrame,
    shared_surface_error: bool = False,
    keep=materialize,
) -> DataFrame:
    """The results table from the run summary of repaired tail records.

    Runs of configured trials get their trial attributes, sensor confidence
    half-widths, the rod-model fit and the superheat against their trial's
    mean water temperature.  A run without a usable fit keeps its row with
    the fit columns and superheat null.  ``keep`` stores the fitted run rows,
    which are used three times: by default as a written table in the shared
    checkpoint folder; a caller that releases them itself may persist instead.
    """
    # The fitted run rows are used three times below; they are written once to
    # the checkpoint folder so neither the records pipeline nor the solver runs
    # again for each use.
    fitted = keep(fit_summary(summary, sensor_geometry(trials, rod_sensors, coupons), RUN_COLUMNS))
    known = with_trial_metadata(fitted, trials)
    ci = sensor_ci(known, rod_sensors, shared_surface_error=shared_surface_error)
    trial_water = fitted.groupBy("trial_id").agg(F.avg("T_w").alias("__trial_T_w"))
    out = known.join(ci, "run_id", "left").join(trial_water, "trial_id", "left")
    has_fit = F.col("T_s").isNotNull()
    out = out.withColumns(
        {
            "DT": F.when(has_fit, F.col("T_s") - F.col("__trial_T_w")),
            "DT_err": F.when(has_fit, F.col("T_s_err")),
            "k_err": F.lit(0.0),
            "h_w": F.lit(0.0),
            "h_w_err": F.lit(0.0),
        }
    )
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in RESULT_COLUMNS])


def boiling_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results: one validated row per run of a configured trial (trial-scoped repair)."""
    summary = run_summary(repaired_with_properties(spark, base_dir, TRIAL_SCOPE))
    return assemble_results(
        summary,
        read_table(spark, base_dir, "trials"),
        read_table(spark, base_dir, "rod_sensors"),
        read_table(spark, base_dir, "coupons"),
    )


def boiling_curve_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results in the legacy layout, for comparing old and new outputs: whole-table repair and shared sensor errors."""
    summary = run_summary(repaired_with_properties(spark, base_dir, GLOBAL_SCOPE))
    return assemble_results(
        summary,
        read_table(spark, base_dir, "trials"),
        read_table(spark, base_dir, "rod_sensors"),
        read_table(spark, base_dir, "coupons"),
        shared_surface_error=True,
    )


def failing_results(results: DataFrame, limit: float = 1.6) -> DataFrame:
    """Runs whose results lack a required value, hold one out of range, or disagree on the water temperature.

    ``failed`` names the columns that fail.  Mean water temperatures may disagree by less than ``limit``.
    """
    required = ["T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P", "T_w", "T_w_diff"]
    holds = {column: F.col(column).isNotNull() & ~F.isnan(column) for column in required}
    for column, low, high in RANGE_RULES:
        holds[column] = holds[column] & F.col(column).between(low, high)
    holds["T_w_diff"] = holds["T_w_diff"] & (F.col("T_w_diff") < limit)
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(column)) for column, ok in holds.items()]))
    return results.select("run_id", "trial_id", "run_start", failed.alias("failed"), "T_w_diff").filter(F.size("failed") > 0)


def results_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The output check of the results job."""
    return failing_results(boiling_curve(spark, base_dir))


def repair_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checked column, how many tail values the forward fill replaced and how many stayed missing."""
    return report_repairs(materialize(run_tails(spark, base_dir), "tails"))


# ---- per-record queries -------------------------------------------------------------


def drop_empty_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_records(spark, base_dir)


def tail_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_tails(spark, base_dir)


def repair_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return repaired_tails(spark, base_dir, TRIAL_SCOPE)


def repair_forward_fill_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return repaired_tails(spark, base_dir, GLOBAL_SCOPE)


def row_mean_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean water-bath temperature per clean record, skipping missing sensors."""
    return add_water_mean(clean_records(spark, base_dir)).select("run_id", "line_no", "T_w_mean")


def saturation_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boiling point of water at each clean record's bath pressure."""
    return add_saturation_temperature(clean_records(spark, base_dir)).select("run_id", "line_no", "P", "T_sat")


def blend_water_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_blended_water_temperature(repaired_tails(spark, base_dir)).select("run_id", "line_no", "T_w", "T_w_diff")


def interpolate_property(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copper conductivity at each clean record's mean rod temperature."""
    recs = clean_records(spark, base_dir)
    return add_conductivity(recs, read_table(spark, base_dir, "conductivity")).select("run_id", "line_no", "T_K", "k")


def convert_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean records in SI units: temperatures in kelvin, pressure in megapascal."""
    from rigflow.spec import PSI_TO_MPA

    recs = clean_records(spark, base_dir)
    temps = [(c, f"{c}_K") for c in ROD_TEMPERATURES] + [(f"T_w{i}", f"T_w_K{i}") for i in (1, 2, 3)]
    return recs.select(
        "run_id",
        "line_no",
        *[(F.col(c) + F.lit(KELVIN_OFFSET)).alias(out) for c, out in temps],
        (F.col("P") * F.lit(PSI_TO_MPA)).alias("P_MPa"),
    )


def select_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return project_role(clean_records(spark, base_dir), ROD_TEMPERATURES, ["run_id", "line_no", "time"])


def record_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return repaired_with_properties(spark, base_dir).select(
        "run_id", "line_no", *WATER_SENSORS, "P", "T_w", "T_w_diff", "k"
    )


# ---- per-run queries ----------------------------------------------------------------


def aggregate_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_means(spark, base_dir)


def describe_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics per run and measure over clean records.

    The longest raw run (a one-column count over the logged records, copies
    included) bounds every group, so the quartile method is chosen without a
    pass over the cleaned records.
    """
    longest = readings(spark, base_dir).groupBy("run_id").count().agg(F.max("count")).first()[0] or 0
    return describe_runs(clean_records(spark, base_dir), MEASURES, max_group_size=longest)


def label_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_long(run_means(spark, base_dir), [*MEASURES, "T_w", "T_w_diff", "k"])


def resolve_fixed_params(spark: SparkSession, base_dir: str) -> DataFrame:
    from rigflow.operators.aggregate import resolve_fixed_params as fixed

    return fixed(repaired_with_properties(spark, base_dir))


def assign_uncertainty(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_uncertainty(read_table(spark, base_dir, "rod_sensors"))


def trial_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return trials_with_defaults(read_table(spark, base_dir, "trials"))


def attach_trial_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = run_means(spark, base_dir).select("run_id", "trial_id")
    return with_trial_metadata(runs, read_table(spark, base_dir, "trials")).select(
        "run_id", "trial_id", "group", "rod", "coupon", "sample", "joint", "good", "plot"
    )


def attach_sensor_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    return trial_geometry(
        read_table(spark, base_dir, "trials"), read_table(spark, base_dir, "rod_sensors"), read_table(spark, base_dir, "coupons")
    )


def _known_runs_with_rod(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = run_means(spark, base_dir).select("run_id", "trial_id")
    return with_trial_metadata(runs, read_table(spark, base_dir, "trials"))


def confidence_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_ci(_known_runs_with_rod(spark, base_dir), read_table(spark, base_dir, "rod_sensors"))


def confidence_interval_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_ci(
        _known_runs_with_rod(spark, base_dir), read_table(spark, base_dir, "rod_sensors"), shared_surface_error=True
    )


def unpivot_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations(repaired_tails(spark, base_dir), geometry(spark, base_dir))


def fit_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    summary = run_summary(repaired_with_properties(spark, base_dir))
    return fit_runs(summary, geometry(spark, base_dir))


def superheat(spark: SparkSession, base_dir: str) -> DataFrame:
    return boiling_curve(spark, base_dir).filter(F.col("T_s").isNotNull()).select("run_id", "DT", "DT_err")


def attach_fit_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = repaired_with_properties(spark, base_dir)
    fits = fit_runs(run_summary(recs), geometry(spark, base_dir))
    return recs.select("run_id", "line_no").join(fits, "run_id", "left").select("run_id", "line_no", *FIT_COLUMNS)



def aggregate_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: each measure and the time at the run's first clean record, and their first non-null values."""
    from rigflow.operators.aggregate import first_values

    return first_values(clean_records(spark, base_dir), ["time", *MEASURES])
