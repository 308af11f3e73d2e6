"""Fitting the rod model per run and per record, and evaluating fitted profiles.

A run's observations of one sensor share a position and an uncertainty, so the
weighted sum of squares over all its records equals a sum over sensors of
``n_i (mean_i - T(x_i))^2 / sigma_i^2`` plus a constant.  The fit therefore
needs only a count and a mean per sensor, which a single hash aggregate
produces; the non-linear solve then runs on one narrow row per run, batched
through Arrow into NumPy without any further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.functions.rodmodel import fit_rod_model, model_column
from rigflow.functions.stats import two_sided_t
from rigflow.session import ship_code
from rigflow.spec import FIT, RIG_MODEL, ROD_SENSORS, RodModel

FIT_COLUMNS = ["T_s", "T_s_err", "q_s", "q_s_err", "h_a", "h_a_err"]
N = len(ROD_SENSORS)


def confidence_t(records: int = FIT.records, confidence: float = FIT.confidence) -> float:
    """t value for the confidence half-width of a ``records``-record mean (``records`` degrees of freedom)."""
    return two_sided_t(confidence, records)


def unpivot_sensors(records: DataFrame, geometry: DataFrame) -> DataFrame:
    """Fit observations: one row per record and rod sensor with a reading and a known position.

    ``geometry`` is ``sensor_geometry``'s (trial_id, sensor, x_m, sigma).
    """
    stack = ", ".join(f"'{s}', `{s}`" for s in ROD_SENSORS)
    long = records.selectExpr("run_id", "line_no", "trial_id", f"stack({N}, {stack}) as (sensor, y)").filter(
        F.col("y").isNotNull()
    )
    return long.join((geometry), ["trial_id", "sensor"]).select(
        "run_id", "line_no", "sensor", "x_m", "y", "sigma"
    )


def _wide_geometry(geometry: DataFrame) -> DataFrame:
    return geometry.groupBy("trial_id").agg(
        *[F.max(F.when(F.col("sensor") == s, F.col("x_m"))).alias(f"x_{i + 1}") for i, s in enumerate(ROD_SENSORS)],
        *[F.max(F.when(F.col("sensor") == s, F.col("sigma"))).alias(f"sigma_{i + 1}") for i, s in enumerate(ROD_SENSORS)],
    )


def run_fit_inputs(summary: DataFrame, geometry: DataFrame, keep_all: bool = False) -> DataFrame:
    """One row per run with observations: ``k_fit`` and per sensor position, mean and weight.

    ``summary`` is ``run_summary`` of the repaired tail records (run means
    ``T_1`` ... ``T_5``, reading counts ``n_1`` ... ``n_5`` and ``k_fit``).
    Runs of trials without geometry, or without any usable reading, give no
    row, unless ``keep_all`` keeps them with no weights (their fit is null).
    """
    joined = summary.join(_wide_geometry(geometry), "trial_id", "left" if keep_all else "inner")
    cols = {f"y_{i + 1}": F.col(s) for i, s in enumerate(ROD_SENSORS)}
    cols.update(
        {
            f"w_{i}": F.when(
                F.col(f"x_{i}").isNotNull() & (F.col(f"n_{i}") > 0), F.col(f"n_{i}") / (F.col(f"sigma_{i}") ** 2)
            )
            for i in range(1, N + 1)
        }
    )
    joined = joined.withColumns(cols)
    if keep_all:
        return joined
    has_obs = F.lit(False)
    for i in range(1, N + 1):
        has_obs = has_obs | F.col(f"w_{i}").isNotNull()
    return joined.filter(has_obs)


def _fit_batches(key_cols: list[str], t_value: float | None, model: RodModel):
    out_names = FIT_COLUMNS if t_value is not None else ["T_s", "q_s", "h_a"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = {name: batch.column(name) for name in batch.schema.names}

            def mat(prefix):
                return np.column_stack(
                    [cols[f"{prefix}_{i}"].to_numpy(zero_copy_only=False).astype(float) for i in range(1, N + 1)]
                )

            x, y, w = mat("x"), mat("y"), mat("w")
            k = cols["k_fit"].to_numpy(zero_copy_only=False).astype(float)
            res = fit_rod_model(x, y, w, k, t_value=t_value, model=model)
            arrays = [cols[c] for c in key_cols]
            for name in out_names:
                v = res[name]
                arrays.append(pa.array(v, mask=~np.isfinite(v), type=pa.float64()))
            yield pa.RecordBatch.from_arrays(arrays, names=key_cols + out_names)

    return run, out_names


def fit_rows(
    inputs: DataFrame,
    key_cols: list[str],
    t_value: float | None,
    model: RodModel = RIG_MODEL,
) -> DataFrame:
    """Fit every row of ``inputs`` (columns ``x_i``, ``y_i``, ``w_i``, ``k_fit``) in Arrow batches."""
    ship_code()
    fn, out_names = _fit_batches(key_cols, t_value, model)
    extra = [] if "k_fit" in key_cols else ["k_fit"]
    narrow = inputs.select(
        *key_cols, *extra, *[f"{p}_{i}" for p in ("x", "y", "w") for i in range(1, N + 1)]
    ).withColumns({f"{p}_{i}": F.col(f"{p}_{i}").cast("double") for p in ("x", "y", "w") for i in range(1, N + 1)})
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields if f.name in key_cols)
    schema = key_schema + ", " + ", ".join(f"{n} double" for n in out_names)
    return narrow.mapInArrow(fn, schema)


def fit_per_run(summary: DataFrame, geometry: DataFrame, model: RodModel = RIG_MODEL) -> DataFrame:
    """Weighted fit of ``T_s``, ``q_s``, ``h_a`` with 95% half-widths for every run with observations.

    ``summary`` is ``run_summary`` of the repaired tail records.
    """
    inputs = run_fit_inputs(summary, geometry)
    return fit_rows(inputs, ["run_id"], confidence_t(), model).select("run_id", *FIT_COLUMNS)


def fit_summary(summary: DataFrame, geometry: DataFrame, carry: list[str], model: RodModel = RIG_MODEL) -> DataFrame:
    """Every run of ``summary`` with its ``carry`` columns and the weighted fit (null where there is nothing to fit).

    One pass: the run rows ride through the Arrow batches of the solver, so
    the summary is not joined back to the fits.
    """
    keep = list(dict.fromkeys([*carry, "k_fit"]))
    inputs = run_fit_inputs(summary, geometry, keep_all=True)
    return fit_rows(inputs, keep, confidence_t(), model)


def record_fit_inputs(records: DataFrame, geometry: DataFrame, k: float = RIG_MODEL.k_default) -> DataFrame:
    """One fit input row per record with all five rod readings, equal weights and a fixed ``k``.

    Each run gets its trial's geometry first, so records meet it by run: a trial with very many records
    never gathers in one task.
    """
    complete = F.lit(True)
    for s in ROD_SENSORS:
        complete = complete & F.col(s).isNotNull()
    runs = records.select("run_id", "trial_id").distinct().join(_wide_geometry(geometry), "trial_id").drop("trial_id")
    rows = records.filter(complete).join(runs, "run_id")
    has_geometry = F.lit(True)
    for i in range(1, N + 1):
        has_geometry = has_geometry & F.col(f"x_{i}").isNotNull()
    rows = rows.filter(has_geometry)
    return rows.withColumns(
        {
            "k_fit": F.lit(float(k)),
            **{f"y_{i + 1}": F.col(s) for i, s in enumerate(ROD_SENSORS)},
            **{f"w_{i}": F.lit(1.0) for i in range(1, N + 1)},
        }
    )


def fit_per_record(records: DataFrame, geometry: DataFrame, model: RodModel = RIG_MODEL) -> DataFrame:
    """Unweighted fit of every complete record with ``k`` fixed at the default; no shuffle of records."""
    inputs = record_fit_inputs(records, geometry, k=model.k_default)
    fitted = fit_rows(inputs, ["run_id", "line_no"], None, model)
    return fitted.select(
        "run_id",
        "line_no",
        F.col("T_s").alias("T_s_fitted"),
        F.col("q_s").alias("q_s_fitted"),
        F.col("h_a").alias("h_a_fitted"),
    )


def fit_residuals(observations: DataFrame, fits: DataFrame, fixed: DataFrame, model: RodModel = RIG_MODEL) -> DataFrame:
    """Per fitted run and sensor: mean reading, fitted temperature and the residual in units of its uncertainty."""
    per_sensor = observations.groupBy("run_id", "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.min("x_m").alias("x_m"), F.avg("y").alias("y_mean"), F.min("sigma").alias("sigma")
    )
    fitted = fits.filter(F.col("T_s").isNotNull()).join(fixed, "run_id")
    joined = per_sensor.join(fitted, "run_id")
    t_fit = model_column(F.col("x_m"), F.col("T_s"), F.col("q_s"), F.col("h_a"), F.col("k_fit"), model)
    residual = F.col("y_mean") - F.col("T_fit")
    return (
        joined.withColumn("T_fit", t_fit)
        .withColumn("residual", residual)
        .select(
            "run_id",
            "sensor",
            "n",
            "x_m",
            "y_mean",
            "T_fit",
            "residual",
            (F.col("residual") * F.sqrt(F.col("n")) / F.col("sigma")).alias("z"),
        )
    )


def profile_points(runs: DataFrame, x_max: float = 0.120, step: float = 0.001, model: RodModel = RIG_MODEL) -> DataFrame:
    """Model temperature along the rod for each row of ``runs`` (``T_s``, ``q_s``, ``h_a``, ``k_fit``)."""
    count = int(round(x_max / step)) + 1
    points = runs.withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    points = points.withColumn("x_m", F.round(F.col("__i") * F.lit(step), 6))
    return points.withColumn(
        "T", model_column(F.col("x_m"), F.col("T_s"), F.col("q_s"), F.col("h_a"), F.col("k_fit"), model)
    ).drop("__i")

