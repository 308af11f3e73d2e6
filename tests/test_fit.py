"""Rod-model fits: planted parameters are recovered, failures give nulls, and the optimum beats a dense search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigflow.functions.rodmodel import _basis, _model_values, fit_rod_model, model_column
from rigflow.operators.fitting import fit_per_record, fit_rows
from rigflow.spec import RIG_MODEL
from tests.helpers import reading, readings_df

ROD_R = np.array([4.1, 3.625, 3.15, 2.675, 0.95]) * 0.0254


def sse(x, y, w, k, ts, qs, ha):
    _, _, t = _model_values(x[None, :], np.array([k]), np.array([ts]), np.array([qs]), np.array([ha]), RIG_MODEL)
    return float(np.sum(w * (y - t[0]) ** 2))


def test_fixture_run_matches_known_fit():
    y = np.array([[93.910722, 93.281922, 94.490355, 94.848552, 96.276889]])
    w = 9 / np.array([[2.2, 2.2, 2.2, 2.2, 1.0]]) ** 2
    res = fit_rod_model(ROD_R[None, :], y, w, np.array([392.9524]), t_value=2.262157163)
    assert res["T_s"][0] == pytest.approx(97.213, abs=0.01)
    assert res["q_s"][0] == pytest.approx(-1.512, abs=0.01)
    assert res["h_a"][0] == pytest.approx(2.364, abs=0.01)


@pytest.mark.parametrize("h_a", [-2500.0, -40.0, -5.0, 0.0, 1e-9, 3.0, 25.0, 80.0])
def test_planted_parameters_are_recovered(h_a):
    ts, qs, k = 103.0, 18.0, 391.0
    _, _, t = _model_values(ROD_R[None, :], np.array([k]), np.array([ts]), np.array([qs]), np.array([h_a]), RIG_MODEL)
    res = fit_rod_model(ROD_R[None, :], t, np.ones_like(t), np.array([k]), t_value=2.26)
    assert res["T_s"][0] == pytest.approx(ts, abs=1e-6)
    assert res["q_s"][0] == pytest.approx(qs, abs=1e-6)
    assert res["h_a"][0] == pytest.approx(h_a, abs=1e-5)


def test_optimum_is_not_beaten_by_dense_search():
    """Brute force: for every h_a on a dense grid the best T_s, q_s come from a weighted linear solve."""
    rng = np.random.default_rng(11)
    w = np.array([1 / 2.2**2] * 4 + [1.0])
    k = 392.0
    checked = 0
    for _ in range(5):
        y = 100 + rng.normal(0, 2, 5)
        res = fit_rod_model(ROD_R[None, :], y[None, :], w[None, :], np.array([k]))
        if not np.isfinite(res["T_s"][0]):
            continue
        best = sse(ROD_R, y, w, k, res["T_s"][0], res["q_s"][0], res["h_a"][0])
        for ha in np.linspace(-300, 300, 601):
            lam = 2 * ha / (k * RIG_MODEL.r)
            a, b, c = _basis(ROD_R, np.array(k), np.array(lam), RIG_MODEL)
            design = np.stack([a, b], axis=1) * np.sqrt(w)[:, None]
            sol, *_ = np.linalg.lstsq(design, (y - c) * np.sqrt(w), rcond=None)
            assert best <= sse(ROD_R, y, w, k, sol[0], sol[1], ha) + 1e-9
        checked += 1
    assert checked > 0


def test_too_few_positions_give_nulls():
    y = np.array([[95.0, 96.0, np.nan, np.nan, np.nan]])
    w = np.array([[1.0, 1.0, 0.0, 0.0, 0.0]])
    res = fit_rod_model(ROD_R[None, :], y, w, np.array([400.0]), t_value=2.26)
    assert all(np.isnan(res[c][0]) for c in res)
    same_x = np.full((1, 5), ROD_R[0])
    res2 = fit_rod_model(same_x, np.ones((1, 5)) * 95, np.ones((1, 5)), np.array([400.0]))
    assert np.isnan(res2["T_s"][0])


def test_fit_rows_in_spark_and_model_expression_agree(spark):
    k = 390.0
    rows = []
    for rid, (ts, qs, ha) in enumerate([(101.0, 5.0, 10.0), (110.0, 30.0, -3.0), (99.0, -1.0, 0.0)]):
        _, _, t = _model_values(ROD_R[None, :], np.array([k]), np.array([ts]), np.array([qs]), np.array([ha]), RIG_MODEL)
        rows.append((rid, k, *ROD_R.tolist(), *t[0].tolist(), *([1.0] * 5)))
    cols = ["run_id", "k_fit"] + [f"x_{i}" for i in range(1, 6)] + [f"y_{i}" for i in range(1, 6)] + [f"w_{i}" for i in range(1, 6)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'run_id' else 'double'}" for c in cols))
    fitted = fit_rows(df, ["run_id"], 2.26).join(df, "run_id")
    check = fitted.select(
        "run_id", (model_column(F.col("x_1"), F.col("T_s"), F.col("q_s"), F.col("h_a"), F.col("k_fit")) - F.col("y_1")).alias("r1")
    ).collect()
    assert all(abs(r["r1"]) < 1e-6 for r in check)


def test_run_fits_minimize_over_raw_observations(spark, sf_small):
    """Brute force over the raw records: no h_a on a dense grid gives a lower weighted sum of squares."""
    from rigflow.plans import rig

    obs = rig.unpivot_sensors(spark, sf_small).toPandas()
    fits = rig.fit_per_run(spark, sf_small).toPandas().set_index("run_id")
    fixed = rig.resolve_fixed_params(spark, sf_small).toPandas().set_index("run_id")
    assert len(fits) > 0
    for run_id, group in obs.groupby("run_id"):
        fit = fits.loc[run_id]
        if not np.isfinite(fit["T_s"]):
            continue
        k = float(fixed.loc[run_id, "k_fit"])
        x, y, w = group["x_m"].to_numpy(), group["y"].to_numpy(), 1.0 / group["sigma"].to_numpy() ** 2
        best = sse(x, y, w, k, fit["T_s"], fit["q_s"], fit["h_a"])
        for ha in np.linspace(-200, 400, 1201):
            lam = 2 * ha / (k * RIG_MODEL.r)
            a, b, c = _basis(x, np.array(k), np.array(lam), RIG_MODEL)
            design = np.stack([a, b], axis=1) * np.sqrt(w)[:, None]
            sol, *_ = np.linalg.lstsq(design, (y - c) * np.sqrt(w), rcond=None)
            assert best <= sse(x, y, w, k, sol[0], sol[1], ha) * (1 + 1e-9) + 1e-9


def test_water_side_loses_heat_and_the_air_side_goes_on_smoothly():
    # Values of the closed form, computed by hand for k 390, h_w 100, h_a 20, T_s 105, q_s 20.
    lossy = replace(RIG_MODEL, h_w=100.0)
    x = np.array([[0.025, 0.08, lossy.x_wa - 1e-9, lossy.x_wa + 1e-9]])
    _, _, t = _model_values(x, np.array([390.0]), np.array([105.0]), np.array([20.0]), np.array([20.0]), lossy)
    assert t[0, :2] == pytest.approx([118.1340, 151.5747], abs=1e-4)
    assert t[0, 2] == pytest.approx(t[0, 3], abs=1e-5)


@pytest.mark.parametrize("h_w", [10.0, 100.0])
@pytest.mark.parametrize("h_a", [-40.0, 0.0, 25.0])
def test_planted_parameters_are_recovered_with_a_loss_to_the_water(h_w, h_a):
    lossy = replace(RIG_MODEL, h_w=h_w)
    k, planted = np.array([391.0]), [np.array([value]) for value in (103.0, 18.0, h_a)]
    _, _, t = _model_values(ROD_R[None, :], k, *planted, lossy)
    fitted = fit_rod_model(ROD_R[None, :], t, np.ones_like(t), k, model=lossy)
    assert [fitted[name][0] for name in ("T_s", "q_s", "h_a")] == pytest.approx([103.0, 18.0, h_a], abs=1e-5)


def test_expression_equals_the_fitted_model(spark):
    lossy = replace(RIG_MODEL, h_w=100.0)
    x = [0.0, 0.02, 0.05, 0.1]
    for h_a in (-40.0, 0.0, 25.0):
        _, _, expected = _model_values(np.array([x]), np.array([390.0]), np.array([105.0]), np.array([20.0]), np.array([h_a]), lossy)
        values = [F.lit(value) for value in (105.0, 20.0, h_a, 390.0)]
        found = spark.createDataFrame([(place,) for place in x], "x double").select(model_column(F.col("x"), *values, lossy)).collect()
        assert [row[0] for row in found] == pytest.approx(expected[0].tolist(), abs=1e-9)


def test_fits_per_record_recover_planted_values(spark):
    planted = {(run, line): (100.0 + run, 10.0 + line, 5.0 * line) for run in (1, 2) for line in (1, 2, 3)}
    rows = []
    for (run, line), values in planted.items():
        _, _, t = _model_values(ROD_R[None, :], np.array([RIG_MODEL.k_default]), *(np.array([value]) for value in values), RIG_MODEL)
        rows.append(reading(run, line, trial_id=run, **{f"T_{k + 1}": float(value) for k, value in enumerate(t[0])}))
    rows.append(reading(1, 4, T_3=None))
    geometry = spark.createDataFrame([(trial, f"T_{k + 1}", float(x), 2.2) for trial in (1, 2) for k, x in enumerate(ROD_R)], "trial_id long, sensor string, x_m double, sigma double")
    fitted = fit_per_record(readings_df(spark, rows), geometry)
    found = {(row["run_id"], row["line_no"]): (row["T_s_fitted"], row["q_s_fitted"], row["h_a_fitted"]) for row in fitted.collect()}
    assert found.keys() == planted.keys()
    for key, values in planted.items():
        assert found[key] == pytest.approx(values, abs=1e-5)
