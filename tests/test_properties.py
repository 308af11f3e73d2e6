"""Physical properties, constants and run aggregates against known values."""

import math

import pytest
from pyspark.sql import functions as F

from rigflow.functions.stats import two_sided_t
from rigflow.functions.thermo import saturation_temperature_c, saturation_temperature_k
from rigflow.operators.properties import add_blended_water_temperature, add_conductivity
from rigflow.operators.uncertainty import confidence_interval


def test_t_value_for_nine_records():
    assert two_sided_t(0.95, 9) == pytest.approx(2.262157163, abs=1e-8)
    assert two_sided_t(0.95, 9) / 3 == pytest.approx(0.7540524, abs=1e-6)


def test_saturation_temperature_check_points(spark):
    df = spark.createDataFrame([(0.1,), (1.0,), (10.0,), (0.0001,), (None,), (30.0,)], "p double")
    got = [r[0] for r in df.select(saturation_temperature_k("p")).collect()]
    assert got[0] == pytest.approx(372.755919, abs=1e-6)
    assert got[1] == pytest.approx(453.035632, abs=1e-6)
    assert got[2] == pytest.approx(584.149488, abs=1e-6)
    assert got[3:] == [None, None, None]


def test_saturation_rises_with_pressure(spark):
    df = spark.range(1, 200).select((F.col("id") / 10.0).alias("P"))
    vals = [r[0] for r in df.orderBy("P").select(saturation_temperature_c("P")).collect()]
    assert all(b > a for a, b in zip(vals, vals[1:]))


def test_blended_water_temperature_known_value(spark):
    df = spark.createDataFrame([(13.52524135, 98.40673733, 97.65628636, 98.52707822)], "P double, T_w1 double, T_w2 double, T_w3 double")
    row = add_blended_water_temperature(df).first()
    assert row["T_w"] == pytest.approx(97.930806, abs=1e-5)
    assert row["T_w_diff"] == pytest.approx(0.531789, abs=1e-5)


def test_conductivity_interpolation_and_bounds(spark):
    table = spark.createDataFrame([("copper", 300.0, 395.0), ("copper", 400.0, 392.0), ("copper", 500.0, 388.0), ("steel", 300.0, 15.0)], "material string, temp_k double, k double")
    recs = spark.createDataFrame(
        [(1, 1, 93.90691616, 96.29970956), (1, 2, 165.69585991, 116.35075123), (1, 3, None, 100.0), (1, 4, 400.0, 400.0), (1, 5, 126.85, 126.85)],
        "run_id long, line_no int, T_1 double, T_5 double",
    )
    got = {r["line_no"]: r["k"] for r in add_conductivity(recs, table).collect()}
    assert got[1] == pytest.approx(392.9524006, abs=1e-6)
    assert got[2] == pytest.approx(391.4330678, abs=1e-6)
    assert got[3] is None and got[4] is None
    assert got[5] == pytest.approx(392.0, abs=1e-9)


def test_conductivity_large_table_uses_join_path(spark):
    rows = [("copper", 250.0 + i * 0.5, 400.0 - i * 0.01) for i in range(600)]
    table = spark.createDataFrame(rows, "material string, temp_k double, k double")
    recs = spark.createDataFrame([(1, 1, 100.0, 110.0), (1, 2, 50.0, 50.0)], "run_id long, line_no int, T_1 double, T_5 double")
    got = {r["line_no"]: r["k"] for r in add_conductivity(recs, table).collect()}
    t = 105.0 + 273.15
    assert got[1] == pytest.approx(400.0 - (t - 250.0) * 0.02, abs=1e-9)
    assert got[2] == pytest.approx(400.0 - ((50.0 + 273.15) - 250.0) * 0.02, abs=1e-9)


def test_confidence_interval_own_and_shared_sigma(spark):
    runs = spark.createDataFrame([(1, "R"), (2, "Q")], "run_id long, rod string")
    sensors = spark.createDataFrame(
        [("R", f"T_{i}", 1.0, "K" if i < 5 else "T") for i in range(1, 6)], "rod string, sensor string, position_in double, tc_type string"
    )
    own = {r["run_id"]: r for r in confidence_interval(runs, sensors).collect()}
    assert own[1]["T_1_err"] == pytest.approx(2.2 * 2.262157163 / 3, abs=1e-7)
    assert own[1]["T_5_err"] == pytest.approx(0.7540524, abs=1e-6)
    assert own[2]["T_1_err"] is None
    shared = {r["run_id"]: r for r in confidence_interval(runs, sensors, shared_surface_error=True).collect()}
    assert all(math.isclose(shared[1][f"T_{i}_err"], 0.7540524, abs_tol=1e-6) for i in range(1, 6))
