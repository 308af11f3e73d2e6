"""Smaller operators: export escapes, unit labels, aggregates by name, table validation, per-group functions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rigflow.operators.aggregate import aggregate_by_spec, label_units, split_label
from rigflow.operators.groups import apply_per_group
from rigflow.operators.quality import assert_valid, validate_table
from rigflow.sources.sinks import escape_label, plot_roles
from rigflow.spec import RESULT_COLUMNS
from tests.helpers import reading, readings_df


def test_escapes_are_greedy(spark):
    df = spark.createDataFrame([("W/m^2-K",), ("T_s_err",), ("W/cm^2",), ("C",)], "label string")
    got = [r[0] for r in df.select(escape_label(F.col("label"))).collect()]
    assert got == ["W/m\\+(2-K)", "T\\-(s_err)", "W/cm\\+(2)", "C"]


def test_plot_roles_mark_curve_columns():
    roles = plot_roles([c for c, _ in RESULT_COLUMNS])
    assert len(roles) == len(RESULT_COLUMNS)
    names = [c for c, _ in RESULT_COLUMNS]
    assert roles[names.index("q_s")] == "Y" and roles[names.index("DT")] == "X"
    assert roles[names.index("q_s_err")] == "E" and roles[names.index("DT_err")] == "M"
    assert set(roles) == {"N", "X", "Y", "E", "M"}


def test_labels_split_back(spark):
    runs = spark.createDataFrame([(1, 12.5, None, 391.0)], "run_id long, V double, T_0 double, k double")
    out = label_units(runs, ["V", "T_0", "k"])
    rows = {r["name"]: r for r in out.collect()}
    assert set(rows) == {"V", "k"}
    assert rows["k"]["label"] == "k (W/m-K)"
    name, unit = split_label(F.col("label"))
    back = {r[0]: r[1] for r in out.select(name, unit).collect()}
    assert back == {"V": "V", "k": "W/m-K"}


def test_aggregates_by_declared_name(spark):
    rows = [reading(1, i, T_0=float(i), T_1=(None if i == 1 else 10.0 * i)) for i in range(1, 6)]
    df = readings_df(spark, rows)
    spec = {"T_0": "nth:2", "T_1": "first", "V": "sum", "I": "size", "T_2": "describe", "T_3": "sem"}
    row = aggregate_by_spec(df, spec).first()
    assert row["T_0"] == 3.0  # 0-based position 2 in line order
    assert row["T_1"] == 20.0  # first non-null
    assert row["V"] == 500.0 and row["I"] == 5
    assert row["T_2"]["count"] == 5 and row["T_2"]["p50"] == 100.0
    assert row["T_3"] == 0.0
    past_end = aggregate_by_spec(df, {"T_0": "nth:9"}).first()
    assert past_end["T_0"] is None


def test_validation_report_and_failure(spark):
    rows = [reading(1, 1), reading(1, 1), reading(1, 2, V=float("nan"))]
    report = {r["column"]: r for r in validate_table(readings_df(spark, rows)).collect()}
    assert report["V"]["n_null"] == 1 and report["run_id"]["n_dup_rows"] == 1
    assert all(r["type_ok"] for r in report.values())
    assert_valid(validate_table(readings_df(spark, rows)))
    bad = readings_df(spark, rows).withColumn("line_no", F.col("line_no").cast("long")).withColumn(
        "ingested_at", F.when(F.col("line_no") == 2, F.lit(None)).otherwise(F.col("ingested_at"))
    )
    with pytest.raises(ValueError, match="line_no"):
        assert_valid(validate_table(bad))


def test_apply_per_group_sorts_and_recasts(spark):
    start = dt.datetime(2021, 1, 1)
    rows = [reading(1, i, time=start + dt.timedelta(seconds=3 * i), T_0=float(i * i)) for i in (3, 1, 2)]
    df = readings_df(spark, rows).select("run_id", "line_no", "time", "T_0")

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"run_id": group["run_id"], "line_no": group["line_no"], "dT_0": group["T_0"].diff()})

    out = apply_per_group(df, ["run_id"], steps, "run_id bigint, line_no int, dT_0 double, note string", order_by=["line_no"])
    got = sorted((r["line_no"], r["dT_0"], r["note"]) for r in out.collect())
    assert got[0][0] == 1 and got[0][1] is None
    assert got[1:] == [(2, 3.0, None), (3, 5.0, None)]


def test_describe_per_run_both_paths_agree(spark, sf_small):
    from rigflow.operators.aggregate import describe_per_run
    from rigflow.plans import rig
    from rigflow.testing import frames_match

    records = rig.clean_records(spark, sf_small)
    small = describe_per_run(records, max_group_size=10).toPandas()
    banded = describe_per_run(records, max_group_size=10**9).toPandas()
    ok, msg = frames_match(banded, small, rel=1e-12, abs_tol=1e-12)
    assert ok, msg
