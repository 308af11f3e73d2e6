"""Reports: exact medians, histograms, metrics JSON and run selection, checked by brute force."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from rigflow.operators import reports
from rigflow.operators.quantiles import approx_median, exact_median
from rigflow.plans import reports as plans
from rigflow.plans.selection import pick_representatives
from rigflow.spec import RESULT_COLUMNS

INF = float("inf")


def results_df(spark, rows):
    return spark.createDataFrame(rows, "run_id long, joint string, T_5 double, T_s_err double, q_s_err double, h_a_err double")


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 10, 101, 5000]:
        vals = rng.normal(size=n).round(3).tolist()
        df = spark.createDataFrame([("g", v) for v in vals] + [("g", None)], "g string, v double")
        for small_group in (0, None):  # the banded method, then the size-checked built-in median
            row = exact_median(df, ["g"], "v", small_group=small_group).first()
            assert row["n"] == n
            assert row["med"] == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_median_counts_infinity_and_approx_rank(spark):
    df = spark.createDataFrame([("g", v) for v in [1.0, 2.0, INF, INF]], "g string, v double")
    assert exact_median(df, ["g"], "v").first()["med"] == INF
    assert exact_median(df, ["g"], "v", small_group=0).first()["med"] == INF
    vals = list(range(1000))
    df2 = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    approx = approx_median(df2, ["g"], "v").first()["med_approx"]
    assert abs(sorted(vals).index(int(approx)) + 1 - (1000 + 1) / 2) <= 0.01 * 1000


def test_fit_error_summary_and_failure_rate(spark):
    rows = [
        (1, "paste", 100.0, 1.0, 2.0, float("nan")),
        (2, "paste", 120.0, 3.0, INF, 5.0),
        (3, "none", None, None, 1.0, 7.0),
        (4, "none", 90.0, INF, None, None),
    ]
    df = results_df(spark, rows)
    summary = {r["error"]: r for r in reports.fit_error_summary(df).collect()}
    assert summary["T_s_err"]["n"] == 3 and summary["T_s_err"]["med"] == 3.0 and summary["T_s_err"]["max"] == INF
    assert summary["q_s_err"]["n"] == 3 and summary["q_s_err"]["med"] == 2.0
    assert summary["h_a_err"]["n"] == 2 and summary["h_a_err"]["med"] == 6.0
    metrics = reports.fit_metrics(df).first()
    assert metrics["fit_failure_rate"] == pytest.approx(0.5)
    doc = json.loads(reports.metrics_json(reports.fit_metrics(df)).first()["json"])
    assert doc["T_s_err"]["max"] == INF and doc["fit_failure_rate"] == pytest.approx(0.5)


def test_metrics_of_no_runs_are_null(spark):
    row = reports.fit_metrics(results_df(spark, [])).first()
    assert row["fit_failure_rate"] is None
    assert row["T_s_err"]["med"] is None and row["T_s_err"]["max"] is None
    doc = json.loads(reports.metrics_json(reports.fit_metrics(results_df(spark, []))).first()["json"])
    assert doc["fit_failure_rate"] is None


def test_histogram_bins_edges_and_constant_errors(spark):
    rows = [(i, "paste", 100.0, float(i), 4.0, INF if i == 0 else float(i)) for i in range(0, 33)]
    hist = reports.error_histogram(results_df(spark, rows))
    t_s = {r["bin"]: r for r in hist.filter("error = 'T_s_err'").collect()}
    assert sorted(t_s) == list(range(1, 17))
    assert sum(r["n"] for r in t_s.values()) == 33
    assert t_s[16]["n"] == 3 and t_s[16]["bin_hi"] == 32.0  # the maximum lands in the last bin
    q_s = {r["bin"]: r["n"] for r in hist.filter("error = 'q_s_err'").collect()}
    assert q_s[1] == 33 and sum(q_s.values()) == 33
    h_a = {r["bin"]: r["n"] for r in hist.filter("error = 'h_a_err'").collect()}
    assert sum(h_a.values()) == 32  # the infinite value is not binned


def test_scatter_extents_widen_to_limits(spark):
    rows = [(1, "paste", 40.0, 12.0, 1.0, 1.0), (2, "paste", 310.0, 1.0, 1.0, INF), (3, "epoxy", 100.0, None, 1.0, 1.0)]
    ext = {(r["error"], r["joint"]): r for r in reports.error_scatter_extents(results_df(spark, rows)).collect()}
    r = ext[("T_s_err", "paste")]
    assert (r["n"], r["x_lo"], r["x_hi"], r["y_lo"], r["y_hi"]) == (2, 40.0, 310.0, 0.0, 12.0)
    assert ("T_s_err", "epoxy") not in ext
    assert ext[("h_a_err", "paste")]["n"] == 1


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7])
def test_representative_slots(spark, n):
    start = dt.datetime(2021, 1, 1)
    runs = spark.createDataFrame(
        [(100 + i, 5, start + dt.timedelta(days=i % 2, hours=i)) for i in range(n)], "run_id long, trial_id long, run_start timestamp_ntz"
    )
    ordered = sorted(runs.collect(), key=lambda r: (r["run_start"], r["run_id"]))
    got = {r["slot"]: r["run_id"] for r in pick_representatives(runs).collect()}
    mid = (n // 2 - 1) % n
    assert got == {"first": ordered[0]["run_id"], "middle": ordered[mid]["run_id"], "last": ordered[-1]["run_id"]}
    assert math.isfinite(mid)


def test_exact_percentiles_both_paths_match_numpy(spark):
    from rigflow.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(5)
    rows = []
    expected = {}
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 3000)]:
        vals = rng.normal(size=n).round(4).tolist()
        rows += [(g, v) for v in vals]
        expected[g] = [float(np.percentile(vals, q * 100)) for q in (0.25, 0.5, 0.75)]
    df = spark.createDataFrame(rows, "g string, v double")
    for small_group in (0, None):
        got = {r["g"]: [r["p0"], r["p1"], r["p2"]] for r in exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75], small_group).collect()}
        for g, want in expected.items():
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_banded_percentiles_on_a_long_group(spark):
    from rigflow.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(9)
    vals = rng.normal(size=20_000).round(5).tolist()
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    row = exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9], small_group=0).first()
    want = [float(np.percentile(vals, q)) for q in (10, 50, 90)]
    assert [row["p0"], row["p1"], row["p2"]] == pytest.approx(want, abs=1e-12)


def test_written_lines_of_a_file_read_in_blocks(spark, tmp_dir):
    texts = [f"line {k}" + "x" * (k % 50) for k in range(3000)]
    spark.createDataFrame([(text,) for text in texts], "value string").coalesce(1).write.text(f"{tmp_dir}/lines")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        written = plans._written_lines(spark, f"{tmp_dir}/lines")
        assert [(row["line_index"], row["line"]) for row in written.collect()] == list(enumerate(texts))
        assert spark.read.text(f"{tmp_dir}/lines").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_exports_are_written_by_several_tasks_in_order(spark, monkeypatch):
    keys = {"run_id": "id", "trial_id": "id div 10", "run_start": "timestamp_ntz'2020-01-01 00:00:00'"}
    results = spark.range(300).selectExpr(*(f"cast({keys.get(name, 'null')} as {kind}) as `{name}`" for name, kind in RESULT_COLUMNS))
    monkeypatch.setattr(plans, "boiling_curve", lambda *_: results.repartition(6))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        place = [name for name, _ in RESULT_COLUMNS].index("run_id")
        for export, headers in ((plans.export_units_header, 2), (plans.sink_csv, None)):
            written = export(spark, "").collect()
            files = {row["file"] for row in written}
            runs = [int(field) for row in written if (field := row["line"].split(",")[place]).isdigit()]
            assert len(files) > 1 and runs == list(range(300))
            assert len(written) - len(runs) == (headers or len(files))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
