"""Batch jobs write what they promise, and their reports agree with the tables they describe."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rigflow.operators.quality import validate_ranges
from rigflow.operators.repair import repair_report
from rigflow.plans import jobs, rig
from tests.helpers import reading, readings_df


def test_results_job_writes_results_quarantine_and_reports(spark, sf_small, tmp_dir):
    jobs.run_results(spark, sf_small, tmp_dir)
    jobs.run_parity(spark, sf_small, tmp_dir)
    read = lambda name: spark.read.parquet(os.path.join(tmp_dir, name))
    results = read("results")
    assert results.count() == rig.boiling_curve(spark, sf_small).count() == read("results_parity").count()
    assert read("quarantine").count() == validate_ranges(rig.clean_records(spark, sf_small)).count() > 0
    listed = {row["run_id"] for row in read("results_validation").collect()}
    wrong = results.filter("T_w_diff is null or not T_w_diff < 1.6 or T_w1 is null or P is null or T_0 is null or T_5 is null")
    assert {row["run_id"] for row in wrong.collect()} <= listed
    repaired = rig.repaired_tails(spark, sf_small)
    report = read("repair_report").agg(F.sum("n_replaced") + F.sum("n_missing")).first()[0]
    assert report == repaired.agg(F.sum("n_repaired")).first()[0]


def test_repair_report_counts_replaced_and_missing_values(spark):
    rows = [reading(1, 1, P=None), reading(1, 2, P=13.0), reading(1, 3, P=99.0, T_w1=94.0), reading(2, 1, trial_id=2, P=0.0)]
    report = {row["column"]: (row["n_replaced"], row["n_missing"]) for row in repair_report(readings_df(spark, rows)).collect()}
    assert report == {"T_w1": (1, 0), "T_w2": (0, 0), "T_w3": (0, 0), "P": (1, 2)}
    empty = repair_report(readings_df(spark, []))
    assert sorted(map(tuple, empty.collect())) == [("P", 0, 0), ("T_w1", 0, 0), ("T_w2", 0, 0), ("T_w3", 0, 0)]


def test_failing_results_name_their_columns_in_order(spark):
    good = {f"T_{k}": 100.0 for k in range(6)} | {"T_w1": 98.0, "T_w2": 95.0, "T_w3": 101.0, "P": 12.0, "T_w": 98.0, "T_w_diff": 1.5}
    rows = [good, good | {"T_w_diff": 1.6}, good | {"T_3": None, "P": 15.1}, good | {"T_w_diff": None, "T_w1": 94.9}]
    columns = list(good)
    table = spark.createDataFrame([(k, 1, None, *[row[c] for c in columns]) for k, row in enumerate(rows)], "run_id long, trial_id long, run_start timestamp_ntz, " + ", ".join(f"{c} double" for c in columns))
    assert {row["run_id"]: row["failed"] for row in rig.failing_results(table).collect()} == {1: ["T_w_diff"], 2: ["T_3", "P"], 3: ["T_w1", "T_w_diff"]}
