"""Streaming jobs equal their batch counterparts, across restarts, repeats and late data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rigflow.operators.clean import drop_empty_records, tail_per_run
from rigflow.operators.quality import validate_ranges
from rigflow.plans import rig
from rigflow.plans.logs import runs_table_from_files
from rigflow.session import read_table
from rigflow.streaming import jobs
from rigflow.testing import frames_match
from tests.helpers import T0, reading, readings_df


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    src = os.path.join(folder, "staging", name)
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    for f in sorted(os.listdir(src)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(folder, "landing", f"{name}-{f}"))


def test_run_tails_and_quarantine_survive_restart_repeats_and_late_rows(spark, tmp_dir):
    first = [reading(1, i, T_w1=(150.2 if i == 3 else 98.0)) for i in range(1, 8)] + [reading(2, i) for i in range(1, 4)]
    second = [
        reading(1, 5, T_w1=98.0),  # a record arriving again
        reading(1, 12, P=31.7),  # a late record with a higher line number
        reading(2, 4, time=None),  # an empty record: never part of a tail
        reading(3, 1, trial_id=9, run_start=T0 + dt.timedelta(days=30)),
    ]
    checkpoint_tails = os.path.join(tmp_dir, "ck-tails")
    checkpoint_q = os.path.join(tmp_dir, "ck-q")
    tails_out = os.path.join(tmp_dir, "tails")
    q_out = os.path.join(tmp_dir, "quarantine")
    landing = os.path.join(tmp_dir, "landing")
    land(readings_df(spark, first), tmp_dir, "a")
    jobs.stream_run_tails(spark, landing, tails_out, checkpoint_tails, n=4, files_per_trigger=1)
    jobs.stream_quarantine(spark, landing, q_out, checkpoint_q, files_per_trigger=1)
    # Stop, then more files land; the jobs restart from their checkpoints.
    land(readings_df(spark, second), tmp_dir, "b")
    land(readings_df(spark, first[:2]), tmp_dir, "c")
    jobs.stream_run_tails(spark, landing, tails_out, checkpoint_tails, n=4, files_per_trigger=1)
    jobs.stream_quarantine(spark, landing, q_out, checkpoint_q, files_per_trigger=1)

    everything = readings_df(spark, first + second + first[:2])
    expected_tails = tail_per_run(drop_empty_records(everything), 4).toPandas()
    ok, msg = frames_match(jobs.current_run_tails(spark, tails_out, n=4).toPandas(), expected_tails)
    assert ok, msg
    expected_q = validate_ranges(drop_empty_records(everything)).toPandas()
    ok, msg = frames_match(jobs.current_quarantine(spark, q_out).toPandas(), expected_q)
    assert ok, msg


def test_runs_table_stream_ignores_repeated_paths(spark, sf_small, tmp_dir):
    files = read_table(spark, sf_small, "log_files")
    trials = read_table(spark, sf_small, "trials")
    paths = sorted(r[0] for r in files.select("file_path").distinct().collect())
    land(files.filter(F.col("file_path") == paths[0]), tmp_dir, "a")
    land(files, tmp_dir, "b")
    land(files.filter(F.col("file_path") == paths[-1]), tmp_dir, "c")
    out = os.path.join(tmp_dir, "runs")
    jobs.stream_runs_table(spark, os.path.join(tmp_dir, "landing"), trials, out, os.path.join(tmp_dir, "ck"), files_per_trigger=1)
    ok, msg = frames_match(jobs.current_runs_table(spark, out).toPandas(), runs_table_from_files(files, trials).toPandas())
    assert ok, msg


def test_incremental_results_equal_batch_results(spark, sf_small, tmp_dir):
    readings = read_table(spark, sf_small, "readings")
    cut = readings.agg(F.expr("percentile_approx(unix_micros(cast(ingested_at as timestamp)), 0.5)")).first()[0]
    early = readings.filter(F.expr(f"unix_micros(cast(ingested_at as timestamp)) <= {cut}"))
    late = readings.filter(F.expr(f"unix_micros(cast(ingested_at as timestamp)) > {cut}"))
    args = [read_table(spark, sf_small, t) for t in ("trials", "rod_sensors", "coupons", "conductivity")]
    out = os.path.join(tmp_dir, "results")
    landing = os.path.join(tmp_dir, "landing")
    land(early, tmp_dir, "a")
    jobs.stream_results(spark, landing, *args, out, os.path.join(tmp_dir, "ck"), files_per_trigger=1)
    land(late, tmp_dir, "b")
    land(early.limit(50), tmp_dir, "c")  # rows arriving again
    jobs.stream_results(spark, landing, *args, out, os.path.join(tmp_dir, "ck"), files_per_trigger=1)
    expected = rig.boiling_curve(spark, sf_small).toPandas()
    ok, msg = frames_match(jobs.current_results(spark, out).toPandas(), expected, rel=1e-6, abs_tol=1e-6)
    assert ok, msg
    # Any reader sees one row per run, without knowing of batches.
    plain = spark.read.parquet(out).select(*expected.columns).toPandas()
    ok, msg = frames_match(plain, expected, rel=1e-6, abs_tol=1e-6)
    assert ok, msg


def test_only_touched_trials_are_replaced_and_a_replayed_batch_changes_nothing(spark, sf_small, tmp_dir):
    trials = read_table(spark, sf_small, "trials")
    one, two = [row[0] for row in trials.select("trial_id").orderBy("trial_id").limit(2).collect()]
    args = [trials, *(read_table(spark, sf_small, t) for t in ("rod_sensors", "coupons", "conductivity"))]
    out, landing = os.path.join(tmp_dir, "results"), os.path.join(tmp_dir, "landing")

    def refresh(checkpoint="ck"):
        jobs.stream_results(spark, landing, *args, out, os.path.join(tmp_dir, checkpoint), files_per_trigger=1)
        found = jobs.current_results(spark, out).orderBy("run_id").collect()
        return found, {trial: sorted(os.listdir(os.path.join(out, f"trial={trial}"))) for trial in (one, two)}

    land(readings_df(spark, [reading(1, i, trial_id=one, T_w1=97.0) for i in range(1, 12)] + [reading(2, i, trial_id=two) for i in range(1, 4)]), tmp_dir, "a")
    before, files = refresh()
    assert [(row["run_id"], row["n_records"]) for row in before] == [(1, 9), (2, 3)]
    # A run loaded late and an unknown trial: the other trial's files stay.
    land(readings_df(spark, [reading(3, 1, trial_id=two, run_start=T0 - dt.timedelta(days=9)), reading(4, 1, trial_id=-7)]), tmp_dir, "b")
    after, changed = refresh()
    assert [(row["run_id"], row["n_records"]) for row in after] == [(1, 9), (2, 3), (3, 1)]
    assert after[0] == before[0] and changed[one] == files[one] and changed[two] != files[two]
    # A lost checkpoint replays every batch.
    replayed, _ = refresh("ck-new")
    assert replayed == after
