"""Cleaning, tails and forward-fill repair on hand-built records, odd ones included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from rigflow.operators.clean import drop_empty_records, tail_per_run
from rigflow.operators.repair import repair_forward_fill
from tests.helpers import T0, reading, readings_df

NAN = float("nan")


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_drops_empty_and_repeated_records(spark):
    rows = [
        reading(1, 1),
        reading(1, 1),  # an identical copy
        reading(1, 2, time=None),
        reading(1, 3, **{m: None for m in ["V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P"]}),
        reading(1, 4, **{m: NAN for m in ["V", "I", "T_0", "T_1", "T_2", "T_3", "T_4", "T_5", "T_w1", "T_w2", "T_w3", "P"]}),
        reading(1, 5, V=NAN),
    ]
    out = drop_empty_records(readings_df(spark, rows))
    assert rows_of(out, "line_no") == [(1,), (5,)]
    assert out.filter(F.col("line_no") == 5).first()["V"] is None


def test_tail_keeps_last_records_in_file_order_not_time(spark):
    rows = [reading(1, i, time=T0 + dt.timedelta(seconds=-i)) for i in range(1, 13)]
    rows += [reading(2, i) for i in range(1, 4)]  # a run shorter than the tail
    out = tail_per_run(drop_empty_records(readings_df(spark, rows)), 9)
    assert rows_of(out.filter("run_id = 1"), "line_no") == [(i,) for i in range(4, 13)]
    assert rows_of(out.filter("run_id = 2"), "line_no") == [(1,), (2,), (3,)]


def test_repair_fills_within_trial_and_counts(spark):
    s1, s2 = T0, T0 + dt.timedelta(hours=1)
    rows = [
        reading(10, 1, trial_id=1, run_start=s1, T_w1=150.2),  # bad first row: nothing to carry
        reading(10, 2, trial_id=1, run_start=s1, T_w1=96.0, P=15.0),  # value on a bound is valid
        reading(10, 3, trial_id=1, run_start=s1, T_w1=0.0, P=31.7),
        reading(11, 1, trial_id=1, run_start=s2, T_w1=None),  # carries across runs of the trial
        reading(20, 1, trial_id=2, run_start=s1, T_w1=212.0),  # never across trials
    ]
    out = {(r["run_id"], r["line_no"]): r for r in repair_forward_fill(readings_df(spark, rows)).collect()}
    assert out[(10, 1)]["T_w1"] is None and out[(10, 1)]["n_repaired"] == 1
    assert out[(10, 2)]["T_w1"] == 96.0 and out[(10, 2)]["P"] == 15.0 and out[(10, 2)]["n_repaired"] == 0
    assert out[(10, 3)]["T_w1"] == 96.0 and out[(10, 3)]["P"] == 15.0 and out[(10, 3)]["n_repaired"] == 2
    assert out[(11, 1)]["T_w1"] == 96.0
    assert out[(20, 1)]["T_w1"] is None


def test_global_repair_crosses_trials_and_is_idempotent(spark):
    rows = [
        reading(10, 1, trial_id=1, run_start=T0, T_w2=97.5),
        reading(20, 1, trial_id=2, run_start=T0 + dt.timedelta(days=3), T_w2=NAN),
        reading(30, 1, trial_id=3, run_start=T0 + dt.timedelta(days=40), T_w2=101.5),
    ]
    df = drop_empty_records(readings_df(spark, rows))
    once = repair_forward_fill(df, scope=[])
    got = {r["run_id"]: r["T_w2"] for r in once.collect()}
    assert got == {10: 97.5, 20: 97.5, 30: 97.5}
    twice = repair_forward_fill(once.drop("n_repaired"), scope=[])
    assert sorted(map(tuple, once.drop("n_repaired").collect())) == sorted(map(tuple, twice.drop("n_repaired").collect()))


def test_repair_does_not_depend_on_input_order_or_partitioning(spark):
    rows = [reading(r, i, trial_id=r % 3, run_start=T0 + dt.timedelta(hours=r), T_w3=(150.0 if (r * i) % 4 == 0 else 97.0 + i / 10)) for r in range(1, 20) for i in range(1, 6)]
    df = readings_df(spark, rows)
    a = repair_forward_fill(df).orderBy("run_id", "line_no").collect()
    b = repair_forward_fill(df.repartition(7).orderBy(F.rand(3))).orderBy("run_id", "line_no").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert not any(r["T_w3"] is not None and math.isclose(r["T_w3"], 150.0) for r in a)
