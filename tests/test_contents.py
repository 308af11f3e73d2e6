"""Queries whose results are stated row by row on small tables.  All readings, logs and papers are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest

from rigflow.functions.interpolate import interpolate_column
from rigflow.operators.fitting import FIT_COLUMNS
from rigflow.plans import literature, logs, rig, selection
from rigflow.session import read_table
from rigflow.spec import RUNS_WIDE_COLUMNS
from tests.helpers import reading, readings_df, write_tables

RUN = dt.datetime(2021, 5, 2, 8, 0, 0)
PATH = "curves/trial-1/2021-05-02/2021-05-02T08-00-00.csv"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """One logged record, one landed log of a configured trial and one of an unknown trial."""
    folder = str(tmp_path_factory.mktemp("landing"))
    content = "time,T0cal (C),Pcal (psi)\n2021-05-02 08:00:00.5,101.5,\n2021-05-02 08:00:03,,13\n"
    files = [(PATH, RUN, content), (PATH, RUN, content), (PATH.replace("trial-1", "trial-9"), RUN, content)]
    write_tables(
        spark, folder, readings=readings_df(spark, [reading(5, 1)] * 2), trials=spark.createDataFrame([(1,)], "trial_id long"),
        log_files=spark.createDataFrame(files, "file_path string, landed_at timestamp_ntz, content string"),
    )
    return folder


def test_conformed_runs_have_all_declared_columns(spark, landing):
    table = logs.conform_schema(spark, landing)
    assert [(field.name, field.dataType.simpleString()) for field in table.schema] == [tuple(column) for column in RUNS_WIDE_COLUMNS]
    rows = [{name: value for name, value in row.asDict().items() if value is not None} for row in table.orderBy("line_no").collect()]
    key = {"trial_id": 1, "run": RUN}
    assert rows == [
        key | {"line_no": 1, "time": RUN + dt.timedelta(seconds=0.5), "T_0": 101.5},
        key | {"line_no": 2, "time": RUN + dt.timedelta(seconds=3), "P": 13.0},
    ]


def test_landed_records_are_stacked_by_column_name(spark, landing):
    rows = logs.union_by_name(spark, landing).collect()
    logged = [row for row in rows if row["file_path"] is None]
    landed = sorted((row["trial_id"], row["run_start"], row["line_no"], row["T_0"], row["P"], row["run_id"]) for row in rows if row["file_path"])
    assert [(row["run_id"], row["T_0"], row["P"]) for row in logged] == [(5, 100.0, 13.0)] * 2
    assert [row[:3] for row in landed] == [(trial, RUN, line) for trial in (1, 9) for line in (1, 2)]
    assert [row[3:] for row in landed] == [(101.5, None, None), (None, 13.0, None)] * 2


def test_points_carry_their_paper_and_lie_in_order_along_each_curve(spark, tmp_dir):
    points = [{"x": 0, "y": 0, "value": value} for value in ([9.0, 2.0], [3.0, 5.0], [3.0, 1.0])]
    project = json.dumps({"datasetColl": [{"name": "a", "data": points}, {"name": "none", "data": []}]})
    write_tables(
        spark, tmp_dir,
        papers=spark.createDataFrame([("p", 'year = "1999"\nauthors = "A"\npaper = "Boiling"'), ("q.bak", 'year = "1"')], "paper_dir string, meta_toml string"),
        figures=spark.createDataFrame([("p", "f", 'fig = "2"', project), ("p", ".f", 'fig = "3"', project), ("q.bak", "f", 'fig = "2"', project)], "paper_dir string, fig_dir string, meta_toml string, project_json string"),
    )
    attached = literature.attach_paper_metadata(spark, tmp_dir).orderBy("point")
    assert [tuple(row) for row in attached.select("paper_dir", "fig_dir", "dataset", "x", "y", "year", "authors", "paper", "fig").collect()] == [
        ("p", "f", "a", *point["value"], "1999", "A", "Boiling", "2") for point in points
    ]
    ordered = literature.order_curve_points(spark, tmp_dir).orderBy("curve_order").collect()
    assert [(row["curve_order"], row["point"], row[4], row[5]) for row in ordered] == [(1, 2, 3.0, 1.0), (2, 1, 3.0, 5.0), (3, 0, 9.0, 2.0)]


def test_every_tail_record_carries_the_fit_of_its_run(spark, sf_small):
    fits = {row["run_id"]: row.asDict() for row in rig.fit_per_run(spark, sf_small).collect()}
    tails = {(row["run_id"], row["line_no"]) for row in rig.run_tails(spark, sf_small).collect()}
    rows = rig.attach_fit_to_records(spark, sf_small).collect()
    assert fits and {(row["run_id"], row["line_no"]) for row in rows} == tails and len(rows) == len(tails)
    for row in rows:
        fit = fits.get(row["run_id"], {})
        assert [row[name] for name in FIT_COLUMNS] == pytest.approx([fit.get(name) for name in FIT_COLUMNS], rel=1e-6)


def test_profiles_and_studies_agree_with_the_fits_of_all_runs(spark, sf_small):
    fits = {row["run_id"]: row for row in rig.fit_per_run(spark, sf_small).collect()}
    chosen = {(row["trial_id"], row["slot"], row["run_id"]) for row in selection.representative_runs(spark, sf_small).collect()}
    profiles = selection.predict_profile(spark, sf_small).collect()
    surface = {(row["trial_id"], row["slot"], row["run_id"]): row["T"] for row in profiles if row["kind"] == "model" and row["x_m"] == 0}
    assert surface.keys() == {key for key in chosen if key[2] in fits and fits[key[2]]["T_s"] is not None}
    assert all(value == pytest.approx(fits[key[2]]["T_s"], rel=1e-6) for key, value in surface.items())
    known = {row[0] for row in read_table(spark, sf_small, "trials").select("trial_id").collect()}
    runs = {row["run_id"] for row in rig.run_tails(spark, sf_small).select("run_id", "trial_id").distinct().collect() if row["trial_id"] in known}
    study = selection.settings_study(spark, sf_small).collect()
    assert {row["run_id"] for row in study} == runs and len(study) == 6 * len(runs)
    for row in study:
        if (row["records"], row["h_w"]) == (9, 0.0) and row["run_id"] in fits:
            assert row["T_s"] == pytest.approx(fits[row["run_id"]]["T_s"], rel=1e-6)


def test_repeated_knots_count_once(spark):
    knots = spark.createDataFrame([(2.0, 9.0), (2.0, 4.0), (0.0, 0.0), (3.0, 5.0), (None, 1.0), (1.0, None), (math.inf, 7.0)], "x double, y double")
    values = spark.createDataFrame([*((k, k / 2) for k in range(-1, 8)), (8, None), (9, math.nan)], "id long, v double")
    found = interpolate_column(values, "v", knots, "x", "y", "k").orderBy("id").collect()
    assert [row["k"] for row in found] == [None, 0.0, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0, None, None, None]
    assert interpolate_column(values, "v", knots.limit(0), "x", "y", "k").filter("k is null").count() == 11


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_uneven_tables_of_any_size_are_interpolated(spark, monkeypatch, broadcast):
    monkeypatch.setattr("rigflow.functions.interpolate.BROADCAST_KNOTS", broadcast)
    for count in (1, 2, 3, 700):
        x = np.cumsum(np.random.default_rng(count).pareto(0.8, count)) - 5
        y = np.sin(np.arange(count))
        knots = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
        values = np.concatenate([x, (x[1:] + x[:-1]) / 2, x[:1] - 1, x[-1:] + 1])
        found = interpolate_column(spark.createDataFrame(enumerate(values.tolist()), "id long, v double"), "v", knots, "x", "y", "k")
        result = [row["k"] for row in found.orderBy("id").collect()]
        assert result[-2:] == [None, None]
        assert result[:-2] == pytest.approx(np.interp(values[:-2], x, y).tolist(), abs=1e-9)
