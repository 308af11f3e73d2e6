"""The results table agrees with its parts, recomputed independently in pandas."""

import math
import struct

import numpy as np
import pandas as pd

from rigflow.plans import logs, rig


def test_results_assemble_their_parts(spark, sf_small):
    results = rig.boiling_curve(spark, sf_small).toPandas().set_index("run_id")
    runs = rig.aggregate_by_spec(spark, sf_small).toPandas().set_index("run_id")
    fits = rig.fit_per_run(spark, sf_small).toPandas().set_index("run_id")
    ci = rig.confidence_interval(spark, sf_small).toPandas().set_index("run_id")
    meta = rig.attach_trial_metadata(spark, sf_small).toPandas().set_index("run_id")
    assert set(results.index) == set(meta.index)
    trial_tw = runs.groupby("trial_id")["T_w"].mean()
    for run_id, row in results.iterrows():
        assert row["T_w"] == runs.loc[run_id, "T_w"] or (math.isnan(row["T_w"]) and math.isnan(runs.loc[run_id, "T_w"]))
        assert row["group"] == meta.loc[run_id, "group"] and bool(row["plot"]) == bool(meta.loc[run_id, "plot"])
        assert np.isclose(row["T_1_err"], ci.loc[run_id, "T_1_err"], equal_nan=True)
        assert row["k_err"] == 0.0 and row["h_w"] == 0.0 and row["h_w_err"] == 0.0
        if run_id in fits.index and not pd.isna(fits.loc[run_id, "T_s"]):
            assert np.isclose(row["T_s"], fits.loc[run_id, "T_s"]) and np.isclose(row["h_a_err"], fits.loc[run_id, "h_a_err"])
            assert np.isclose(row["DT"], fits.loc[run_id, "T_s"] - trial_tw.loc[row["trial_id"]])
            assert np.isclose(row["DT_err"], fits.loc[run_id, "T_s_err"])
        else:
            assert pd.isna(row["T_s"]) and pd.isna(row["DT"]) and pd.isna(row["DT_err"])


def test_parity_results_share_surface_error(spark, sf_small):
    parity = rig.boiling_curve_parity(spark, sf_small).toPandas()
    for i in range(1, 5):
        assert np.allclose(parity[f"T_{i}_err"], parity["T_5_err"], equal_nan=True)


def test_stage_csv_round_trip_is_bit_exact(spark, sf_small, tmp_dir):
    table = logs.runs_table(spark, sf_small).toPandas().sort_values(["trial_id", "run", "line_no"]).reset_index(drop=True)
    back = logs.stage_csv_round_trip(spark, sf_small, out_dir=f"{tmp_dir}/runs-csv").toPandas()
    back = back.sort_values(["trial_id", "run", "line_no"]).reset_index(drop=True)
    assert len(table) == len(back) > 0
    for col in table.columns:
        for a, b in zip(table[col], back[col]):
            if isinstance(a, float):
                assert struct.pack(">d", a) == struct.pack(">d", b) or (math.isnan(a) and math.isnan(b))
            else:
                assert a == b
