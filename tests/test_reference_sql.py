"""Each query equals its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from rigflow.plans import literature, logs, quality, reference_sql as sql, rig, selection
from rigflow.testing import frames_match

TABLES = ["trials", "readings", "log_files", "papers", "figures", "rod_sensors", "coupons", "conductivity"]

CASES = [
    (rig.drop_empty_records, sql.DROP_EMPTY_RECORDS),
    (rig.tail_per_run, sql.TAIL_PER_RUN),
    (rig.repair_forward_fill, sql.REPAIR_FORWARD_FILL),
    (rig.repair_forward_fill_global, sql.REPAIR_FORWARD_FILL_GLOBAL),
    (rig.row_mean_query, sql.ROW_MEAN),
    (rig.saturation_temperature, sql.SATURATION_TEMPERATURE),
    (rig.blend_water_temperature, sql.BLEND_WATER_TEMPERATURE),
    (rig.interpolate_property, sql.INTERPOLATE_PROPERTY),
    (rig.convert_units, sql.CONVERT_UNITS),
    (rig.select_by_role, sql.SELECT_BY_ROLE),
    (rig.record_properties, sql.RECORD_PROPERTIES),
    (rig.aggregate_by_spec, sql.AGGREGATE_BY_SPEC),
    (rig.resolve_fixed_params, sql.RESOLVE_FIXED_PARAMS),
    (rig.label_units, sql.LABEL_UNITS),
    (rig.describe_per_run, sql.DESCRIBE_PER_RUN),
    (rig.assign_uncertainty, sql.ASSIGN_UNCERTAINTY),
    (rig.trial_dimension, sql.TRIAL_DIMENSION),
    (rig.attach_trial_metadata, sql.ATTACH_TRIAL_METADATA),
    (rig.attach_sensor_geometry, sql.ATTACH_SENSOR_GEOMETRY),
    (rig.confidence_interval, sql.CONFIDENCE_INTERVAL),
    (rig.confidence_interval_parity, sql.CONFIDENCE_INTERVAL_PARITY),
    (rig.unpivot_sensors, sql.UNPIVOT_SENSORS),
    (quality.validate_table, sql.VALIDATE_TABLE),
    (quality.validate_ranges, sql.VALIDATE_RANGES),
    (quality.range_violation_report, sql.RANGE_VIOLATION_REPORT),
    (quality.validate_trial_keys, sql.VALIDATE_TRIAL_KEYS),
    (quality.ingest_quality_report, sql.INGEST_QUALITY_REPORT),
    (selection.filter_flagged_trials, sql.FILTER_FLAGGED_TRIALS),
    (selection.representative_runs, sql.REPRESENTATIVE_RUNS),
    (selection.slice_records, sql.SLICE_RECORDS),
    (selection.normalize_step, sql.NORMALIZE_STEP),
    (selection.first_threshold_crossing, sql.FIRST_THRESHOLD_CROSSING),
    (logs.run_keys_from_path, sql.RUN_KEYS_FROM_PATH),
    (logs.scan_sensor_logs, sql.SCAN_SENSOR_LOGS),
    (logs.runs_table, sql.RUNS_TABLE),
    (logs.step_response, sql.STEP_RESPONSE),
    (literature.scan_digitized_points, sql.SCAN_DIGITIZED_POINTS),
    (logs.rename_source_columns, sql.RENAME_SOURCE_COLUMNS),
    (rig.aggregate_first, sql.AGGREGATE_FIRST),
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path, duck(path)


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, reference):
    base, con = folder
    actual = query(spark, base).toPandas()
    expected = con.sql(reference).df()
    ok, msg = frames_match(actual, expected)
    assert ok, msg
