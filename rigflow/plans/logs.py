"""Jobs over the landing folder of raw logs: typed records, the runs table and step responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators.clean import conform_schema as conform, tail_per_run
from rigflow.operators.steps import first_threshold_crossing, normalize_step, step_record
from rigflow.session import read_table
from rigflow.sources.logs import RUN_PATH, header_bindings, is_step_log, parse_logs, read_logs, run_keys
from rigflow.sources.stage_csv import read_stage_csv, write_stage_csv
from rigflow.spec import FIT, MEASURES, ROD_TEMPERATURES, RUNS_WIDE_COLUMNS

RUNS_TABLE_COLUMNS: list[tuple[str, str]] = [
    ("trial_id", "bigint"),
    ("run", "timestamp_ntz"),
    ("line_no", "int"),
    ("time", "timestamp_ntz"),
    *[(m, "double") for m in MEASURES],
]
STEP_COLUMNS = ["file_path", "time", *ROD_TEMPERATURES, "crossed"]


def runs_table_from_files(log_files: DataFrame, trials: DataFrame, records: int = FIT.records) -> DataFrame:
    """The last ``records`` records of every run log of a configured trial, keyed by path-derived trial and run."""
    known = run_keys(log_files.select("file_path").distinct()).join(trials.select("trial_id"), "trial_id", "left_semi")
    tails = parse_logs(log_files.filter(F.col("file_path").rlike(RUN_PATH)), last=records)
    return tails.join(known, "file_path").select(*[c for c, _ in RUNS_TABLE_COLUMNS])


def runs_table_from_records(records: DataFrame, trials: DataFrame, last: int = FIT.records) -> DataFrame:
    """The same table from the records of a scanned landing folder."""
    known = run_keys(records.select("file_path").distinct()).join(trials.select("trial_id"), "trial_id", "left_semi")
    tails = tail_per_run(records.filter(F.col("file_path").rlike(RUN_PATH)), last, ["file_path"])
    return tails.join(known, "file_path").select(*[c for c, _ in RUNS_TABLE_COLUMNS])


def step_response_from_records(records: DataFrame) -> DataFrame:
    """The step-response table from the records of a scanned landing folder."""
    normalized = normalize_step(records.filter(is_step_log()), key=["file_path"])
    return first_threshold_crossing(normalized, key=["file_path"], keep_order=False).select(*STEP_COLUMNS)


def step_response_from_files(log_files: DataFrame, threshold: float = 0.9, window: int = 10) -> DataFrame:
    """The 90%-rise record of every step-response log (first record, not crossed, when there is none)."""
    read = read_logs(log_files.filter(is_step_log()))
    chosen = read.select("file_path", step_record(F.col("records"), threshold, window).alias("step")).dropDuplicates(["file_path"])
    return chosen.filter("step.time is not null").select("file_path", "step.*").select(*STEP_COLUMNS)


def scan_sensor_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw log, run and step-response alike, as typed records bound by its own header."""
    return parse_logs(read_table(spark, base_dir, "log_files"))


def run_keys_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial, date folder and run stamp of each run-log path, and whether the trial is configured."""
    files = read_table(spark, base_dir, "log_files").select("file_path").distinct()
    keyed = run_keys(files)
    known = read_table(spark, base_dir, "trials").select("trial_id", F.lit(True).alias("known"))
    return keyed.join(known, "trial_id", "left").select(
        "file_path", "trial_id", "folder_date", "run", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


def runs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs_table_from_files(read_table(spark, base_dir, "log_files"), read_table(spark, base_dir, "trials"))


def step_response(spark: SparkSession, base_dir: str) -> DataFrame:
    return step_response_from_files(read_table(spark, base_dir, "log_files"))


def stage_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the runs table as CSV and read it back with declared types.

    The CSV goes to ``out_dir``, by default a new folder under the session's
    shared checkpoint folder.
    """
    from rigflow.session import scratch_path

    path = out_dir or scratch_path(spark, "runs-csv")
    write_stage_csv(runs_table(spark, base_dir), path)
    return read_stage_csv(spark, path, RUNS_TABLE_COLUMNS)


def rename_source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file and header field: the column the header text binds to, or null when ignored."""
    return header_bindings(read_table(spark, base_dir, "log_files"))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The runs table in the wide declared layout: trial attributes and computed columns present but null."""
    return conform(runs_table(spark, base_dir), RUNS_WIDE_COLUMNS)


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged records stacked with the records of run logs still in the landing folder, by column name.

    Landing records carry their file path and path-derived trial and run
    start; columns one side lacks are null.  Duplicates are kept.
    """
    readings = read_table(spark, base_dir, "readings")
    keyed = run_keys(read_table(spark, base_dir, "log_files"))
    landing = parse_logs(keyed, keep=["file_path", "trial_id", "run"]).withColumnRenamed("run", "run_start")
    return readings.unionByName(landing, allowMissingColumns=True)
