"""Streaming jobs: quarantine, run tails, landing-folder loads and the incremental results refresh.

Sources are Parquet folders that grow as data lands.  Every job checkpoints
its progress, so a stopped job restarted on the same checkpoint neither skips
nor repeats a batch; sinks are batch-folder tables (``tables``), so a replayed
batch rewrites only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigflow.operators.aggregate import run_summary
from rigflow.operators.clean import clean_tail_per_run, drop_empty_records
from rigflow.operators.properties import add_record_properties
from rigflow.operators.quality import validate_ranges
from rigflow.operators.repair import repair_forward_fill
from rigflow.plans.logs import RUNS_TABLE_COLUMNS, runs_table_from_files, step_response_from_files
from rigflow.plans.rig import assemble_results
from rigflow.sources.logs import run_keys
from rigflow.spec import FIT, MEASURES, RESULT_COLUMNS
from rigflow.streaming import tables

READINGS_DDL = (
    "run_id bigint, trial_id bigint, run_start timestamp_ntz, line_no int, time timestamp_ntz, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", ingested_at timestamp_ntz"
)
LOG_FILES_DDL = "file_path string, landed_at timestamp_ntz, content string"
QUARANTINE_DDL = "run_id bigint, line_no int, failed array<string>, T_w1 double, T_w2 double, T_w3 double, P double"
STEP_DDL = "file_path string, time timestamp_ntz, T_0 double, T_1 double, T_2 double, T_3 double, T_4 double, T_5 double, crossed boolean"
RUNS_DDL = ", ".join(f"{c} {t}" for c, t in RUNS_TABLE_COLUMNS)
RESULTS_DDL = ", ".join(f"`{c}` {t}" for c, t in RESULT_COLUMNS)
TRIAL_BUCKETS = 64
TAILS_DDL = READINGS_DDL + ", trial_bucket bigint"


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _source(spark: SparkSession, path: str, ddl: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(_schema(ddl))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, until_done: bool = True):
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if until_done:
        query.awaitTermination()
    return query


# ---- quarantine ---------------------------------------------------------------------


def stream_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None):
    """Append clean records that fail a range rule to the quarantine table at ``out``.

    Each batch is cleaned, checked, and anti-joined on (run_id, line_no)
    against earlier batches, so a record arriving twice is kept once.
    """
    schema = _schema(QUARANTINE_DDL)
    tables.ensure_table(spark, out, schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        failing = validate_ranges(drop_empty_records(batch))
        earlier = tables.read_table(batch.sparkSession, out, schema, before=batch_id).select("run_id", "line_no")
        tables.write_batch(failing.join(earlier, ["run_id", "line_no"], "left_anti"), out, batch_id)

    return _run(_source(spark, source, READINGS_DDL, files_per_trigger).writeStream.foreachBatch(process), checkpoint)


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return tables.read_table(spark, out, _schema(QUARANTINE_DDL)).drop(tables.BATCH)


# ---- run tails ----------------------------------------------------------------------


def _append_tails(batch: DataFrame, store: str, batch_id: int, n: int) -> None:
    """Store the last ``n`` clean records that each run has within this batch.

    A run's tail over everything read so far is among the tails of its batches, so nothing stored is
    ever changed: a replayed batch writes the same rows to the same place, and late or repeated records
    need no care.
    """
    tails = clean_tail_per_run(batch, n).withColumn("trial_bucket", _bucket())
    tables.write_batch(tails, store, batch_id, partition_by=["trial_bucket"])


def _ensure_tails(spark: SparkSession, store: str) -> None:
    tables.ensure_table(spark, store, _schema(TAILS_DDL), partition_by=["trial_bucket"])


def stream_run_tails(
    spark: SparkSession, source: str, out: str, checkpoint: str, n: int = FIT.records, files_per_trigger: int | None = None
):
    """Maintain the last ``n`` clean records of every run as records stream in; ``current_run_tails`` reads them."""
    _ensure_tails(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        _append_tails(batch, out, batch_id, n)

    return _run(_source(spark, source, READINGS_DDL, files_per_trigger).writeStream.foreachBatch(process), checkpoint)


def current_run_tails(spark: SparkSession, out: str, n: int = FIT.records) -> DataFrame:
    """The last ``n`` clean records of every run; ``n`` must not exceed what the stream keeps."""
    return clean_tail_per_run(tables.read_table(spark, out, _schema(TAILS_DDL)).drop(tables.BATCH, "trial_bucket"), n)


# ---- landing folder of raw logs -----------------------------------------------------

FILES_DDL = "file_path string"


def _new_files(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    seen = tables.read_table(batch.sparkSession, ledger, _schema(FILES_DDL), before=batch_id)
    return batch.dropDuplicates(["file_path"]).join(seen.select("file_path"), "file_path", "left_anti")


def stream_runs_table(
    spark: SparkSession, source: str, trials: DataFrame, out: str, checkpoint: str, files_per_trigger: int | None = None
):
    """Append the last nine records of every newly landed run log to the runs table.

    A ledger of loaded paths makes a path that lands again add nothing.  Logs of trials that are not
    configured stay out of it, so they load if they land again once their trial is.
    """
    tables.ensure_table(spark, out, _schema(RUNS_DDL))
    ledger = out.rstrip("/") + "_files"
    tables.ensure_table(spark, ledger, _schema(FILES_DDL))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(batch, ledger, batch_id)
        known = run_keys(fresh.select("file_path")).join(trials.select("trial_id"), "trial_id", "left_semi")
        tables.write_batch(runs_table_from_files(fresh, trials), out, batch_id)
        tables.write_batch(known.select("file_path"), ledger, batch_id)

    return _run(_source(spark, source, LOG_FILES_DDL, files_per_trigger).writeStream.foreachBatch(process), checkpoint)


def current_runs_table(spark: SparkSession, out: str) -> DataFrame:
    return tables.read_table(spark, out, _schema(RUNS_DDL)).drop(tables.BATCH)


def stream_step_response(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None):
    """Append the 90%-rise record of every newly landed step-response log."""
    tables.ensure_table(spark, out, _schema(STEP_DDL))
    ledger = out.rstrip("/") + "_files"
    tables.ensure_table(spark, ledger, _schema(FILES_DDL))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(batch, ledger, batch_id)
        tables.write_batch(step_response_from_files(fresh), out, batch_id)
        tables.write_batch(fresh.select("file_path"), ledger, batch_id)

    return _run(_source(spark, source, LOG_FILES_DDL, files_per_trigger).writeStream.foreachBatch(process), checkpoint)


def current_step_response(spark: SparkSession, out: str) -> DataFrame:
    return tables.read_table(spark, out, _schema(STEP_DDL)).drop(tables.BATCH)


# ---- incremental results ------------------------------------------------------------


def _bucket() -> Column:
    return F.pmod(F.xxhash64("trial_id"), F.lit(TRIAL_BUCKETS))


def stream_results(
    spark: SparkSession,
    source: str,
    trials: DataFrame,
    rod_sensors: DataFrame,
    coupons: DataFrame,
    conductivity: DataFrame,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
):
    """Keep the results table at ``out`` current, recomputing only the trials that new records touch.

    The results of a run depend on the tails of its trial's runs alone: repair never crosses a trial, and
    the superheat uses the trial's mean water temperature.  Each batch therefore adds its tails to a store,
    recomputes the touched trials from their stored tails, and replaces their partitions of the results
    table; the partitions of other trials are not read or written.  ``out`` always holds one row per run,
    in Parquet files under ``trial=<trial_id>``, for any reader.  A batch that is replayed after a failure
    stores and replaces the same rows again.
    """
    store = out.rstrip("/") + "_tails"
    _ensure_tails(spark, store)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _append_tails(batch, store, batch_id, FIT.records)
        touched = batch.select("trial_id").distinct()
        # Buckets touched by this batch: at most TRIAL_BUCKETS values.
        buckets = [r[0] for r in touched.select(_bucket().alias("b")).distinct().collect()]
        stored = tables.read_table(session, store, _schema(TAILS_DDL), before=batch_id + 1).filter(F.col("trial_bucket").isin(buckets))
        tails = clean_tail_per_run(stored.drop("trial_bucket", tables.BATCH).join(touched, "trial_id", "left_semi"))
        # Stored for this batch only, and released once it is written.
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return kept[-1]

        summary = run_summary(add_record_properties(repair_forward_fill(keep(tails), scope=["trial_id"]), conductivity))
        results = assemble_results(summary, trials, rod_sensors, coupons, keep=keep)
        tables.replace_partitions(results.withColumn("trial", F.col("trial_id")), out, "trial")
        for df in kept:
            df.unpersist()

    return _run(_source(spark, source, READINGS_DDL, files_per_trigger).writeStream.foreachBatch(process), checkpoint)


def current_results(spark: SparkSession, out: str) -> DataFrame:
    """The results table with its declared columns, also before its first row."""
    return spark.read.schema(_schema(RESULTS_DDL)).parquet(out).select(*[c for c, _ in RESULT_COLUMNS])
