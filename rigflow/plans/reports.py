"""Fit-quality reports and exports built on the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import reports as ops
from rigflow.plans import rig
from rigflow.session import materialize
from rigflow.sources.sinks import results_export as export_rows


def boiling_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The results table, written once to the checkpoint folder: each report reads it several times."""
    return materialize(rig.boiling_curve(spark, base_dir))


def fit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.fit_metrics(boiling_curve(spark, base_dir))


def sink_metrics_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.metrics_json(fit_metrics(spark, base_dir))


def fit_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.fit_error_summary(boiling_curve(spark, base_dir))


def fit_error_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.fit_error_median_approx(boiling_curve(spark, base_dir))


def error_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.error_histogram(boiling_curve(spark, base_dir))


def error_scatter_extents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.error_scatter_extents(boiling_curve(spark, base_dir))


def error_scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.error_scatter_points(boiling_curve(spark, base_dir))


def results_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_rows(boiling_curve(spark, base_dir))


def fit_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of results whose surface-temperature error is missing, NaN or infinite."""
    return ops.fit_failure_rate(boiling_curve(spark, base_dir))


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the CSV files written at ``path``, with their file and line position.

    A large file is read in several blocks: a line's position is its place in the block after all
    lines of the blocks before it.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    text = spark.read.option("lineSep", "\n").text(path)
    block = F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = materialize(text.select(*block, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "written-lines")
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    position = (F.col("before") + F.col("place") - F.col("first")).cast("int").alias("line_index")
    return lines.join(F.broadcast(begins), ["file", "block"]).select("file", position, "line").orderBy("file", "line_index")


def export_units_header(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the two-header export as CSV and return the written lines (labels, units, then runs)."""
    from rigflow.session import scratch_path
    from rigflow.sources.sinks import write_export

    path = out_dir or scratch_path(spark, "results-export")
    write_export(export_rows(boiling_curve(spark, base_dir)), path)
    return _written_lines(spark, path)


def sink_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the results table, by run, as CSV files with a header each (nulls empty, microsecond timestamps) and return the written lines."""
    from rigflow.session import scratch_path
    from rigflow.sources.stage_csv import write_stage_csv

    path = out_dir or scratch_path(spark, "results-csv")
    write_stage_csv(boiling_curve(spark, base_dir).orderBy("trial_id", "run_start", "run_id"), path)
    return _written_lines(spark, path)


def scan_typed_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the results table as CSV, then scan it back by header name with the declared result types."""
    from rigflow.session import scratch_path
    from rigflow.sources.stage_csv import read_stage_csv, write_stage_csv
    from rigflow.spec import RESULT_COLUMNS

    path = out_dir or scratch_path(spark, "results-csv")
    write_stage_csv(boiling_curve(spark, base_dir), path)
    return read_stage_csv(spark, path, RESULT_COLUMNS)
