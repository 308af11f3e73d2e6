"""Validation and ingest-health reports over the logged records and trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import quality as ops
from rigflow.plans.rig import clean_records
from rigflow.session import read_table


def validate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.validate_table(read_table(spark, base_dir, "readings"))


def validate_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.validate_ranges(clean_records(spark, base_dir))


def validate_trial_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.validate_trial_keys(read_table(spark, base_dir, "trials"), read_table(spark, base_dir, "readings"))


def range_violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.range_violation_report(clean_records(spark, base_dir))


def ingest_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ingest_quality_report(read_table(spark, base_dir, "readings"), read_table(spark, base_dir, "trials"))
