"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rigflow.spec import MEASURES, READINGS_SCHEMA

READINGS_DDL = ", ".join(f"`{c}` {t}" for c, t in READINGS_SCHEMA)
T0 = dt.datetime(2021, 5, 1, 10, 0, 0)


def reading(run_id, line_no, trial_id=1, run_start=T0, time="auto", ingested_at=None, **values):
    """One logged record; measures default to in-range values, ``time`` to 2.4 s steps."""
    base = {m: 100.0 for m in MEASURES}
    base.update({"T_w1": 98.0, "T_w2": 98.0, "T_w3": 98.0, "P": 13.0})
    base.update(values)
    if time == "auto":
        time = run_start + dt.timedelta(seconds=2.4 * line_no)
    return (
        run_id,
        trial_id,
        run_start,
        line_no,
        time,
        *[base[m] for m in MEASURES],
        ingested_at or run_start + dt.timedelta(hours=1),
    )


def readings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, READINGS_DDL)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
