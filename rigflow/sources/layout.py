"""Storage layout for large installations: logged records bucketed by run.

Deduplication, tails, run aggregates and step levels all group by run.  With
``readings`` saved as a catalog table bucketed (and sorted) by run_id, Spark
knows the rows of a run share a bucket, and those steps run inside the scan's
tasks with no shuffle of records at all.  The other tables are small or keyed
differently and are saved unbucketed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.session import read_table

TABLES = ["readings", "trials", "rod_sensors", "coupons", "conductivity", "log_files", "papers", "figures"]


def save_bucketed_readings(readings: DataFrame, table: str, buckets: int, path: str | None = None) -> None:
    """Save ``readings`` as catalog table ``table``, bucketed and sorted by run_id (and line_no)."""
    writer = readings.write.mode("overwrite").bucketBy(buckets, "run_id").sortBy("run_id", "line_no").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def save_layout(spark: SparkSession, base_dir: str, database: str, buckets: int, location: str | None = None) -> str:
    """Copy the tables of ``base_dir`` into catalog ``database``, readings bucketed by run.

    Returns the ``catalog:<database>`` reference that every query accepts in
    place of a folder.  ``location`` places the table files on shared storage.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        df = read_table(spark, base_dir, name)
        path = f"{location.rstrip('/')}/{name}" if location else None
        if name == "readings":
            save_bucketed_readings(df, f"{database}.{name}", buckets, path)
        else:
            writer = df.write.mode("overwrite").format("parquet")
            if path:
                writer = writer.option("path", path)
            writer.saveAsTable(f"{database}.{name}")
    return f"catalog:{database}"
