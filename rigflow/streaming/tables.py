"""Tables that a replayed micro-batch leaves right: one folder per batch, or partitions replaced whole.

In append-only tables every micro-batch writes ``<table>/batch_id=<n>/`` in overwrite mode.  A batch
replayed after a failure or restart rewrites exactly its own folder, so each
batch is applied once; readers filter on ``batch_id`` to see the table as of an
earlier batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create the table with an empty placeholder batch unless it already exists."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"{BATCH}=-1"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) the rows of one micro-batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def read_table(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of the table, or of batches before ``before``, with their ``batch_id``."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``column`` that ``df`` has rows of; the others stay as they are.

    The new files are written in full before any old ones go.  Rebalancing keeps a partition in few files,
    but splits one with very many rows among tasks.
    """
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
