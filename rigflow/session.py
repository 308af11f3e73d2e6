"""Session, table and scratch-folder helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def build_session(
    master: str | None = None,
    app_name: str = "rigflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; timestamps are zone-less, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``: ``<base_dir>/<name>.parquet``, or ``<db>.<name>`` when ``base_dir`` is ``catalog:<db>``.

    Catalog tables keep their bucketing, so a ``readings`` table bucketed by
    run_id (``sources.layout``) lets the per-run steps run without a shuffle.
    """
    if base_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{base_dir[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session.  Only a local-mode session without one gets a
    fresh folder of its own; a cluster must configure ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="rigflow-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


_SHIPPED = False


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Arrow and pandas functions defined here then run on executors even when
    the package is not installed there.
    """
    global _SHIPPED
    if not _SHIPPED:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules["rigflow"])
        _SHIPPED = True


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Later steps that use the rows several times read them back instead of
    recomputing their lineage, and a lost executor costs a re-read rather
    than a recomputation.  Writing a table computes the rows once (an RDD
    checkpoint would compute them a second time to save them).  Use it for
    small, reused intermediates such as the one-row-per-run results.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
