"""Jobs over the digitized literature folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rigflow.plans.rig import boiling_curve
from rigflow.session import read_table
from rigflow.sources.literature import DELTA_T, HEAT_FLUX, digitized_points, is_visible, literature_table as points_table, sidecar_metadata


def scan_digitized_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return digitized_points(read_table(spark, base_dir, "figures"))


def scan_sidecar_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return sidecar_metadata(read_table(spark, base_dir, "papers"), read_table(spark, base_dir, "figures"))


def literature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_table(read_table(spark, base_dir, "papers"), read_table(spark, base_dir, "figures"))


def boiling_curve_with_literature(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rig's boiling curve stacked with literature points: source, series, DT, q."""
    rig = boiling_curve(spark, base_dir).filter(F.col("DT").isNotNull() & F.col("q_s").isNotNull()).select(
        F.lit("rig").alias("source"), F.col("trial_id").cast("string").alias("series"), "DT", F.col("q_s").alias("q")
    )
    lit = literature_table(spark, base_dir).select(
        F.lit("literature").alias("source"),
        F.concat("paper", F.lit(" / "), "fig", F.lit(" / "), "dataset").alias("series"),
        F.col(f"`{DELTA_T}`").alias("DT"),
        F.col(f"`{HEAT_FLUX}`").alias("q"),
    )
    return rig.unionByName(lit)


def attach_paper_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point of a visible figure with its folder keys and its paper and figure attributes."""
    figures = read_table(spark, base_dir, "figures")
    visible = figures.filter(is_visible(F.col("fig_dir")) & is_visible(F.col("paper_dir")))
    meta = sidecar_metadata(read_table(spark, base_dir, "papers"), figures)
    return digitized_points(visible).join(meta, ["paper_dir", "fig_dir"])


def order_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points with their position along each curve (paper, figure, dataset), ordered by ΔT then q''."""
    points = attach_paper_metadata(spark, base_dir)
    w = Window.partitionBy("paper_dir", "fig_dir", "dataset").orderBy("x", "y", "point")
    return points.withColumn("curve_order", F.row_number().over(w)).select(
        "paper_dir", "fig_dir", "dataset", "curve_order", F.col("x").alias(DELTA_T), F.col("y").alias(HEAT_FLUX), "point"
    )
