"""Digitized literature curves: digitizer projects, paper and figure metadata, and the points table.

Folders are rows: ``papers`` (paper_dir, meta_toml) and ``figures``
(paper_dir, fig_dir, meta_toml, project_json).  Folder names holding a dot are
hidden folders (checkpoints, backups) and are skipped where only visible
folders count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from rigflow.session import ship_code

PROJECT_SCHEMA = StructType(
    [
        StructField(
            "datasetColl",
            ArrayType(
                StructType(
                    [
                        StructField("name", StringType()),
                        StructField(
                            "data",
                            ArrayType(
                                StructType(
                                    [
                                        StructField("x", DoubleType()),
                                        StructField("y", DoubleType()),
                                        StructField("value", ArrayType(DoubleType())),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)
PAPER_KEYS = ["year", "authors", "paper"]
FIGURE_KEYS = ["fig"]
DELTA_T = "ΔT"
HEAT_FLUX = "q''"


def is_visible(name: Column) -> Column:
    return ~name.contains(".")


def digitized_points(figures: DataFrame) -> DataFrame:
    """One row per calibrated point of each dataset of each figure's digitizer project.

    ``x`` and ``y`` are the calibrated values (superheat and heat flux), not
    pixel positions.  When a dataset name repeats in one figure only its last
    entry counts; a dataset without points gives no rows.  Everything happens
    within the figure's row: no shuffle.
    """
    parsed = figures.select("paper_dir", "fig_dir", F.from_json("project_json", PROJECT_SCHEMA).alias("__p"))
    coll = F.col("__p.datasetColl")
    # Keep an entry only if no later entry of the same figure has the same name.
    last_only = F.filter(
        coll,
        lambda e, i: ~F.exists(
            F.slice(coll, i + 2, F.size(coll) - i - 1),
            lambda later: later["name"].eqNullSafe(e["name"]),
        ),
    )
    entries = parsed.select("paper_dir", "fig_dir", F.explode(last_only).alias("__e"))
    points = entries.select(
        "paper_dir", "fig_dir", F.col("__e.name").alias("dataset"), F.posexplode("__e.data").alias("point", "__d")
    )
    return points.select(
        "paper_dir",
        "fig_dir",
        "dataset",
        F.col("point").cast("int"),
        F.try_element_at(F.col("__d.value"), F.lit(1)).alias("x"),
        F.try_element_at(F.col("__d.value"), F.lit(2)).alias("y"),
    )


def _toml_parser(keys: list[str]):
    def parse(texts: pd.Series) -> pd.DataFrame:
        import tomllib

        rows = []
        for text in texts:
            try:
                doc = tomllib.loads(text) if text is not None else {}
            except tomllib.TOMLDecodeError:
                doc = {}
            rows.append({k: (None if doc.get(k) is None else str(doc.get(k))) for k in keys})
        return pd.DataFrame(rows, columns=keys)

    return parse


def toml_fields(text: Column, keys: list[str]) -> Column:
    """A struct of the string values of ``keys`` in a TOML document (escapes resolved)."""
    ship_code()
    schema = ", ".join(f"`{k}` string" for k in keys)
    udf = F.pandas_udf(_toml_parser(keys), f"struct<{schema}>")
    return udf(text)


def sidecar_metadata(papers: DataFrame, figures: DataFrame) -> DataFrame:
    """Paper and figure metadata of every visible figure folder of a visible paper folder."""
    paper_meta = papers.filter(is_visible(F.col("paper_dir"))).select(
        "paper_dir", toml_fields(F.col("meta_toml"), PAPER_KEYS).alias("__m")
    ).select("paper_dir", *[F.col(f"__m.{k}").alias(k) for k in PAPER_KEYS])
    fig_meta = figures.filter(is_visible(F.col("fig_dir")) & is_visible(F.col("paper_dir"))).select(
        "paper_dir", "fig_dir", toml_fields(F.col("meta_toml"), FIGURE_KEYS).alias("__f")
    ).select("paper_dir", "fig_dir", F.col("__f.fig").alias("fig"))
    return fig_meta.join(paper_meta, "paper_dir").select("paper_dir", "fig_dir", *PAPER_KEYS, "fig")


def literature_table(papers: DataFrame, figures: DataFrame) -> DataFrame:
    """Points of visible figures with their paper and figure attributes, ordered for output.

    Columns: year, authors, paper, fig, dataset, ΔT, q''; ordered by paper
    folder, figure folder, dataset, ΔT and q''.
    """
    meta = sidecar_metadata(papers, figures)
    points = digitized_points(figures.filter(is_visible(F.col("fig_dir")) & is_visible(F.col("paper_dir"))))
    joined = points.join(meta, ["paper_dir", "fig_dir"])
    return joined.orderBy("paper_dir", "fig_dir", "dataset", "x", "y").select(
        *PAPER_KEYS, "fig", "dataset", F.col("x").alias(DELTA_T), F.col("y").alias(HEAT_FLUX)
    )
