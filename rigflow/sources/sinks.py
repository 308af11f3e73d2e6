"""Report sinks: the metrics document and the two-header results export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.sources.stage_csv import LOSSLESS
from rigflow.spec import DISPLAY_NAMES, PLOT_ROLES, RESULT_COLUMNS, UNITS

EXPORT_KEYS = ["trial_id", "run_start", "run_id"]


def write_metrics_json(doc: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single-row ``json`` column as a text file (one document)."""
    doc.select("json").coalesce(1).write.mode(mode).text(path)


def escape_label(label):
    """Super- and subscripts in the desktop plotting tool's escape syntax.

    ``^x`` becomes ``\\+(x)`` and then ``_x`` becomes ``\\-(x)``, each taking the
    rest of the label greedily.
    """
    sup = F.regexp_replace(label, r"\^(.*)", r"\\+($1)")
    return F.regexp_replace(sup, r"_(.*)", r"\\-($1)")


def plot_roles(columns: list[str]) -> str:
    """One plot-role letter per exported column: X, Y, error bars E and M, N for the rest."""
    return "".join(PLOT_ROLES.get(c, "N") for c in columns)


def results_export(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Results as text under two header rows: display labels, then units, both escaped.

    ``section`` is 0 for the label row, 1 for the units row and 2 for data;
    with the run keys it gives the row order the writer sorts by.
    """
    columns = columns or [c for c, _ in RESULT_COLUMNS]
    spark = results.sparkSession
    labels = [DISPLAY_NAMES.get(c, c) for c in columns]
    units = [UNITS.get(c, "") for c in columns]
    header = spark.createDataFrame([(0, *labels), (1, *units)], ["section", *columns])
    header = header.select("section", *[escape_label(F.col(c)).alias(c) for c in columns])
    header = header.select(
        "section",
        *[F.lit(None).cast(t).alias(f"__key_{k}") for k, t in [("trial_id", "bigint"), ("run_start", "timestamp_ntz"), ("run_id", "bigint")]],
        *columns,
    )
    text = {c: F.col(c).cast("string") for c in columns}
    if "run_start" in columns:
        text["run_start"] = F.date_format("run_start", "yyyy-MM-dd HH:mm:ss")
    data = results.select(
        F.lit(2).alias("section"),
        *[F.col(k).alias(f"__key_{k}") for k in EXPORT_KEYS],
        *[text[c].alias(c) for c in columns],
    )
    return header.unionByName(data)


def write_export(export: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the export as headerless CSV in row order (labels, units, then runs by key),
    and its plot-role letters to ``<path>_plot_roles``."""
    keys = [f"__key_{k}" for k in EXPORT_KEYS]
    ordered = export.orderBy("section", *keys).drop("section", *keys)
    ordered.write.mode(mode).options(**LOSSLESS, nullValue="", emptyValue='""').option("header", False).csv(path)
    roles = export.sparkSession.createDataFrame([(plot_roles(ordered.columns),)], "value string")
    roles.coalesce(1).write.mode(mode).text(path.rstrip("/") + "_plot_roles")
