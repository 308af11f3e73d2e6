"""Read raw files from folders on shared storage into the row layouts the jobs take.

``scan_log_folder`` scans a landing folder of CSV logs line by line, so that a
log of any size is split among tasks.  ``literature_folder`` turns a tree of
``<paper>/paper.toml``, ``<paper>/<fig>/fig.toml`` and
``<paper>/<fig>/wpd_project.json`` into the ``papers`` and ``figures`` rows;
these small files are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.session import materialize
from rigflow.sources.logs import typed_record
from rigflow.spec import LOG_HEADERS, MEASURES


def _whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    df = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(folder, wholetext=True)
    return df.select(_relative_path(folder).alias("file_path"), F.col("value").alias("content"))


def _relative_path(folder: str) -> Column:
    """The part of a file's path after the folder; paths come back as URIs, with some characters encoded."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"^.*?" + _escape(folder.strip("/")) + r"/(.*)$", 1)


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def scan_log_folder(spark: SparkSession, folder: str, headers: dict[str, str] = LOG_HEADERS) -> DataFrame:
    """Typed records of every ``*.csv`` under ``folder``: ``file_path`` within it, and the columns of ``parse_logs``.

    Two scans, neither of which shuffles a line.  The first finds, for every part of a file that one task
    reads, how many lines it has, and each file's header.  The second parses every line by its file's header and
    numbers it from its place in the part and the lines of earlier parts.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder).select(
        _relative_path(folder).alias("file_path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    fields = F.split("value", ",", -1)
    # Of each part only its first line is kept; the header is that of the file's first part.
    parts = lines.groupBy("file_path", "part").agg(F.min("place").alias("start"), F.count("*").alias("n"), F.min_by("value", "place").alias("value"))
    file = Window.partitionBy("file_path").orderBy("part")
    header = F.split(F.first("value").over(file), ",", -1)
    layout = parts.select(
        "file_path", "part", (F.col("start") - F.coalesce(F.sum("n").over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("start"),
        *[F.array_position(header, F.lit(text)).cast("int").alias(f"__{column}") for text, column in headers.items()],
    )
    # Stored, so that the planner knows its size: it is sent to every task if small, and joined by file otherwise.
    placed = lines.join(materialize(layout, "log-layouts"), ["file_path", "part"]).filter(F.col("place") > F.col("start"))
    record = typed_record(fields, lambda column: F.col(f"__{column}"), F.col("place") - F.col("start"))
    records = placed.select("file_path", record.alias("record")).select("file_path", "record.*")
    return records.filter(F.col("time").isNotNull() & F.coalesce(*MEASURES).isNotNull())


def literature_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``papers`` (paper_dir, meta_toml) and ``figures`` (paper_dir, fig_dir, meta_toml, project_json) rows."""
    tomls = _whole_files(spark, folder, "*.toml")
    projects = _whole_files(spark, folder, "wpd_project.json")
    papers = tomls.filter(F.col("file_path").rlike(r"^[^/]+/paper\.toml$")).select(
        F.regexp_extract("file_path", r"^([^/]+)/", 1).alias("paper_dir"), F.col("content").alias("meta_toml")
    )
    fig_meta = tomls.filter(F.col("file_path").rlike(r"^[^/]+/[^/]+/fig\.toml$")).select(
        F.regexp_extract("file_path", r"^([^/]+)/([^/]+)/", 1).alias("paper_dir"),
        F.regexp_extract("file_path", r"^([^/]+)/([^/]+)/", 2).alias("fig_dir"),
        F.col("content").alias("meta_toml"),
    )
    proj = projects.filter(F.col("file_path").rlike(r"^[^/]+/[^/]+/wpd_project\.json$")).select(
        F.regexp_extract("file_path", r"^([^/]+)/([^/]+)/", 1).alias("paper_dir"),
        F.regexp_extract("file_path", r"^([^/]+)/([^/]+)/", 2).alias("fig_dir"),
        F.col("content").alias("project_json"),
    )
    return papers, fig_meta.join(proj, ["paper_dir", "fig_dir"])
