"""Raw sensor logs held as whole-file text: parsing by header name, and keys from paths.

A table of logs holds one whole file per row.  ``read_logs`` turns each row's
text into an array of typed records where it lies; what a query keeps of them
(a tail, the record of a step) is chosen within the row, and only that is
shuffled, to drop copies of a file.  Logs in a folder are scanned line by line
instead (``sources.folders``), so that one log may be split among tasks.

Every target column is bound by the position of its header *text* in that
file's own header line.  Reordered, missing and extra columns therefore cannot
swap values, which a multi-file CSV scan binding by position would do silently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.spec import LOG_HEADERS, MEASURES

RUN_PATH = r"^curves/trial-(\d+)/(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})\.csv$"
STEP_PATH_PREFIX = "benchmarks/"


def stamp_to_timestamp(date: Column, hh: Column, mm: Column, ss: Column) -> Column:
    """A zone-less timestamp from the parts of a ``yyyy-MM-ddTHH-mm-ss`` stamp; null if invalid."""
    text = F.concat(date, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)
    return text.try_cast("timestamp_ntz")


def typed_record(fields: Column, position: Callable[[str], Column], line_no: Column) -> Column:
    """The record of one line from its ``fields``, given the 1-based position of each declared column (0 if absent)."""

    def field(column: str) -> Column:
        return F.trim(F.when(position(column) > 0, F.try_element_at(fields, position(column))))

    values = {m: field(m).try_cast("double") for m in MEASURES}
    return F.struct(
        line_no.cast("int").alias("line_no"), field("time").try_cast("timestamp_ntz").alias("time"),
        *[F.when(~F.isnan(value), value).alias(m) for m, value in values.items()],
    )


def read_logs(files: DataFrame, keep: list[str] = ["file_path"], headers: dict[str, str] = LOG_HEADERS) -> DataFrame:
    """``keep`` columns and ``records``, the typed records of each file in file order; no row is shuffled.

    A record has ``line_no`` (1-based among data lines), ``time`` and the twelve measures.  LF and CRLF line
    ends are accepted, empty fields and ``nan`` are null, and records without a time or without any measure
    are left out.
    """
    lines = F.split(F.regexp_replace(F.regexp_replace("content", "\r\n", "\n"), "\n\\z", ""), "\n", -1)
    header = F.split(F.rtrim(F.substring_index("content", "\n", 1), F.lit("\r")), ",", -1)
    positions = [F.array_position(header, F.lit(h)).cast("int").alias(c) for h, c in headers.items()]

    def used(record: Column) -> Column:
        return record["time"].isNotNull() & F.coalesce(*[record[m] for m in MEASURES]).isNotNull()

    def records(file: Column) -> Column:
        fields = F.transform(file["lines"], lambda line: F.split(line, ",", -1))
        read = F.transform(F.slice(fields, 2, F.greatest(F.size(file["lines"]) - 1, F.lit(0))), lambda line, i: typed_record(line, lambda c: file[c], i + 1))
        return F.filter(read, used)

    # The file is bound as a lambda's argument: lines and positions named by a projection could be put back
    # into the expression by the planner, which would split the text again for every field.
    return files.select(*keep, F.transform(F.array(F.struct(lines.alias("lines"), *positions)), records)[0].alias("records"))


def parse_logs(files: DataFrame, headers: dict[str, str] = LOG_HEADERS, keep: list[str] = ["file_path"], last: int | None = None) -> DataFrame:
    """The records of ``read_logs``, or the ``last`` ones of each file, as rows; a path listed twice counts once."""
    read = read_logs(files, keep, headers)
    if last is not None:
        read = read.withColumn("records", F.slice("records", F.greatest(F.size("records") - last, F.lit(0)) + 1, last))
    # The outer form, because the planner guards the inner one by a filter that would parse every file again.
    rows = read.select(*keep, F.inline_outer("records")).filter("line_no is not null")
    return rows.dropDuplicates(["file_path", "line_no"])


def run_keys(files: DataFrame) -> DataFrame:
    """Trial id, date folder and run stamp of run-log paths; other paths give no row."""
    path = F.col("file_path")
    matched = files.filter(path.rlike(RUN_PATH))

    def part(i: int) -> Column:
        return F.regexp_extract(path, RUN_PATH, i)

    return matched.select(
        "*",
        part(1).try_cast("bigint").alias("trial_id"),
        part(2).try_cast("date").alias("folder_date"),
        stamp_to_timestamp(part(3), part(4), part(5), part(6)).alias("run"),
    )


def is_step_log(path: str = "file_path") -> Column:
    return F.col(path).startswith(STEP_PATH_PREFIX)


def header_bindings(files: DataFrame, headers: dict[str, str] = LOG_HEADERS) -> DataFrame:
    """How each file's raw headers bind to columns: one row per header field.

    ``column`` is the declared column the header text names, or null for a
    header that is ignored; ``position`` is 1-based.
    """
    mapping = F.create_map(*[v for h, c in headers.items() for v in (F.lit(h), F.lit(c))])
    first_line = F.rtrim(F.substring_index("content", "\n", 1), F.lit("\r"))
    fields = files.select("file_path", first_line.alias("line")).distinct().select("file_path", F.posexplode(F.split("line", ",", -1)).alias("position", "header"))
    return fields.select(
        "file_path",
        (F.col("position") + 1).cast("int").alias("position"),
        "header",
        F.try_element_at(mapping, F.col("header")).alias("column"),
    )
