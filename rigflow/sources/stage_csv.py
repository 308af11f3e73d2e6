"""Typed CSV stage tables for other tools: write with a header, read back by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


#: How text survives a round trip: outer spaces stay, quotes are doubled, a null is an empty field and an empty text is "".
LOSSLESS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n"}

#: What the reader takes an empty field for; an empty text in quotes stays one.
_NO_FIELD = "\0"


def write_stage_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV: one header row of column names, nulls as empty fields,
    timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff`` and doubles in their shortest exact form."""
    (
        df.write.mode(mode)
        .options(**LOSSLESS, nullValue="", emptyValue='""')
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_stage_csv(spark: SparkSession, path: str, declared: list[tuple[str, str]]) -> DataFrame:
    """Read a stage CSV binding columns by header name, typed by ``declared``.

    Fields are read as text under the names in the header row and selected by
    name before the cast, so a reordered file cannot shift values; a declared
    column missing from the header is an error.
    """
    raw = spark.read.options(**LOSSLESS, nullValue=_NO_FIELD, emptyValue="", multiLine=True).option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c, _ in declared if c not in raw.columns]
    if missing:
        raise ValueError(f"stage table at {path} lacks columns: {', '.join(missing)}")
    return raw.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in declared])
