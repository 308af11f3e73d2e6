"""Places where patterns match in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: bigint, end: bigint, value: string, before: string>"
#: Characters before a match that are kept with it.
CONTEXT = 40


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches in order: kind, start and end (characters), value and the text just before.

    The text between two matches tells how far apart they are.  The pattern must not match an empty
    string.  A null text has no matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda before, value: F.struct(before.alias("before"), value.alias("value"))) 
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["before"])
        end = begin + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["before"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matched = F.filter(parts, lambda part: part["value"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, start, add, lambda done: done["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def join_spans(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """`kind:start:end` of all spans, comma-joined, by start and then kind as listed, or the other way round."""
    rank = lambda span: F.array_position(F.array(*map(F.lit, kinds)), span["kind"])
    keys = (lambda span: (span["start"], rank(span))) if by_start else (lambda span: (rank(span), span["start"]))
    line = lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(*[key.alias(name) for key, name in zip(keys(span), ("first", "second"))], line(span).alias("line"))))
    return F.concat_ws(",", F.transform(ordered, lambda span: span["line"]))


def overlaps(spans: Column, other: Column) -> Column:
    """Whether a span shares a character with any of some spans."""
    return F.exists(spans, lambda span: (span["start"] < other["end"]) & (other["start"] < span["end"]))
