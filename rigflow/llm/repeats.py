"""Remove byte strings of a given length that occur more than once anywhere in a corpus.

Windows of that length are grouped by fingerprints of 64 bits; nothing is sorted.  Each grouping has a
finer key (a digit) than the one before, windows that are alone go no further, and the groups of two or
more after the last one are the repeated strings.  Neighbouring windows are grouped together for as long
as possible:

1. The first digit is a fingerprint of half the length, taken at the window's anchor: the place within
   it where that fingerprint is smallest.  About a hundred neighbours share it.
2. The second digit is a fingerprint of what the windows of up to sixteen neighbours (a block) have in
   common.  Blocks are counted from the anchor, so equal windows lie at the same place of their blocks.
3. The last digits are the few bytes before and after that common part.  Where blocks agree in all of
   them, all their windows are repeated.  Only the others, at the ends of repeated passages, are taken
   apart into single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.texts import map_texts
from rigflow.session import materialize

#: Bytes of a string that may not be repeated.
REPEAT_BYTES = 400
#: Neighbouring windows that are compared as one.
BLOCK_WINDOWS = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


class Fingerprints:
    """Fingerprints of all strings of one length in a text, from sums over its bytes (modulo 2^64)."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        size = len(text) + 1
        if len(self.powers) < size:
            with np.errstate(over="ignore"):
                for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                    setattr(Fingerprints, name, np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * size, base, np.uint64)])))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(_LETTERS[np.frombuffer(text, np.uint8)] * self.powers[: size - 1], out=self.sums[1:])

    def of_length(self, length: int) -> np.ndarray:
        codes = (self.sums[length:] - self.sums[:-length]) * self.inverses[: len(self.sums) - length]
        codes ^= codes >> np.uint64(32)
        codes *= np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
        return codes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values, by running minima from both ends of blocks."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def find_anchors(prints: Fingerprints, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every suffix that is long enough, and the first digits by anchor.

    Of equally small fingerprints the first one counts; the upper halves decide.
    """
    half = prints.of_length(length // 2)
    ranked = half >> np.uint64(32) << np.uint64(32) | np.arange(len(half), dtype=np.uint64)
    return (_smallest(ranked, length - length // 2 + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64), half


def _describe(length: int):
    def row(text: str) -> tuple:
        data = text.encode()
        anchors, half = find_anchors(Fingerprints(data), length)
        digits, places = np.unique(half[np.unique(anchors)].view(np.int64), return_counts=True)
        return len(data), hashlib.sha256(data).digest(), [{"digit": digit, "places": count} for digit, count in zip(digits.tolist(), places.tolist())]

    return row


def find_blocks(data: bytes, wanted: np.ndarray, length: int) -> tuple[list[tuple], list[tuple]]:
    """Blocks of windows whose first digit is among some sorted ones: first window, common part, bytes before and after it, places.

    Equal blocks of one text are one row, with the number of their places; the spans of all but the
    first place come second.
    """
    prints = Fingerprints(data)
    anchors, half = find_anchors(prints, length)
    digits = half[anchors]
    starts = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, digits), len(wanted) - 1)] == digits)
    windows = block_windows(length)
    starts = np.unique(starts - (starts - anchors[starts]) % windows)
    margin = windows - 1
    common = prints.of_length(length - margin)[starts + margin].view(np.int64)
    found: dict[tuple, list[int]] = {}
    for start, core in zip(starts.tolist(), common.tolist()):
        found.setdefault((core, data[max(0, start) : start + margin], data[start + length : start + length + margin]), []).append(start)
    rows = [(places[0], *digits, len(places)) for digits, places in found.items()]
    known = [(start + margin - len(before), start + length + len(after)) for (_, before, after), places in found.items() for start in places[1:]]
    return rows, known


def block_windows(length: int) -> int:
    return max(1, min(BLOCK_WINDOWS, length // 2))


def merge_spans(column: pd.Series) -> pd.Series:
    """Overlapping and touching spans joined, in order."""

    def merge(spans) -> list[dict]:
        merged: list[dict] = []
        for start, end in sorted((span["start"], span["end"]) for span in spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(end, merged[-1]["end"])
            else:
                merged.append({"start": start, "end": end})
        return merged

    return column.map(merge)


def find_repeats(documents: DataFrame, length: int = REPEAT_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`spans` of bytes (from, to) of each text that lie in a string of `length` bytes that also starts elsewhere.

    Elsewhere is any other place in any text, the same text included; spans are merged and in order.
    Columns: the id and spans; texts without repeated strings have no row.  Ids must be distinct.
    """
    texts = documents.select(F.col(id_column).alias("node"), F.col(text_column).alias("text")).filter(F.octet_length("text") >= length)
    described = materialize(map_texts(texts, "node", "text", lambda: _describe(length), "size long, whole binary, digits array<struct<digit: bigint, places: bigint>>"), "digits")
    # Equal texts are repeated as a whole; one of them stands for all in the search.
    classes = materialize(described.groupBy("whole").agg(F.min("node").alias("node"), F.count("*").alias("copies")), "classes")

    digits = described.join(classes.select("node"), "node", "left_semi").select("node", F.inline("digits"))
    shared = digits.groupBy("digit").agg(F.sum("places").alias("places")).filter("places > 1").select("digit")
    open_ = digits.join(shared, "digit", "left_semi").groupBy("node").agg(F.collect_list("digit").alias("open"))
    kind = texts.schema["node"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text, wanted in zip(batch.column(0), batch.column(1), batch.column(2)):
                rows, known = find_blocks(text.as_py().encode(), np.sort(wanted.values.to_numpy().view(np.uint64)), length)
                spans = [{"start": start, "end": end} for start, end in known]
                first, core, before, after, places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([node.as_py()] * len(rows), batch.column(0).type), pa.array(first, pa.int64()), pa.array(core, pa.int64()),
                        pa.array(before, pa.binary()), pa.array(after, pa.binary()), pa.array(places, pa.int64()),
                        pa.array([spans] + [None] * (len(rows) - 1), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ],
                    ["node", "first", "core", "before", "after", "places", "known"],
                )

    found = materialize(
        texts.join(open_, "node").select("node", "text", "open").mapInArrow(blocks, f"node {kind}, first long, core long, before binary, after binary, places long, known array<struct<start: bigint, end: bigint>>"),
        "blocks",
    )
    key = ["core", "before", "after"]
    equal = materialize(found.groupBy(key).agg(F.sum("places").alias("places"), F.min(F.struct("node", "first")).alias("one")), "equal-blocks")
    margin = block_windows(length) - 1
    span = F.expr(f"first + {margin} - length(before)").alias("start"), F.expr(f"first + {length} + length(after)").alias("end")
    in_blocks = found.join(equal.filter("places > 1").select(key), key, "left_semi").select("node", *span)

    # Blocks with the same common part that differ around it may still share some of their windows.
    mixed = equal.groupBy("core").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("core")
    windows = (
        equal.join(mixed, "core", "left_semi")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(margin))).alias("step"))
        .filter(f"length(before) >= {margin} - step and length(after) >= step")
        .select("core", F.expr(f"substring(before, length(before) - {margin} + step + 1, {margin} - step)").alias("before"), F.expr("substring(after, 1, step)").alias("after"), "places", "one.node", (F.col("one.first") + F.col("step")).alias("start"))
    )
    repeated = windows.groupBy(key).agg(F.count("*").alias("kinds")).filter("kinds > 1").select(key)
    in_windows = windows.filter("places = 1").join(repeated, key, "left_semi").select("node", "start", (F.col("start") + length).alias("end"))

    merge = F.pandas_udf(merge_spans, "array<struct<start: bigint, end: bigint>>")
    spans = found.select("node", F.inline("known")).unionAll(in_blocks).unionAll(in_windows)
    partly = spans.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")).join(classes.filter("copies = 1").select("node"), "node", "left_semi").select("node", merge("spans").alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    copied = described.join(classes.filter("copies > 1").select("whole"), "whole", "left_semi").select("node", whole.alias("spans"))
    return copied.unionAll(partly).withColumnRenamed("node", id_column)


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, `spans` that `find_repeats` finds, and `kept`: the other bytes of the text, joined.  A null text is empty."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def keep(text: str, gone) -> bytes:
            data, end, parts = text.encode(), 0, []
            for span in gone if gone is not None else ():
                parts.append(data[end : span["start"]])
                end = span["end"]
            return b"".join([*parts, data[end:]])

        return pd.Series([keep(text, gone) for text, gone in zip(texts, spans)])

    found = find_repeats(documents, length, id_column, text_column)
    texts = documents.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    return texts.join(found, id_column, "left").select(id_column, F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"), cut("_text", "spans").alias("kept"))
