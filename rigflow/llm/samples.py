"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of each class and characters of a text in a training sample; both bound what the fit holds in memory.
ROWS_PER_CLASS = 1500
LONGEST_TEXT = 20_000


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int = ROWS_PER_CLASS, longest: int = LONGEST_TEXT) -> tuple[list[str], list[int]]:
    """Texts and their 0/1 labels, at most `rows_per_class` of each class, none over `longest` characters.

    Rows are picked by a hash of their id, so a sample is the same on every run.  Labels
    other than 0 and 1 and documents without a text are left out.
    """
    short = documents.select("doc_id", "text").filter(F.length("text") <= longest)
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).join(short.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    picked = reduce(DataFrame.unionAll, (known.filter(F.col("_label") == kind).orderBy(order, "doc_id").limit(rows_per_class) for kind in (0, 1)))
    rows = short.join(F.broadcast(picked), "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["_label"]))
    return [row["text"] for row in rows], [row["_label"] for row in rows]


def label_share(labels: DataFrame, label: str) -> float | None:
    """The share of ones among all labels that are 0 or 1; none without labels."""
    return labels.select(F.col(label).cast("int").alias("_label")).filter("_label in (0, 1)").agg(F.avg("_label")).first()[0]
