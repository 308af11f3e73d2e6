"""Joins of texts with a few ids.  All texts and secrets are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rigflow.llm import secrets
from rigflow.llm.members import drop_members


@pytest.fixture()
def plain_shuffles(spark):
    """Tables count as too large for a broadcast, as long ones are, and shuffled rows stay in all partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_rows_with_listed_ids_are_dropped(spark):
    rows = [(k % 700 if k % 9 else None, f"text {k}") for k in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in [*range(0, 900, 3), 3, None]], "doc_id long")
    kept = sorted(row["text"] for row in drop_members(table, "doc_id", ids).collect())
    assert kept == sorted(text for key, text in rows if key is None or key % 3)
    assert drop_members(table, "doc_id", ids.limit(0)).count() == len(rows)


def _moved(documents) -> set[int]:
    """Rows that left the partition of their file, the first one."""
    return {row["doc_id"] for row in documents.select("doc_id", F.spark_partition_id().alias("place")).collect() if row["place"]}


def test_only_texts_concerned_are_moved(spark, tmp_path, plain_shuffles):
    same = " ".join(f"word{k}" for k in range(40))
    texts = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(20)] + [same, same, "password = hunter2hunter2"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    masked = secrets.mask_secrets(documents)
    assert {row["doc_id"]: row["text"] for row in masked.collect()} == dict(enumerate([*texts[:-1], "[secret]"]))
    assert _moved(masked) == {22}
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert {row["doc_id"] for row in kept.collect()} == set(range(23)) - {21}
    assert _moved(kept) == set()
