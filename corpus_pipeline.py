"""From raw documents to token ids: drop toxic texts, near copies and benchmark leaks, mask secrets, encode.

Each stage is a function of the session, the documents that the stage before kept, and the folder
with the other tables.  Its result is written to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm import byte_bpe, decontamination, jaccard_join, secrets, toxicity
from rigflow.llm.members import drop_members
from rigflow.llm.queries import read_table
from rigflow.llm.samples import labelled_texts
from rigflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on all labelled ones among them, does not reject."""
    model = toxicity.fit_toxicity_model(*labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    return docs.filter(toxicity.toxicity_column(spark, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    copies = jaccard_join.jaccard_join(docs).filter("component_id <> doc_id")
    return drop_members(docs, "doc_id", materialize(copies.select("doc_id"), "copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_members(docs, "doc_id", materialize(found.filter(F.size("spans") > 0).select("doc_id"), "contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers, and their number."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
