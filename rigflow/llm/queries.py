"""Corpus queries: functions of a session and the folder with the tables, each over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm import byte_bpe, collocations, decontamination, html_text, jaccard_join, licenses, pii, quality, repeats, secrets, toxicity, vector_search
from rigflow.llm.samples import label_share, labelled_texts
from rigflow.llm.spans import join_spans

#: One document in this many is held out of classifier training, by the checksum of its id.
HELD_OUT_SHARE = 5


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_SHARE == 0


def rate_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are fit for training: counted rules, then a classifier fitted on the quality labels."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality.fit_quality_model(*labelled_texts(documents, labels, "quality"), label_share(labels, "quality"))
    return quality.apply_quality_rules(documents, model)


def tokenize_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens and digests of the token ids and of the text decoded from them, per document."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    encoded = byte_bpe.encode_texts(read_table(spark, tables, "documents"), ranks)
    return byte_bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_contaminated(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat ten words or more of a benchmark item, and of which items."""
    found = decontamination.find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def find_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and identifier tags of each document and how freely it may be reused."""
    found = licenses.scan_licences(read_table(spark, tables, "documents"))
    return found.withColumns({name: F.concat_ws(",", name) for name in ("base_labels", "labels")})


def rate_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document by a classifier fitted on the labels of documents that are not held out."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = toxicity.fit_toxicity_model(*labelled_texts(documents, labels.filter(~held_out()), "toxic"))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles agree by 85 percent or more, directly or through others."""
    return jaccard_join.jaccard_join(read_table(spark, tables, "documents"), words=4, percent=85)


def cut_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that also start anywhere else."""
    cut = repeats.remove_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds secrets: passwords, keys and other strings that look random."""
    kinds = list(secrets.PATTERNS)
    return secrets.find_secrets(read_table(spark, tables, "documents")).select(
        "doc_id", *(_count("base", kind) for kind in kinds),
        F.sha2(join_spans(F.col("base"), kinds, by_start=True), 256).alias("base_sha256"),
        join_spans(F.concat("base", "added"), [*kinds, "random"], by_start=True).alias("spans"),
    )


def scan_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data: addresses, card and phone numbers, and other personal numbers."""
    kinds = list(pii.PATTERNS)
    return pii.find_personal_data(read_table(spark, tables, "documents")).select(
        "doc_id", *(_count("base", kind) for kind in kinds),
        F.sha2(join_spans(F.col("base"), kinds, by_start=False), 256).alias("base_sha256"),
        join_spans(F.concat("base", "added"), [*kinds, "number"], by_start=False).alias("spans"),
    )


def extract_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article of each web page as plain text."""
    pages = read_table(spark, tables, "pages")
    labeller = html_text.fit_block_labeller(html_text.sample_pages(pages))
    page = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_text(page, labeller, "page").select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


#: One vector in this many is a query of the search, by its id.
QUERY_SHARE = 50


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors most like each query, by inner product of components in steps of 1/256."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", vector_search.scale_vector(F.col("embedding")).alias("vector"))
    return vector_search.search_vectors(vectors.filter(F.col("vec_id") % QUERY_SHARE == 0), vectors)


def rank_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The most tightly bound phrases of two and three words in each language."""
    return collocations.mine_collocations(read_table(spark, tables, "documents"))
