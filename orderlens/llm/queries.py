"""The corpus operators as jobs over a folder of Parquet tables.

Each function takes ``(spark, source_dir)`` and returns one result table with
compact columns: counts and digests in place of long texts and id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, centroids, disclosure, html_text, metric_tree, near_duplicates, packing, quality, quality_model, secret_scan, spans, unigram_counts, url_rules
from .common import import_on_workers

HOST_RULES = (
    url_rules.HostRule("allow", "com"),
    url_rules.HostRule("block", "example.com", "/en/"),
    url_rules.HostRule("allow", "www.example.com", "/en/"),
    url_rules.HostRule("block", "net", "/es/"),
    url_rules.HostRule("block", "net", "/fr/"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    import_on_workers(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    result = bpe.round_trip_digests(F.col("text"), bpe.tokenizer_path("byte_bpe_50k.json"))
    return docs.select("doc_id", result.alias("r")).select("doc_id", "r.*")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's ids packed into sequences of 4,096, with a checksum for each piece."""
    pieces = packing.pack_documents(table(spark, source_dir, "documents"), bpe.tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    docs = quality.judged(table(spark, source_dir, "documents").select("doc_id", "text"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return docs.select("doc_id", *(F.col("quality")[c].alias(c) for c in columns))


def digest(found, kinds: tuple[str, ...]):
    """Counts by kind, and a hash of the listed spans of ``kinds``."""
    base = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return [*(spans.count(found, kind).alias(f"n_{kind}") for kind in kinds), F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(found).alias("spans")]


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers in every document, and the terms that reveal them."""
    found = disclosure.scanned(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *digest(F.col("personal"), disclosure.KINDS))


def secrets_in_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by character models."""
    found = secret_scan.scanned(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *digest(F.col("secrets"), secret_scan.KINDS))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), metric_tree.whole_numbers(F.col("embedding")).alias("vector"))
    return metric_tree.search(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the listed rule that says so."""
    pages = url_rules.judged(table(spark, source_dir, "pages").select("page_id", "url"), HOST_RULES)
    return pages.select("page_id", "url_verdict.*")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = table(spark, source_dir, "documents")
    return docs.select("doc_id", unigram_counts.token_count(F.col("text"), bpe.tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies of every document, by pairs of neighbouring words, and whether it is the one to keep."""
    marked = near_duplicates.marked(table(spark, source_dir, "documents"), shingle_words=2)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components, and how tight each is."""
    vectors = table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), metric_tree.whole_numbers(F.col("embedding")).alias("vector")).filter(F.size("vector") == 64)
    start = lambda i: F.sha2(F.concat(F.lit("3:"), i.cast("string")), 256)
    return centroids.clustered(vectors, count=8, rounds=10, start=start).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels; the rest is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = table(spark, source_dir, "labels").filter(remainder != 1).select("doc_id", F.col("quality").alias("label"))
    found = quality_model.scored(table(spark, source_dir, "documents"), labels)
    held_out = F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
