"""Corpus jobs over a folder of tables; each takes (spark, root) and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamerlake.llm import (
    centroids,
    chunk_encoding,
    contamination,
    fingerprints,
    language,
    line_labels,
    mixing,
    repeated_lines,
    secret_scan,
    site_quality,
    token_files,
    url_filter,
)
from tamerlake.session import scratch_path
from tamerlake.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Web addresses that are always blocked or allowed.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random tokens in every document, as spans and a digest of the known forms."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["rank"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        *(secret_scan.count_of(kind).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(secret_scan.written_spans(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.written_spans(F.col("secrets")).alias("spans"),
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of every document after removal of lines that many share."""
    left = repeated_lines.drop_repeated_lines(_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return fingerprints.near_duplicate_groups(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items found."""
    return contamination.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled so that sources, languages and forms of text get their target shares."""
    return mixing.sampled(mixing.mixing_probabilities(_table(spark, root, "documents")))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether its length, repetition and lines let it stay."""
    documents = _table(spark, root, "documents")
    field = line_labels.fit_lines(documents, _table(spark, root, "labels"))
    return documents.select("doc_id", line_labels.quality_column(F.col("text"), field).alias("judged")).select(
        "doc_id", "judged.*"
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language.fit_languages(documents.where(~held_out), "doc_id", "text", "lang")
    found = language.identify_languages(documents, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenized(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and digest what they hold.

    ``tokenizer_folder`` holds the vocabulary file; the environment variable
    TOKENIZER_DIR names it if it isn't given.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "llm", f"tokens-{uuid.uuid4().hex}")
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(documents, folder, tokenizer, END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return tokenized(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its looks."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and from the record of its source and language."""
    documents = _table(spark, root, "documents")
    weights = site_quality.fit_text_quality(documents, _table(spark, root, "labels"))
    return site_quality.site_quality(documents, weights)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid and the inertia of the clusters."""
    embeddings = _table(spark, root, "embeddings")
    found = centroids.cluster_vectors(embeddings, centroids.fit_centroids(embeddings))
    written = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(written.cast("binary"), 256).alias("centroid_sha256"),
    )


def encoded_texts(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = chunk_encoding.encode_and_decode(_table(spark, root, "documents"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
