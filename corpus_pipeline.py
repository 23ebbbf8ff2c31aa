"""Corpus preparation from raw documents to token files, in five stages.

``STAGES`` lists (name, function).  Each function takes (spark, docs, root):
the documents left by the stages before it and the folder of tables.  All but
the last return the columns of ``documents``.  ``run`` applies them in order
and keeps each result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamerlake.llm import contamination, fingerprints, line_labels, mixing
from tamerlake.llm.common import stored
from tamerlake.llm.jobs import tokenized
from tamerlake.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    field = line_labels.fit_lines(docs, spark.read.parquet(table_path(root, "labels")))
    judged = line_labels.quality_column(F.col("text"), field)
    return docs.where(judged["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return fingerprints.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    return contamination.without_benchmark_passages(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and forms of text get their target shares."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and list where each document lies in them."""
    return tokenized(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
