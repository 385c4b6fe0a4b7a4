"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it
kept; its result is stored before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterwatch.llm import decontamination, language_id, packing, secret_scan, simhash
from clusterwatch.llm.storage import stored
from clusterwatch.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without letters."""
    return language_id.with_language(docs, language_id.fit_prototypes(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    first = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = simhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("id")).agg(first.alias("first"), F.count("*").alias("n"))
    # Most documents are alone; only the others are listed, so that their texts needn't be shuffled.
    listed = stored(ids.where("n > 1 or not first"), "listed")
    repeated = listed.where("first")
    alone = docs.join(listed, docs["doc_id"].eqNullSafe(listed["id"]), "left_anti")
    once = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    key = F.xxhash64("doc_id", "text")  # ids may be null or repeated
    found = decontamination.contamination(docs.select(key.alias("key"), "text"), read_table(spark, data_dir, "benchmark"), "key")
    leaked = stored(found.where("hits is not null").select("key").distinct(), "leaked")
    return docs.join(leaked, key == leaked["key"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in each text; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens, ``ids``, in sequences; the vocabulary is in the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_by_length(packing.tokenize(docs, vocabulary, keep_ids=True))


STAGES = [
    ("language", identified_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
