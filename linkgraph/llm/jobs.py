"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, data_dir) and returns a DataFrame over the whole table.
Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    centroids, decontaminate, licenses, line_dedup, line_rules, packing, simhash, site_quality, token_files, toxicity, whitening,
)
from linkgraph.session import scratch_path
from linkgraph.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow files of token ids and describe what reads back."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "token-files")
    spark.range(0).write.parquet(folder)  # makes the shared folder, wherever it is
    files = token_files.write_token_files(docs, folder, vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(files)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.sort_array(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, cleared of passages that an earlier document already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from its text and its site."""
    return site_quality.classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the line-first verdict for every document."""
    return line_rules.judge_documents(read_table(spark, data_dir, "documents")).drop("clean_text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence of 4,096 ids for every piece of every document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=1, capacity=4096)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, of 8 clusters after 10 rounds."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=8, rounds=10, seed="3", dims=64, scale=1024)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 principal components; a deviation beyond 64 bits is null."""
    rows = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"), components=32, scale=64)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))
