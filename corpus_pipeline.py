"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; the result is
written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from linkgraph.llm import decontaminate, line_dedup, packing, simhash, site_quality
from linkgraph.llm.jobs import vocabulary
from linkgraph.session import scratch_path
from linkgraph.sources.tables import read_table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return site_quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones already have."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
