"""Preparing a text corpus for training: quality rules, repeated lines, near duplicates, benchmark passages, tokens.

Each stage takes the session, the documents that the stage before it kept and the folder of input tables.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.byte_pair_codec import encode_documents, read_ranks
from strata.llm.decontamination import find_benchmark
from strata.llm.line_dedup import deduplicate_lines
from strata.llm.quality_rules import judge_quality
from strata.llm.queries import vocabulary_file
from strata.llm.similar_documents import group_similar
from strata.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those left without text were copies and go."""
    cleaned = deduplicate_lines(docs).filter("n_removed = 0 or n_removed < n_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates (five-word runs, similarity of 0.8)."""
    others = group_similar(docs, words=5, percent=80).filter("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("n_hit = 0").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    encoded = encode_documents(docs, read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again as the next stage's input."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
