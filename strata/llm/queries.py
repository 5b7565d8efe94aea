"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``, and returns its result for the whole
table.  Vocabulary files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import byte_pair_codec, decontamination, hard_negatives as hard_negative_mining, line_dedup, packing, quality_rules, similar_documents, token_counts, token_records, toxicity, url_filter
from strata.llm.chat_formatting import digest_conversations, format_conversations
from strata.llm.collocations import mine_collocations
from strata.llm.url_filter import HostRule
from strata.session import new_run_dir

#: Hosts and paths with a known verdict.
HOST_RULES = [HostRule(True, "com"), HostRule(False, "example.com", "/en/"), HostRule(True, "www.example.com", "/en/"), HostRule(False, "net", "/es/"), HostRule(False, "net", "/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> Path:
    """A file in the folder of vocabularies."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _qualified(spark: SparkSession, folder: str) -> str:
    """A folder with the file system that Spark finds it in, for readers and writers beside Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/(?!/)", "file:///", full)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity categories and verdict of every document."""
    return toxicity.classify_toxicity(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels")).drop("text")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur before it or in it."""
    return line_dedup.deduplicate_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the text."""
    return digest_conversations(format_conversations(turns))


def token_record_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and digest what they hold."""
    folder = _qualified(spark, new_run_dir(spark, "token-records"))
    index = token_records.write_records(_table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json").read_text(), folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["doc_id"], b["start"], b["n_tokens"], pa.array([zlib.crc32(x.as_buffer()) for x in b["ids"]], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_records.read_records(index, folder).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_benchmark(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), HOST_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_file("byte_bpe_50k.json").read_text())


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    ranks = byte_pair_codec.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return byte_pair_codec.digest_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return similar_documents.group_similar(_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has another label than it came with."""
    rows = _table(spark, tables_dir, "embeddings").filter("label is not null and embedding is not null").filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    return hard_negative_mining.mine_hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector")), "id % 100 = 0")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    parts = packing.token_pieces(_table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json").read_text(), capacity=4096, end=1)
    return packing.pack(packing.digest_ids(parts), capacity=4096)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return mine_collocations(_table(spark, tables_dir, "documents"))
