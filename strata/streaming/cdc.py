"""Streaming jobs over the resident change stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.changes import change_envelopes, decode_keyless_changes, parse_after_image
from strata.operators.residents import silver_columns
from strata.operators.versions import latest_per_key
from strata.functions import parse_lenient_date
from strata.schemas import KEY, RESIDENT_FIELDS, SILVER_AS_OF
from strata.sources.layers import write_layer_batch
from strata.sources.messages import read_topic_stream
from strata.streaming.runner import with_trigger

# Trigger of the change application: a micro-batch every five seconds.
APPLY_TRIGGER = "5 seconds"
# Trigger of the staging writer: a micro-batch every minute.
STAGE_TRIGGER = "1 minute"


def batch_versions(messages: DataFrame) -> DataFrame:
    """The newest decoded change per id in a set of messages, as bronze versions.

    Ids are reduced on narrow columns first; only the winning after-images are parsed.
    Deletes become delete markers (``transaction = 'delete'``, null fields).
    """
    env = change_envelopes(messages).select("id", "seq", "offset", "op", "after")
    winners = latest_per_key(env, ["id"], ["seq", "offset"])
    doc = parse_after_image(F.col("after"))
    return (winners.select(KEY, *[doc[f].alias(f) for f in RESIDENT_FIELDS],
                           F.col("seq").alias("timestamp"), F.col("op").alias("transaction"),
                           F.col("offset").alias("seq_offset"))
            .withColumn("Birthday", parse_lenient_date(F.col("Birthday"))))


def apply_batch(bronze_path: str, silver_path: str, as_of: str = SILVER_AS_OF,
                after_bronze: Callable[[int], None] | None = None
                ) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that merges one micro-batch into bronze, then silver.

    Each layer gets the batch's versions as partition ``version=<batch id + 1>``; readers
    resolve versions by ``(timestamp, seq_offset)``, so a stale change loses to a newer
    stored row, deletes stay as hidden markers, and a replayed batch rewrites the same
    partition with the same rows.  ``after_bronze`` runs between the two commits (a hook for
    recovery drills).
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        versions = batch_versions(batch).persist()
        try:
            write_layer_batch(versions, bronze_path, batch_id)
            if after_bronze is not None:
                after_bronze(batch_id)
            write_layer_batch(silver_columns(versions, as_of), silver_path, batch_id)
        finally:
            versions.unpersist()
    return run


def start_apply_stream(spark: SparkSession, source: str, bronze_path: str, silver_path: str,
                       checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                       trigger: str | None = APPLY_TRIGGER, as_of: str = SILVER_AS_OF,
                       after_bronze: Callable[[int], None] | None = None):
    """Start the change application: topic -> bronze and silver, from the earliest offset."""
    stream = read_topic_stream(spark, source, fmt, options)
    writer = (stream.writeStream.foreachBatch(apply_batch(bronze_path, silver_path, as_of, after_bronze))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def archive_columns(stream: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text (a null value stays null)."""
    return stream.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


def start_archive_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         out_format: str = "json", fmt: str = "parquet",
                         options: dict | None = None, trigger: str | None = None):
    """Append every raw message, as text, to JSON-lines or Parquet files."""
    stream = read_topic_stream(spark, source, fmt, options)
    writer = (archive_columns(stream).writeStream.format(out_format).outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_archive(spark: SparkSession, path: str, out_format: str = "json") -> DataFrame:
    return spark.read.format(out_format).schema("key string, value string").load(path)


def stage_batch(staging: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's keyless-decoded changes to
    ``<staging>/batch_id=<id>``; a replay overwrites only that folder."""
    def run(batch: DataFrame, batch_id: int) -> None:
        decode_keyless_changes(batch).write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
    return run


def start_stage_stream(spark: SparkSession, source: str, staging: str, checkpoint: str,
                       fmt: str = "parquet", options: dict | None = None,
                       trigger: str | None = STAGE_TRIGGER):
    """Stage each micro-batch of decoded changes in its own folder (checkpoint elsewhere)."""
    stream = read_topic_stream(spark, source, fmt, options)
    writer = stream.writeStream.foreachBatch(stage_batch(staging)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_staged_changes(spark: SparkSession, staging: str) -> DataFrame:
    """All staged folders as one DataFrame (the batch id column dropped)."""
    return spark.read.parquet(staging).drop("batch_id")

