"""Streaming jobs over the climate sensor stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.sensors import READING_COLUMNS, clean_readings, dedup_readings, in_time, minute_window_summary, parse_readings
from strata.operators.versions import latest_per_key
from strata.sources.messages import read_topic_stream
from strata.streaming.runner import with_trigger

# Seconds of a UTC day.
DAY = 86_400


def append_stream(rows: DataFrame, out_path: str, checkpoint: str, out_format: str = "parquet",
                  trigger: str | None = None):
    """Append every row of a stream to files at ``out_path``; the checkpoint makes the file
    sink exactly once across restarts."""
    writer = (rows.writeStream.format(out_format).outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def start_ingest_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        fmt: str = "parquet", options: dict | None = None,
                        trigger: str | None = None, raw: bool = False):
    """Append every sensor message to a readings table (parsed) or a raw table (text)."""
    stream = read_topic_stream(spark, source, fmt, options)
    if raw:
        rows = stream.select(F.col("key").cast("string").alias("key"),
                             F.col("value").cast("string").alias("value"),
                             "topic", "partition", "offset", "timestamp", "timestampType")
    else:
        rows = parse_readings(stream)
    return append_stream(rows, out_path, checkpoint, trigger=trigger)


def minute_window_batch(readings_path: str, windows_path: str):
    """``foreachBatch`` writer: store a batch's readings, then recompute the windows that they fall into.

    A reading delivered again, in this batch or a later one, falls into the same window, whose readings are then read back from the
    table: the first delivery decides whether the reading came in time, in whatever order deliveries are read.  Both
    tables are written by batch, so a replayed batch replaces its own rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good = clean_readings(batch, keep_value=True, dedupe=False)
        day = F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds("reading_ts") / DAY) * DAY), "yyyyMMdd").alias("day")
        _write_batch(good.select("*", day), readings_path, batch_id, "day")
        stored = spark.read.schema(good.select("*", day).schema.add("batch", "long")).parquet(readings_path)
        minute = F.floor(F.unix_seconds("reading_ts") / 60)
        touched = stored.filter(F.col("batch") == batch_id).select("device", "day", minute.alias("minute")).distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]  # of one batch: they prune the table's folders
        again = stored.filter(F.col("day").isin(days)).withColumn("minute", minute).join(touched, ["device", "day", "minute"], "left_semi")
        current = minute_window_summary(in_time(dedup_readings(again.select(*READING_COLUMNS, "value"))))
        start = F.timestamp_seconds(F.col("minute") * 60).alias("window_start")
        # A window may lose its only reading, when a late first delivery turns up; it then stays without readings.
        _write_batch(touched.select("device", start).join(current, ["device", "window_start"], "left"), windows_path, batch_id)
    return run


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *partition_by).parquet(path))


def start_minute_window_stream(spark: SparkSession, source: str, readings_path: str, windows_path: str,
                               checkpoint: str, fmt: str = "parquet",
                               options: dict | None = None, trigger: str | None = None):
    """One-minute tumbling windows per device over in-time readings, kept current.

    The stream itself holds no state: readings are kept in a table by day, and a batch reads back only the days it touches.
    """
    stream = read_topic_stream(spark, source, fmt, options)
    writer = stream.writeStream.foreachBatch(minute_window_batch(readings_path, windows_path)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_minute_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """Current windows: the latest version of each (device, window_start) that holds readings."""
    rows = spark.read.parquet(windows_path)
    current = latest_per_key(rows, ["device", "window_start"], ["batch"]).filter("readings is not null")
    return current.select("device", "window_start", "window_end", "readings", "avg_temp", "min_temp", "max_temp", "avg_humd")
