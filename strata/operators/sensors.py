"""Parsing, validating and de-duplicating climate sensor messages.

A message key is the device name; the value is JSON ``{"temp", "humd", "time_stamp"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions.json import json_object, number_field, string_field
from strata.operators.columns import evaluate_once

# The latest instant that a timestamp can hold, in seconds.
_MOST_SECONDS = (2**63 - 1) // 1_000_000
# Plausible ranges, bounds included.
TEMP_RANGE = (-40.0, 85.0)
HUMD_RANGE = (0.0, 100.0)
# A reading that arrives later than this after it was taken is late.
LATE_AFTER = "INTERVAL 10 MINUTES"


def _reading(value: Column) -> Column:
    """``temp``, ``humd`` (JSON numbers) and ``time_stamp`` (a JSON string) of a variant; other types are null."""
    return F.struct(number_field(value, "temp").alias("temp"), number_field(value, "humd").alias("humd"),
                    string_field(value, "time_stamp").alias("time_stamp"))


def parse_readings(messages: DataFrame) -> DataFrame:
    """``temp, humd`` (JSON numbers as double, else null) and ``time_stamp`` (JSON text) of
    every message, with its partition and offset.  Values that are not JSON objects give
    nulls; every message gives a row."""
    read = evaluate_once(messages, json_object(F.col("value").cast("string")).alias("v"), "partition", "offset")
    return read.select(_reading(F.col("v")).alias("r"), "partition", "offset").select("r.*", "partition", "offset")


def parse_reading_time(t: Column) -> Column:
    """Reading time text to a timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss`` (UTC), ``yyyy-MM-ddTHH:mm:ssZ``, ``yyyy-MM-ddTHH:mm:ss+hh:mm``
    (or ``-hh:mm``) and all-digit epoch seconds.  Anything else, impossible dates included,
    gives null.  The result does not depend on the session time zone.
    """
    pat = "yyyy-MM-dd'T'HH:mm:ssXXX"
    space_utc = F.try_to_timestamp(F.concat(F.regexp_replace(t, " ", "T"), F.lit("+00:00")), F.lit(pat))
    zulu = F.try_to_timestamp(F.regexp_replace(t, "Z$", "+00:00"), F.lit(pat))
    offset = F.try_to_timestamp(t, F.lit(pat))
    seconds = t.try_cast("bigint")
    epoch = F.when(seconds <= _MOST_SECONDS, F.timestamp_seconds(seconds))
    return (F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), space_utc)
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"), zulu)
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"), offset)
            .when(t.rlike(r"\A[0-9]+\z"), epoch))


def _in_range(c: Column, bounds) -> Column:
    return F.when(c.between(bounds[0], bounds[1]), c)


def classify_readings(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct message (by topic, partition, offset) with its reading or the reason it
    has none: ``no_device``, ``no_value``, ``bad_json`` or ``bad_time``.  With
    ``dedupe=False`` exact duplicate messages are kept (streams that absorb them later).

    Columns: device, reading_ts, arrival, temp, humd, partition, offset, value (bytes),
    key_text, value_text, reason (null for good readings).
    """
    # Messages equal in (topic, partition, offset) are copies, so ``distinct`` removes them;
    # it runs as a hash aggregate, partially before the shuffle.
    m = messages.distinct() if dedupe else messages
    text = F.col("value").cast("string")
    m = evaluate_once(m, json_object(text).alias("v"), *m.columns)
    m = evaluate_once(m, _reading(F.col("v")).alias("r"), F.col("v").isNotNull().alias("is_object"), *m.columns[1:])
    r, is_object = F.col("r"), F.col("is_object")
    ts = parse_reading_time(r["time_stamp"])
    reason = (F.when(F.col("key").isNull(), F.lit("no_device"))
              .when(F.col("value").isNull(), F.lit("no_value"))
              .when(~is_object, F.lit("bad_json"))
              .when(ts.isNull(), F.lit("bad_time")))
    return evaluate_once(m, F.col("key").cast("string").alias("device"), ts.alias("reading_ts"),
                         F.col("timestamp").alias("arrival"),
                         _in_range(r["temp"], TEMP_RANGE).alias("temp"),
                         _in_range(r["humd"], HUMD_RANGE).alias("humd"),
                         "partition", "offset", "value",
                         F.col("key").cast("string").alias("key_text"), text.alias("value_text"),
                         reason.alias("reason"))


READING_COLUMNS = ["device", "reading_ts", "arrival", "temp", "humd", "partition", "offset"]


def clean_readings(messages: DataFrame, keep_value: bool = False, dedupe: bool = True) -> DataFrame:
    """Validated readings, one per distinct message that has a device, a JSON object value
    and a parseable reading time.  Out-of-range temp or humidity becomes null.  With
    ``dedupe=False`` exact copies of a message stay (for callers that drop resends anyway)."""
    c = classify_readings(messages, dedupe=dedupe).filter(F.col("reason").isNull())
    return c.select(*READING_COLUMNS, *(["value"] if keep_value else []))


def quarantine_readings(messages: DataFrame) -> DataFrame:
    """Distinct messages that cannot become readings, with the reason."""
    return (classify_readings(messages).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "key_text", "value_text", "reason"))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Drop resends: per device and byte-identical value keep the smallest offset.

    ``readings`` must carry ``value``.  Grouped with ``min_by`` so the reduction is partial
    before the shuffle; a device sending a large share of rows does not load one task.
    """
    cols = [c for c in readings.columns if c not in ("device", "value")]
    first = readings.groupBy("device", "value").agg(
        F.min_by(F.struct(*cols), F.col("offset")).alias("r"))
    return first.select("device", *[F.col("r")[c].alias(c) for c in cols]).select(*READING_COLUMNS)


def in_time(readings: DataFrame) -> DataFrame:
    """Readings that arrived at most ten minutes after they were taken."""
    return readings.filter(F.col("arrival") <= F.col("reading_ts") + F.expr(LATE_AFTER))


def minute_window_summary(readings: DataFrame) -> DataFrame:
    """Per device and one-minute window of reading time: count and temperature/humidity
    statistics."""
    return (readings.groupBy("device", F.window("reading_ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                 F.avg("humd").alias("avg_humd"))
            .select("device", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temp", "min_temp",
                    "max_temp", "avg_humd"))
