"""Batch jobs over the climate sensor stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions.dates import utc_date, utc_hour_start
from strata.operators.ordering import ordered_within_key
from strata.operators.sensors import (
    LATE_AFTER, classify_readings, clean_readings, dedup_readings, in_time, minute_window_summary, parse_readings,
    quarantine_readings,
)
from strata.sources.tables import read_table, spread

# Chunk width (one hour, in seconds) that spreads a busy device over tasks in ordered scans.
HOUR_S = 3600


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sensor_messages"))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed into temp, humd and time_stamp (no validation)."""
    return parse_readings(sensor_messages(spark, tables_dir))


def sensor_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated readings with device, reading time, arrival and plausible values."""
    return clean_readings(sensor_messages(spark, tables_dir))


def sensor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become readings, with the reason."""
    return quarantine_readings(sensor_messages(spark, tables_dir))


def sensor_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings without resends (first delivery of each identical reading kept).

    Exact copies of a message (same offset) are resends too, so one grouping by device and
    value bytes removes both; no separate de-duplication by offset is needed.
    """
    msgs = sensor_messages(spark, tables_dir)
    return dedup_readings(clean_readings(msgs, keep_value=True, dedupe=False))


def sensor_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_time(sensor_dedup(spark, tables_dir))


def sensor_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived more than ten minutes after they were taken."""
    d = sensor_dedup(spark, tables_dir)
    late = d.filter(F.col("arrival") > F.col("reading_ts") + F.expr(LATE_AFTER))
    delay = F.floor((F.unix_micros("arrival") - F.unix_micros("reading_ts")) / 1_000_000)
    return late.select("device", "reading_ts", "arrival", "partition", "offset",
                       delay.cast("bigint").alias("delay_seconds"))


def sensor_latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent reading of every device (late readings included)."""
    d = sensor_dedup(spark, tables_dir)
    return (d.groupBy("device").agg(F.max_by(F.struct("reading_ts", "arrival", "temp", "humd"),
                                             F.struct("reading_ts", "offset")).alias("r"))
            .select("device", "r.reading_ts", "r.arrival", "r.temp", "r.humd"))


def sensor_minute_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute tumbling windows over in-time readings, computed as a batch."""
    return minute_window_summary(sensor_in_time(spark, tables_dir))


def sensor_sliding_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour windows sliding every fifteen minutes: readings and mean temperature."""
    r = sensor_in_time(spark, tables_dir)
    return (r.groupBy("device", F.window("reading_ts", "1 hour", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))
            .select("device", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temp"))


def sensor_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Activity sessions per device, split by silences of ``gap_minutes`` or more.

    One ordered scan over the readings marks session starts (gap to the previous reading)
    and ends (gap to the next one) and numbers the rows.  Starts and ends alternate, so a
    second scan over just those few rows pairs each end with its start; the reading count is
    the difference of their row numbers.
    """
    r = sensor_in_time(spark, tables_dir).select("device", "reading_ts", "offset")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    o = ordered_within_key(r, ["device"], ["reading_ts", "offset"],
                           F.floor(F.unix_seconds("reading_ts") / HOUR_S),
                           lag_cols=["reading_ts"], lead_cols=["reading_ts"])
    is_start = F.col("prev_reading_ts").isNull() | (F.col("reading_ts") >= F.col("prev_reading_ts") + gap)
    is_end = F.col("next_reading_ts").isNull() | (F.col("next_reading_ts") >= F.col("reading_ts") + gap)
    marks = o.select("device", "reading_ts", "row_no", is_start.alias("s"), is_end.alias("e"))
    bounds = (marks.filter("s").select("device", "reading_ts", "row_no", F.lit(0).alias("kind"))
              .unionByName(marks.filter("e").select("device", "reading_ts", "row_no", F.lit(1).alias("kind"))))
    paired = ordered_within_key(bounds, ["device"], ["row_no", "kind"],
                                F.floor(F.col("row_no") / 100_000),
                                lag_cols=["reading_ts", "row_no"], row_no=None)
    ends = paired.filter(F.col("kind") == 1)
    return ends.select("device", F.col("prev_reading_ts").alias("session_start"),
                       (F.col("reading_ts") + gap).alias("session_end"),
                       (F.col("row_no") - F.col("prev_row_no") + 1).cast("bigint").alias("readings"))


def sensor_daily_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per device and UTC day: readings and approximate temperature percentiles."""
    r = sensor_in_time(spark, tables_dir).filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("device", utc_date(F.col("reading_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("device", "day", "readings", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def sensor_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their device's daily
    mean temperature."""
    r = (sensor_dedup(spark, tables_dir).filter(F.col("temp").isNotNull())
         .withColumn("day", utc_date(F.col("reading_ts"))))
    stats = r.groupBy("device", "day").agg(F.avg("temp").alias("day_mean"),
                                           F.stddev_pop("temp").alias("day_std"))
    j = r.join(stats, ["device", "day"])
    return (j.filter((F.col("day_std") > 0) & (F.abs(F.col("temp") - F.col("day_mean")) > k * F.col("day_std")))
            .select("device", "reading_ts", "partition", "offset", "temp", "day_mean", "day_std"))


def sensor_gaps(spark: SparkSession, tables_dir: str, min_minutes: int = 30) -> DataFrame:
    """Silences longer than ``min_minutes`` between consecutive distinct reading times."""
    times = sensor_dedup(spark, tables_dir).select("device", "reading_ts").distinct()
    chunk = F.floor(F.unix_seconds("reading_ts") / HOUR_S)
    o = ordered_within_key(times, ["device"], ["reading_ts"], chunk, lead_cols=["reading_ts"],
                           row_no=None)
    minutes = (F.unix_micros("next_reading_ts") - F.unix_micros("reading_ts")) / 60_000_000.0
    return (o.filter(F.col("next_reading_ts").isNotNull())
            .select("device", F.col("reading_ts").alias("gap_start"),
                    F.col("next_reading_ts").alias("gap_end"), minutes.alias("gap_minutes"))
            .filter(F.col("gap_minutes") > min_minutes))


def distinct_devices_hourly(spark: SparkSession, tables_dir: str, exact: bool = True,
                            rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of reading time: in-time readings and the number of distinct devices.

    Exact by default (two-level aggregation, pre-aggregated before each shuffle); with
    ``exact=False`` a HyperLogLog++ estimate with relative deviation ``rsd``.
    """
    r = sensor_in_time(spark, tables_dir)
    hour = utc_hour_start(F.col("reading_ts")).alias("hour")
    if not exact:
        return r.groupBy(hour).agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("device", rsd).cast("double").alias("approx_devices"))
    per_device = r.groupBy(hour, "device").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("hour").agg(F.sum("n").alias("readings"),
                                          F.count(F.lit(1)).cast("double").alias("approx_devices"))


def sensor_device_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day of arrival: messages, how many could not become readings and
    how many readings arrived late, with their shares, to flag failing sensors.

    Messages are counted once per (topic, partition, offset); messages without a device
    cannot be attributed and are left out.
    """
    c = classify_readings(sensor_messages(spark, tables_dir)).filter(F.col("device").isNotNull())
    late = F.col("reason").isNull() & (F.col("arrival") > F.col("reading_ts") + F.expr(LATE_AFTER))
    per_day = (c.groupBy("device", utc_date(F.col("arrival")).alias("day"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
                    F.count_if(late).alias("late")))
    return per_day.select("device", "day", "messages", "quarantined", "late",
                          (F.col("quarantined") / F.col("messages")).alias("quarantined_share"),
                          (F.col("late") / F.col("messages")).alias("late_share"))
