"""Streaming jobs give the batch answer whatever the batch boundaries, and survive restarts
and replays.  The input topic is the sf0.01 change table split into several files, fed one
file per micro-batch."""

from __future__ import annotations

import os

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import canon
from strata.operators.residents import silver_columns
from strata.operators.versions import latest_per_key
from strata.plans import change_log, residents, sensors, streams
from strata.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from strata.sources.layers import read_layer, read_layer_versions
from strata.streaming import cdc
from strata.streaming import sensors as sensor_streams
from strata.streaming.runner import drain

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _split(spark, tables, name, folder, parts=5, first=None):
    """Write the table as ``parts`` files ordered by offset slices (files ``first`` only)."""
    df = spark.read.parquet(f"{tables}/{name}.parquet").withColumn("_slice", F.col("offset") % parts)
    for i in range(parts if first is None else first):
        df.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i}")
    return df


def _copy_parts(spark, tables, name, folder, indices, parts=5):
    df = spark.read.parquet(f"{tables}/{name}.parquet").withColumn("_slice", F.col("offset") % parts)
    for i in indices:
        df.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i}")


def _expected_silver(spark, tables):
    return silver_columns(change_log.apply_change_log(spark, tables)).collect()


def test_jobs_resume_on_their_own_folder(spark, tables, work_dir):
    inputs, lake = f"{work_dir}/inputs", f"{work_dir}/lake"
    spark.read.parquet(f"{tables}/resident_docs.parquet").write.parquet(f"{inputs}/resident_docs.parquet")
    changes = spark.read.parquet(f"{tables}/change_messages.parquet")
    changes.filter("offset % 2 = 0").write.mode("append").parquet(f"{inputs}/change_messages.parquet")
    streams.apply_change_stream(spark, inputs, lake, trigger=None)
    changes.filter("offset % 2 = 1").write.mode("append").parquet(f"{inputs}/change_messages.parquet")
    got = streams.apply_change_stream(spark, inputs, lake, trigger=None)
    expected = canon(_expected_silver(spark, tables))
    assert canon(got.collect()) == expected
    streams.archive_and_apply(spark, inputs, lake)
    assert canon(read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS).collect()) == expected
    # Upserting stored rows changes nothing: delete markers and offsets stay.
    deleted = latest_per_key(read_layer_versions(spark, f"{lake}/bronze"), ["id"], ["timestamp", "seq_offset", "version"]).filter("transaction = 'delete'").count()
    streams.load_or_merge(spark, read_layer(spark, f"{lake}/bronze").limit(1).select(*BRONZE_COLUMNS), f"{lake}/bronze")
    assert deleted > 0
    assert read_layer_versions(spark, f"{lake}/bronze").filter("transaction = 'delete'").count() == deleted


def test_apply_stream_with_restart_equals_batch(spark, tables, work_dir):
    lake, src = f"{work_dir}/lake", f"{work_dir}/topic"
    residents.full_load(spark, tables, lake)
    cp = f"{lake}/_cp"
    _copy_parts(spark, tables, "change_messages", src, [0, 1])
    q = cdc.start_apply_stream(spark, src + "/*", f"{lake}/bronze", f"{lake}/silver", cp,
                               options=ONE_FILE_PER_BATCH, trigger=None)
    drain(q, None)
    _copy_parts(spark, tables, "change_messages", src, [2, 3, 4])
    q = cdc.start_apply_stream(spark, src + "/*", f"{lake}/bronze", f"{lake}/silver", cp,
                               options=ONE_FILE_PER_BATCH, trigger=None)
    drain(q, None)
    got = read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS).collect()
    assert canon(got) == canon(_expected_silver(spark, tables))
    versions = read_layer_versions(spark, f"{lake}/bronze").select("version").distinct().count()
    assert versions == 6  # the full load and five micro-batches
    # Delete markers stay in bronze but readers do not see them.
    markers = read_layer(spark, f"{lake}/bronze", live_only=False).filter("transaction = 'delete'")
    assert markers.count() > 0


def test_replayed_batch_leaves_layers_unchanged(spark, tables, work_dir):
    lake = f"{work_dir}/lake"
    residents.full_load(spark, tables, lake)
    batch = spark.read.parquet(f"{tables}/change_messages.parquet")
    run = cdc.apply_batch(f"{lake}/bronze", f"{lake}/silver")
    run(batch, 0)
    first_b = canon(read_layer_versions(spark, f"{lake}/bronze").collect())
    first_s = canon(read_layer_versions(spark, f"{lake}/silver").collect())
    run(batch, 0)
    assert canon(read_layer_versions(spark, f"{lake}/bronze").collect()) == first_b
    assert canon(read_layer_versions(spark, f"{lake}/silver").collect()) == first_s


def test_archive_restart_neither_loses_nor_repeats(spark, tables, work_dir):
    src, out, cp = f"{work_dir}/topic", f"{work_dir}/archive", f"{work_dir}/cp"
    _copy_parts(spark, tables, "change_messages", src, [0, 1, 2])
    drain(cdc.start_archive_stream(spark, src + "/*", out, cp, "json", options=ONE_FILE_PER_BATCH), None)
    _copy_parts(spark, tables, "change_messages", src, [3, 4])
    drain(cdc.start_archive_stream(spark, src + "/*", out, cp, "json", options=ONE_FILE_PER_BATCH), None)
    got = cdc.read_archive(spark, out, "json").collect()
    want = spark.read.parquet(f"{tables}/change_messages.parquet").select(
        F.col("key").cast("string"), F.col("value").cast("string")).collect()
    assert canon(got) == canon(want)


def test_staged_batches_union_to_keyless_decoding(spark, tables, work_dir):
    src, staging, cp = f"{work_dir}/topic", f"{work_dir}/staged", f"{work_dir}/cp"
    _copy_parts(spark, tables, "change_messages", src, range(5))
    drain(cdc.start_stage_stream(spark, src + "/*", staging, cp, options=ONE_FILE_PER_BATCH,
                                 trigger=None), None)
    assert len([p for p in os.listdir(staging) if p.startswith("batch_id=")]) == 5
    got = cdc.read_staged_changes(spark, staging).collect()
    want = change_log.decode_keyless_changes(spark, tables).collect()
    assert canon(got) == canon(want)


def _arrival_slices(spark, tables, name, folder, parts=6):
    """Write the table as files of consecutive arrival-time ranges, as a topic delivers it."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    lo, hi = df.select(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    width = (hi - lo) // parts + 1
    sliced = df.withColumn("_slice", F.floor((F.unix_micros("timestamp") - lo) / width))
    for i in range(parts):
        sliced.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_minute_windows_stream_equals_batch(spark, tables, work_dir):
    src, out, cp = f"{work_dir}/topic", f"{work_dir}/windows", f"{work_dir}/cp"
    _arrival_slices(spark, tables, "sensor_messages", src)
    drain(sensor_streams.start_minute_window_stream(spark, src + "/*", f"{work_dir}/readings", out, cp,
                                                    options=ONE_FILE_PER_BATCH), None)
    got = sensor_streams.read_minute_windows(spark, out).collect()
    want = sensors.sensor_minute_windows_batch(spark, tables).collect()
    assert canon(got, digits=6) == canon(want, digits=6)


def _reading(offset, value, arrival_minute):
    """A made-up sensor message; its arrival is given in minutes after the reading."""
    return bytearray(b"th-1"), bytearray(value, "utf8"), "t", 0, offset, dt.datetime(2024, 3, 1, 0, arrival_minute), 0


def test_first_delivery_decides_whether_a_reading_is_in_time(spark, work_dir):
    value, other = ('{"temp": %d, "time_stamp": "2024-03-01 00:00:00"}' % n for n in (20, 30))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    # The resend is read first and carries an earlier arrival than the late first delivery.
    for name, rows in (("a", [_reading(2, value, 1), _reading(3, other, 2)]), ("b", [_reading(1, value, 50)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work_dir}/topic/{name}")
        drain(sensor_streams.start_minute_window_stream(spark, f"{work_dir}/topic/*", f"{work_dir}/readings", f"{work_dir}/windows", f"{work_dir}/cp"), None)
        found = sensor_streams.read_minute_windows(spark, f"{work_dir}/windows").collect()
        assert [(r.readings, r.avg_temp) for r in found] == ([(2, 25.0)] if name == "a" else [(1, 30.0)])


def test_crash_between_commits_is_repaired_by_replay(spark, tables, work_dir):
    lake, src = f"{work_dir}/lake", f"{work_dir}/topic"
    residents.full_load(spark, tables, lake)
    _copy_parts(spark, tables, "change_messages", src, range(5))
    cp = f"{lake}/_cp"

    def crash(batch_id):
        if batch_id == 2:
            raise RuntimeError("stopped between the bronze and silver commits")

    q = cdc.start_apply_stream(spark, src + "/*", f"{lake}/bronze", f"{lake}/silver", cp,
                               options=ONE_FILE_PER_BATCH, trigger=None, after_bronze=crash)
    with pytest.raises(Exception):
        q.awaitTermination()
    bronze_versions = {r.version for r in read_layer_versions(spark, f"{lake}/bronze").select("version").distinct().collect()}
    silver_versions = {r.version for r in read_layer_versions(spark, f"{lake}/silver").select("version").distinct().collect()}
    assert 3 in bronze_versions and 3 not in silver_versions
    q = cdc.start_apply_stream(spark, src + "/*", f"{lake}/bronze", f"{lake}/silver", cp,
                               options=ONE_FILE_PER_BATCH, trigger=None)
    drain(q, None)
    got = read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS).collect()
    assert canon(got) == canon(_expected_silver(spark, tables))


@pytest.mark.parametrize("seed", [3, 8])
def test_batches_in_any_order_with_replays_give_the_same_layers(spark, tables, work_dir, seed):
    import random
    lake = f"{work_dir}/lake"
    residents.full_load(spark, tables, lake)
    msgs = spark.read.parquet(f"{tables}/change_messages.parquet").withColumn("_b", (F.rand(seed) * 4).cast("int"))
    order = [0, 1, 2, 3]
    random.Random(seed).shuffle(order)
    order.append(order[1])  # replay one batch under its own id
    run = cdc.apply_batch(f"{lake}/bronze", f"{lake}/silver")
    for pos, b in enumerate(order):
        batch_id = pos if pos < 4 else 1
        run(msgs.filter(F.col("_b") == b).drop("_b"), batch_id)
    bronze = read_layer(spark, f"{lake}/bronze").select(*BRONZE_COLUMNS).collect()
    assert canon(bronze) == canon(change_log.apply_change_log(spark, tables).collect())
    silver = read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS).collect()
    assert canon(silver) == canon(_expected_silver(spark, tables))
