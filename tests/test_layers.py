"""Layer tables: replacement, snapshots, compaction and purging keep what readers see."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import canon
from strata.plans import change_log, residents, streams
from strata.schemas import BRONZE_COLUMNS
from strata.sources.layers import compact_layer, read_layer, read_layer_versions, write_layer
from strata.streaming import cdc


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_dated_snapshots_keep_other_labels(spark, tables, work_dir):
    first = residents.dated_snapshot(spark, tables, work_dir, "20240101T000000Z").count()
    second = residents.dated_snapshot(spark, tables, work_dir, "20240115T000000Z").collect()
    again = residents.dated_snapshot(spark, tables, work_dir, "20240115T000000Z").collect()
    assert canon(second) == canon(again)
    stored = spark.read.parquet(f"{work_dir}/snapshots")
    counts = {r.snapshot_id: r["count"] for r in stored.groupBy("snapshot_id").count().collect()}
    assert counts == {"20240101T000000Z": first, "20240115T000000Z": len(second)}


def test_full_load_replaces_streamed_versions(spark, tables, work_dir):
    residents.full_load(spark, tables, work_dir)
    msgs = spark.read.parquet(f"{tables}/change_messages.parquet")
    cdc.apply_batch(f"{work_dir}/bronze", f"{work_dir}/silver")(msgs, 0)
    assert read_layer_versions(spark, f"{work_dir}/bronze").select("version").distinct().count() == 2
    rows = residents.full_load(spark, tables, work_dir).collect()
    assert read_layer_versions(spark, f"{work_dir}/bronze").select("version").distinct().count() == 1
    assert len(rows) == spark.read.parquet(f"{tables}/resident_docs.parquet").count()


def test_compaction_keeps_current_state(spark, tables, work_dir):
    residents.full_load(spark, tables, work_dir)
    msgs = spark.read.parquet(f"{tables}/change_messages.parquet")
    cdc.apply_batch(f"{work_dir}/bronze", f"{work_dir}/silver")(msgs, 0)
    before = read_layer(spark, f"{work_dir}/bronze", live_only=False).collect()
    compact_layer(spark, f"{work_dir}/bronze")
    assert read_layer_versions(spark, f"{work_dir}/bronze").select("version").distinct().count() == 1
    assert canon(read_layer(spark, f"{work_dir}/bronze", live_only=False).collect()) == canon(before)
    live = read_layer(spark, f"{work_dir}/bronze").select(*BRONZE_COLUMNS).collect()
    assert canon(live) == canon(change_log.apply_change_log(spark, tables).collect())


def test_purge_keeps_live_rows_and_recent_markers(spark, tables, work_dir):
    markers = streams.purge_delete_markers(spark, tables, work_dir).collect()
    assert all(r.seq >= 1717200000000 for r in markers)
    live = read_layer(spark, f"{work_dir}/bronze").select(*BRONZE_COLUMNS).collect()
    assert canon(live) == canon(change_log.apply_change_log(spark, tables).collect())
    deleted = change_log.deleted_residents(spark, tables)
    assert {r.id for r in markers} == {r.id for r in deleted.filter(F.col("delete_seq") >= 1717200000000).collect()}


def test_write_layer_requires_nothing_beyond_bronze_columns(spark, tables, work_dir):
    bronze = change_log.apply_change_log(spark, tables)
    write_layer(bronze, f"{work_dir}/b")
    assert canon(read_layer(spark, f"{work_dir}/b").select(*BRONZE_COLUMNS).collect()) == canon(bronze.collect())


def test_load_or_merge_creates_then_upserts(spark, tables, work_dir):
    from strata.plans.streams import load_or_merge, staged_source
    staged = change_log.decode_keyless_changes(spark, tables)
    source = staged_source(staged)
    first = load_or_merge(spark, source, f"{work_dir}/target").select(*BRONZE_COLUMNS).collect()
    assert canon(first) == canon(source.collect())
    # Upserting the same rows again changes nothing: no source row is strictly newer.
    again = load_or_merge(spark, source, f"{work_dir}/target").select(*BRONZE_COLUMNS).collect()
    assert canon(again) == canon(first)
