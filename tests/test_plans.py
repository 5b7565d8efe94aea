"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from plan_text import physical_plan
from strata.operators.ordering import ordered_within_key
from strata.operators.versions import latest_per_key
from strata.plans import change_log, dump, medications, residents, sensors

BATCH_JOBS = [
    change_log.latest_change_per_key, change_log.late_change_report, change_log.duplicate_change_report,
    change_log.deleted_residents, change_log.resident_versions, change_log.residents_as_of,
    change_log.net_changes_since_snapshot, change_log.change_counts_per_resident,
    change_log.top_changed_residents, change_log.decode_change_events, change_log.quarantine_bad_messages,
    change_log.apply_change_log, change_log.decode_keyless_changes, change_log.change_volume_per_hour,
    change_log.cdc_lag_percentiles, change_log.distinct_changed_residents_daily,
    change_log.field_change_frequency, change_log.apartment_occupancy,
    dump.translate_resident_status, dump.dump_tag_profile, dump.reconcile_dump_with_documents,
    medications.active_medications_as_of, medications.medication_cost_by_payer_year,
    residents.residents_by_age_band, residents.document_field_fill_rates, residents.duplicate_contacts,
    residents.invalid_birthdays, residents.mask_sensitive_fields, residents.created_time_to_timestamp,
    residents.flags_as_text, sensors.sensor_clean_readings, sensors.sensor_quarantine, sensors.sensor_dedup,
    sensors.sensor_late_arrivals, sensors.sensor_latest_per_device, sensors.sensor_sliding_hour,
    sensors.sensor_sessions, sensors.sensor_daily_quantiles, sensors.sensor_outliers, sensors.sensor_gaps,
    sensors.distinct_devices_hourly, sensors.sensor_device_health,
]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tables, job):
    plan = physical_plan(job(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_per_key_aggregates_before_the_shuffle(spark):
    # One key holds a third of the rows (made-up values).
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    plan = physical_plan(latest_per_key(df, ["k"], ["seq"]))
    assert "partial_max_by" in plan


def test_ordered_scan_shuffles_by_key_and_chunk(spark):
    rnd = random.Random(1)
    rows = [("hot" if rnd.random() < 0.4 else "cold", rnd.randrange(1000)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, t long")
    out = ordered_within_key(df, ["k"], ["t"], F.floor(F.col("t") / 100), lag_cols=["t"])
    plan = physical_plan(out)
    assert "hashpartitioning(k#" in plan and "_chunk#" in plan.split("hashpartitioning(k#", 1)[1].split(")", 1)[0]


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = physical_plan(medications.active_medications_as_of(spark, tables))
    assert "PushedFilters: [IsNotNull(start_ts), LessThanOrEqual(start_ts" in plan
    raw = physical_plan(residents.silver_rows(spark, tables))
    read_schema = raw.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "ResidenceRole" not in read_schema and "areaPolicy" not in read_schema
    counts = physical_plan(change_log.change_counts_per_resident(spark, tables))
    assert "timestampType" not in counts.split("ReadSchema: ", 1)[1].split("\n", 1)[0]


TIME_JOBS = [change_log.cdc_lag_percentiles, change_log.distinct_changed_residents_daily,
             change_log.change_volume_per_hour, medications.medication_cost_by_payer_year,
             medications.active_medications_as_of, sensors.sensor_daily_quantiles,
             sensors.sensor_outliers, sensors.distinct_devices_hourly, sensors.sensor_device_health,
             sensors.sensor_clean_readings, sensors.sensor_sliding_hour,
             residents.created_time_to_timestamp]


@pytest.mark.parametrize("job", TIME_JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_the_session_time_zone(spark, tables, job):
    from compare import canon
    utc = canon(job(spark, tables).collect())
    try:
        for tz in ("Asia/Ho_Chi_Minh", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert canon(job(spark, tables).collect()) == utc, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
