"""Every query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from strata.plans import change_log, dump, medications, resident_history, residents, sensors, streams
from strata.plans.reference_sql import reference_sql

JOBS = {
    "medication_episodes": medications.medication_episodes,
    "load_medications_silver": medications.load_medications_silver,
    "apartment_stays": resident_history.apartment_stays,
    "daily_resident_balance": resident_history.daily_resident_balance,
    "resident_changes_by_field_owner": resident_history.resident_changes_by_field_owner,
    "document_schema_drift": resident_history.document_schema_drift,
    "latest_change_per_key": change_log.latest_change_per_key,
    "late_change_report": change_log.late_change_report,
    "duplicate_change_report": change_log.duplicate_change_report,
    "deleted_residents": change_log.deleted_residents,
    "resident_versions": change_log.resident_versions,
    "residents_as_of": change_log.residents_as_of,
    "net_changes_since_snapshot": change_log.net_changes_since_snapshot,
    "purge_delete_markers": streams.purge_delete_markers,
    "change_counts_per_resident": change_log.change_counts_per_resident,
    "top_changed_residents": change_log.top_changed_residents,
    "decode_change_events": change_log.decode_change_events,
    "quarantine_bad_messages": change_log.quarantine_bad_messages,
    "apply_change_log": change_log.apply_change_log,
    "apply_change_stream": streams.apply_change_stream,
    "compact_resident_layers": streams.compact_resident_layers,
    "decode_keyless_changes": change_log.decode_keyless_changes,
    "stage_changes": streams.stage_changes,
    "upsert_staged_changes": streams.upsert_staged_changes,
    "refresh_silver": streams.refresh_silver,
    "verify_silver_matches_bronze": streams.verify_silver_matches_bronze,
    "archive_change_json": streams.archive_change_json,
    "archive_and_apply": streams.archive_and_apply,
    "recover_after_crash": streams.recover_after_crash,
    "resident_identity_clusters": residents.resident_identity_clusters,
    "archive_change_parquet": streams.archive_change_parquet,
    "change_volume_per_hour": change_log.change_volume_per_hour,
    "field_change_frequency": change_log.field_change_frequency,
    "distinct_changed_residents_daily": change_log.distinct_changed_residents_daily,
    "distinct_devices_hourly": sensors.distinct_devices_hourly,
    "apartment_occupancy": change_log.apartment_occupancy,
    "flatten_items": dump.flatten_items,
    "flatten_pending_items": dump.flatten_pending_items,
    "load_silver_bilingual": dump.load_silver_bilingual,
    "translate_resident_status": dump.translate_resident_status,
    "dump_tag_profile": dump.dump_tag_profile,
    "reconcile_dump_with_documents": dump.reconcile_dump_with_documents,
    "land_relational_table": medications.land_relational_table,
    "active_medications_as_of": medications.active_medications_as_of,
    "medication_cost_by_payer_year": medications.medication_cost_by_payer_year,
    "residents_by_age_band": residents.residents_by_age_band,
    "document_field_fill_rates": residents.document_field_fill_rates,
    "duplicate_contacts": residents.duplicate_contacts,
    "full_load": residents.full_load,
    "load_raw": residents.load_raw,
    "load_bronze": residents.load_bronze,
    "load_silver": residents.load_silver,
    "dated_snapshot": residents.dated_snapshot,
    "invalid_birthdays": residents.invalid_birthdays,
    "mask_sensitive_fields": residents.mask_sensitive_fields,
    "created_time_to_timestamp": residents.created_time_to_timestamp,
    "flags_to_text": residents.flags_as_text,
    "ingest_sensors": streams.ingest_sensors,
    "ingest_sensors_raw": streams.ingest_sensors_raw,
    "sensor_clean_readings": sensors.sensor_clean_readings,
    "sensor_quarantine": sensors.sensor_quarantine,
    "sensor_dedup": sensors.sensor_dedup,
    "sensor_late_arrivals": sensors.sensor_late_arrivals,
    "sensor_latest_per_device": sensors.sensor_latest_per_device,
    "sensor_minute_windows": streams.sensor_minute_windows,
    "sensor_minute_windows_batch": sensors.sensor_minute_windows_batch,
    "sensor_readings": sensors.sensor_readings,
    "sensor_device_health": sensors.sensor_device_health,
    "sensor_sliding_hour": sensors.sensor_sliding_hour,
    "sensor_sessions": sensors.sensor_sessions,
    "sensor_outliers": sensors.sensor_outliers,
    "sensor_gaps": sensors.sensor_gaps,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = JOBS[name](spark, tables)
    cols, duck = duckdb_rows(tables, SQL[name])
    assert df.columns == cols, (df.columns, cols)
    only_spark, only_duck = diff(df.collect(), duck, digits=6)
    assert not only_spark and not only_duck, (only_spark, only_duck)
