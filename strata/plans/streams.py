"""End-to-end streaming jobs, each run until its input is drained, and the batch jobs that
maintain the layers they write.

Every job takes ``(spark, tables_dir, lake_dir=None, ...)``.  ``lake_dir`` is where the job
keeps its tables and checkpoints; by default a fresh folder under ``spark.checkpoint.dir``.
``trigger`` is the production interval; ``None`` processes what is available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions import parse_lenient_date
from strata.operators.residents import silver_columns
from strata.operators.versions import latest_per_key, upsert_newer
from strata.plans.change_log import PURGE_HORIZON, bronze_state, documents, messages
from strata.plans.residents import full_load, silver_rows
from strata.schemas import BRONZE_COLUMNS, SILVER_AS_OF, SILVER_COLUMNS
from strata.session import ensure_checkpoint_dir, new_run_dir
from strata.sources.layers import (
    compact_layer, path_exists, read_layer, read_layer_versions, resolve_layer, write_layer,
)
from strata.sources.tables import table_stream_path
from strata.streaming import cdc, sensors as sensor_streams
from strata.streaming.runner import await_all, drain


def _lake(spark: SparkSession, lake_dir: str | None, name: str) -> str:
    return lake_dir or new_run_dir(spark, name)


def _changes_source(tables_dir: str) -> str:
    return table_stream_path(tables_dir, "change_messages")


def _sensor_source(tables_dir: str) -> str:
    return table_stream_path(tables_dir, "sensor_messages")


def rewrite_layer(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a layer with rows computed from it: checkpoint them to the shared folder
    first, since a table cannot be overwritten while it is read."""
    ensure_checkpoint_dir(spark)
    write_layer(df.checkpoint(eager=True), path)


def _load_before_stream(spark: SparkSession, tables_dir: str, lake: str) -> str:
    """Load the layers in full unless the change application has already started on them.

    Its checkpoint skips the changes it has read, so loading the snapshot again would lose
    them.  Returns the checkpoint's path.
    """
    checkpoint = f"{lake}/_checkpoints/apply"
    if not path_exists(spark, f"{checkpoint}/metadata", "text"):
        full_load(spark, tables_dir, lake)
    return checkpoint


# --- change application -------------------------------------------------------------------

def apply_change_stream(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                        trigger: str | None = cdc.APPLY_TRIGGER) -> DataFrame:
    """Full load, then keep bronze and silver current from the change stream; the silver rows.

    The stream reads from the earliest offset, merges each micro-batch into bronze and then
    silver, and checkpoints; a restart with the same ``lake_dir`` resumes after the last
    committed batch.
    """
    lake = _lake(spark, lake_dir, "cdc")
    checkpoint = _load_before_stream(spark, tables_dir, lake)
    q = cdc.start_apply_stream(spark, _changes_source(tables_dir), f"{lake}/bronze",
                               f"{lake}/silver", checkpoint, trigger=trigger)
    drain(q, trigger)
    return read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS)


def archive_change_json(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                        trigger: str | None = None) -> DataFrame:
    """Archive every raw change message as JSON lines; the archived rows."""
    lake = _lake(spark, lake_dir, "archive")
    q = cdc.start_archive_stream(spark, _changes_source(tables_dir), f"{lake}/archive_json",
                                 f"{lake}/_checkpoints/archive_json", "json", trigger=trigger)
    drain(q, trigger)
    return cdc.read_archive(spark, f"{lake}/archive_json", "json")


def archive_change_parquet(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                           trigger: str | None = None) -> DataFrame:
    """Archive every raw change message as text columns in Parquet; the archived rows."""
    lake = _lake(spark, lake_dir, "archive")
    q = cdc.start_archive_stream(spark, _changes_source(tables_dir), f"{lake}/archive_parquet",
                                 f"{lake}/_checkpoints/archive_parquet", "parquet", trigger=trigger)
    drain(q, trigger)
    return cdc.read_archive(spark, f"{lake}/archive_parquet", "parquet")


def archive_and_apply(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the JSON archive and the change application as two consumers of one stream,
    each with its own checkpoint; if either fails the other is stopped.  The archive rows."""
    lake = _lake(spark, lake_dir, "cdc")
    checkpoint = _load_before_stream(spark, tables_dir, lake)
    src = _changes_source(tables_dir)
    archive = cdc.start_archive_stream(spark, src, f"{lake}/archive_json",
                                       f"{lake}/_checkpoints/archive_json", "json", trigger=None)
    apply = cdc.start_apply_stream(spark, src, f"{lake}/bronze", f"{lake}/silver",
                                   checkpoint, trigger=None)
    await_all(spark, [archive, apply])
    return cdc.read_archive(spark, f"{lake}/archive_json", "json")


class SimulatedCrash(RuntimeError):
    """Raised by the recovery drill between the bronze and silver commits."""


def recover_after_crash(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                        crash_batch: int = 0) -> DataFrame:
    """Recovery drill: the change application crashes after committing batch
    ``crash_batch`` to bronze but before silver; a restart from the checkpoint replays the
    batch, which rewrites the same bronze partition and then commits silver.  Returns the
    repaired silver rows, which equal an uninterrupted run's."""
    lake = _lake(spark, lake_dir, "cdc")
    cp = _load_before_stream(spark, tables_dir, lake)
    src = _changes_source(tables_dir)

    def crash(batch_id: int) -> None:
        if batch_id == crash_batch:
            raise SimulatedCrash(f"stopped between the bronze and silver commits of batch {batch_id}")

    q = cdc.start_apply_stream(spark, src, f"{lake}/bronze", f"{lake}/silver", cp,
                               trigger=None, after_bronze=crash)
    try:
        q.awaitTermination()
    except Exception as e:
        if "SimulatedCrash" not in str(e) and not isinstance(e, SimulatedCrash):
            raise
    q = cdc.start_apply_stream(spark, src, f"{lake}/bronze", f"{lake}/silver", cp, trigger=None)
    drain(q, None)
    return read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS)


# --- layer maintenance --------------------------------------------------------------------

def compact_resident_layers(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                            trigger: str | None = None) -> DataFrame:
    """Apply the change stream to freshly loaded layers, then fold each layer's versions
    into one (delete markers kept), so reads stop paying for the accumulated batches.
    Returns the silver rows, which compaction leaves unchanged."""
    lake = _lake(spark, lake_dir, "cdc")
    checkpoint = _load_before_stream(spark, tables_dir, lake)
    q = cdc.start_apply_stream(spark, _changes_source(tables_dir), f"{lake}/bronze",
                               f"{lake}/silver", checkpoint, trigger=trigger)
    drain(q, trigger)
    ensure_checkpoint_dir(spark)
    compact_layer(spark, f"{lake}/bronze")
    compact_layer(spark, f"{lake}/silver")
    return read_layer(spark, f"{lake}/silver").select(*SILVER_COLUMNS)


def purge_delete_markers(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                         horizon: int = PURGE_HORIZON) -> DataFrame:
    """Bronze after the change log keeps a delete marker per deleted id.  Rewrite bronze
    without the markers older than ``horizon`` (epoch ms); return the markers that remain."""
    lake = _lake(spark, lake_dir, "cdc")
    path = f"{lake}/bronze"
    write_layer(bronze_state(documents(spark, tables_dir), messages(spark, tables_dir)), path)
    current = latest_per_key(read_layer_versions(spark, path), ["id"],
                             ["timestamp", "seq_offset", "version"]).drop("version")
    keep = (current.filter((F.col("transaction") != "delete") | (F.col("timestamp") >= horizon)))
    rewrite_layer(spark, keep, path)
    stored = resolve_layer(read_layer_versions(spark, path), live_only=False)
    return (stored.filter(F.col("transaction") == "delete")
            .select("id", F.col("timestamp").alias("seq")))


def verify_silver_matches_bronze(spark: SparkSession, tables_dir: str,
                                 as_of: str = SILVER_AS_OF) -> DataFrame:
    """Ids where a stored silver disagrees with silver derived from bronze.

    Bronze is the live result of the change log; the stored silver is a full load's, which
    missed every change.  Issues: ``missing_in_silver``, ``extra_in_silver`` and
    ``stale_in_silver`` (a column differs; null equals null, lists compare in order).
    """
    bronze = bronze_state(documents(spark, tables_dir), messages(spark, tables_dir))
    expected = silver_columns(bronze.filter(F.col("transaction") != "delete").select(*BRONZE_COLUMNS), as_of)
    stored = silver_rows(spark, tables_dir, as_of)
    cols = [c for c in SILVER_COLUMNS if c != "id"]
    e = expected.select("id", F.struct(*cols).alias("e"))
    s = stored.select("id", F.struct(*cols).alias("s"))
    j = e.join(s, "id", "full")
    issue = (F.when(F.col("s").isNull(), F.lit("missing_in_silver"))
             .when(F.col("e").isNull(), F.lit("extra_in_silver"))
             .when(~F.col("e").eqNullSafe(F.col("s")), F.lit("stale_in_silver")))
    return j.select("id", issue.alias("issue")).filter(F.col("issue").isNotNull())


# --- staged batch upserts -------------------------------------------------------------------

def stage_changes(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                  trigger: str | None = cdc.STAGE_TRIGGER) -> DataFrame:
    """Stage each micro-batch of keyless-decoded changes in its own folder; all staged rows."""
    lake = _lake(spark, lake_dir, "staging")
    q = cdc.start_stage_stream(spark, _changes_source(tables_dir), f"{lake}/staged",
                               f"{lake}/_checkpoints/stage", trigger=trigger)
    drain(q, trigger)
    return cdc.read_staged_changes(spark, f"{lake}/staged")


def staged_source(staged: DataFrame) -> DataFrame:
    """Staged rows as bronze rows, reduced per id to the greatest (timestamp, offset)."""
    rows = staged.withColumn("Birthday", parse_lenient_date(F.col("Birthday")))
    best = latest_per_key(rows.drop("partition"), ["id"], ["timestamp", "offset"])
    return best.select(*BRONZE_COLUMNS)


def load_or_merge(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Write ``source`` as the target when none exists; otherwise upsert it, replacing only
    rows it is strictly newer than and never deleting.  Delete markers and offsets stay, so
    changes older than a deletion are still recognised.  Returns the target afterwards."""
    if not path_exists(spark, target_path, "parquet"):
        write_layer(source, target_path)
    else:
        target = latest_per_key(read_layer_versions(spark, target_path), ["id"],
                                ["timestamp", "seq_offset", "version"]).drop("version")
        source = source.withColumn("seq_offset", F.lit(-1).cast("bigint"))
        rewrite_layer(spark, upsert_newer(target, source, "id", "timestamp"), target_path)
    return read_layer(spark, target_path)


def upsert_staged_changes(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Bronze from a full load, then the staged changes upserted into it (newer only)."""
    lake = _lake(spark, lake_dir, "staging")
    if not path_exists(spark, f"{lake}/bronze", "parquet"):
        full_load(spark, tables_dir, lake)
    staged = stage_changes(spark, tables_dir, lake)
    return load_or_merge(spark, staged_source(staged), f"{lake}/bronze").select(*BRONZE_COLUMNS)


def refresh_silver(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                   as_of: str = SILVER_AS_OF) -> DataFrame:
    """Silver recomputed from upserted bronze, keeping stored rows whose timestamp did not
    advance; the silver table afterwards."""
    lake = _lake(spark, lake_dir, "staging")
    bronze = upsert_staged_changes(spark, tables_dir, lake)
    return load_or_merge(spark, silver_columns(bronze, as_of), f"{lake}/silver").select(*SILVER_COLUMNS)


# --- sensors -------------------------------------------------------------------------------

def ingest_sensors(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                   trigger: str | None = None) -> DataFrame:
    """Append every sensor message, parsed, to the readings table; the table's rows."""
    lake = _lake(spark, lake_dir, "sensors")
    q = sensor_streams.start_ingest_stream(spark, _sensor_source(tables_dir), f"{lake}/readings",
                                           f"{lake}/_checkpoints/readings", trigger=trigger)
    drain(q, trigger)
    return spark.read.parquet(f"{lake}/readings")


def ingest_sensors_raw(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Append every sensor message as text to the raw table; the table's rows."""
    lake = _lake(spark, lake_dir, "sensors")
    q = sensor_streams.start_ingest_stream(spark, _sensor_source(tables_dir), f"{lake}/raw",
                                           f"{lake}/_checkpoints/raw", trigger=trigger, raw=True)
    drain(q, trigger)
    return spark.read.parquet(f"{lake}/raw")


def sensor_minute_windows(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    """One-minute windows per device over in-time readings, kept current by a stream."""
    lake = _lake(spark, lake_dir, "sensors")
    q = sensor_streams.start_minute_window_stream(spark, _sensor_source(tables_dir),
                                                  f"{lake}/window_readings", f"{lake}/minute_windows",
                                                  f"{lake}/_checkpoints/minute_windows",
                                                  trigger=trigger)
    drain(q, trigger)
    return sensor_streams.read_minute_windows(spark, f"{lake}/minute_windows")
