"""Erasing the data of deleted residents from every table of the lake.

Bronze keeps a marker for each deleted id, without document fields.  The ids to erase are read from these markers, so erasing can
be repeated: a second run finds the same ids and nothing left of them, and a run after a crash finishes what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.operators.changes import extract_envelope, object_id
from strata.operators.residents import silver_columns
from strata.plans.change_log import bronze_state, documents, messages
from strata.plans.residents import dated_snapshot, load_raw
from strata.schemas import KEY, OP, RESIDENT_FIELDS, VERSION
from strata.session import new_run_dir
from strata.sources.layers import path_exists, read_layer, write_layer, write_table
from strata.streaming.cdc import archive_columns


def message_owner(key: Column, value: Column) -> Column:
    """The id that a change message belongs to, by its key, else by the document it carries; null if neither tells."""
    named = F.from_json(key, "payload struct<id:string>")["payload"]["id"]
    carried = F.from_json(extract_envelope(value)["after"], "_id string")["_id"]
    return F.coalesce(object_id(named), named, object_id(carried))


def replace_rows(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame | None], partition_by: Sequence[str] = ()) -> None:
    """Rewrite the table at ``path`` with what ``change`` makes of it; None leaves it as it is.

    The new rows are first copied beside the table.  A run that stopped while the table was being replaced is thus finished by
    the next one from the copy.  Other writers must pause from the first run until one has ended well.
    """
    rows, state = f"{path}_next/rows", f"{path}_next/state"

    def mark(word: str) -> None:
        spark.range(0, 1, 1, 1).select(F.lit(word).alias("state")).write.mode("overwrite").text(state)

    def write(df: DataFrame, to: str) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(to)

    def replace_from_copy() -> None:
        write(spark.read.parquet(rows), path)
        mark("replaced")
        write(spark.read.parquet(path).limit(0), rows)

    if path_exists(spark, state, "text") and spark.read.text(state).first()[0] == "copied":
        replace_from_copy()
    changed = change(spark.read.parquet(path))
    if changed is not None:
        write(changed, rows)
        mark("copied")
        replace_from_copy()


def erase_residents(spark: SparkSession, lake: str) -> None:
    """Remove every id that bronze marks as deleted from the archive, the layers and all snapshots of ``lake``."""
    markers = read_layer(spark, f"{lake}/bronze", live_only=False, columns=[OP]).filter(F.col(OP) == "delete")
    # Stored first: bronze is one of the tables that change.
    write_table(markers.select(F.col(KEY).alias("erased")), f"{lake}/erased_ids")
    erased = spark.read.parquet(f"{lake}/erased_ids")

    def without(owner: Column) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.withColumn("_owner", owner).join(erased, F.col("_owner") == F.col("erased"), "left_anti").drop("_owner")

    def markers_only(rows: DataFrame) -> DataFrame | None:
        known = rows.join(erased, F.col(KEY) == F.col("erased"), "left")
        gone = F.col("erased").isNotNull()
        is_marker = F.col(OP).eqNullSafe("delete")
        has_fields = reduce(or_, [F.col(c).isNotNull() for c in RESIDENT_FIELDS])
        # Usually only markers are left of an erased id, and bronze need not be written again.
        if known.filter(gone & (~is_marker | has_fields)).isEmpty():
            return None
        emptied = [F.when(~gone, F.col(c)).alias(c) if c in RESIDENT_FIELDS else F.col(c) for c in rows.columns]
        return known.filter(~gone | is_marker).select(*emptied)

    replace_rows(spark, f"{lake}/archive", without(message_owner(F.col("key"), F.col("value"))))
    replace_rows(spark, f"{lake}/raw", without(F.col(KEY)))
    replace_rows(spark, f"{lake}/silver", without(F.col(KEY)), [VERSION])
    replace_rows(spark, f"{lake}/snapshots", without(F.col(KEY)), ["snapshot_id"])
    replace_rows(spark, f"{lake}/bronze", markers_only, [VERSION])


def erase_deleted_residents(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Build the lake from the collection and its change log if it is not there yet, then erase the deleted residents.

    Returns the archive of raw messages afterwards.
    """
    lake = lake_dir or new_run_dir(spark, "erasure")
    if not path_exists(spark, f"{lake}/silver"):  # written last
        write_table(archive_columns(messages(spark, tables_dir)), f"{lake}/archive")
        load_raw(spark, tables_dir, lake)
        dated_snapshot(spark, tables_dir, lake)
        write_layer(bronze_state(documents(spark, tables_dir), messages(spark, tables_dir)), f"{lake}/bronze")
        write_layer(silver_columns(spark.read.parquet(f"{lake}/bronze").drop(VERSION)), f"{lake}/silver")
    erase_residents(spark, lake)
    return spark.read.parquet(f"{lake}/archive")
