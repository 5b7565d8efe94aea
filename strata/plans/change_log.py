"""Jobs over the resident change log: applying it to the snapshot, and reporting on it.

Versions of a resident id are its snapshot row (sequence ``SNAPSHOT_SEQ``, offset -1) and its
decoded change events (sequence ``ts_ms``, message offset).  Versions are ordered by
``(seq, offset)``; the greatest wins, and the id is live unless the winner is a delete.
Because the winner is picked by order and not by arrival, the result does not depend on the
order messages were delivered in.  An id always stays in one topic partition, so offsets
order the versions of an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.operators.changes import (
    change_envelopes, decode_change_events as decode_events, decode_keyless_changes as decode_keyless,
    parse_after_image, quarantine_change_messages,
)
from strata.operators.ordering import ordered_within_key, prefix_max_before
from strata.operators.residents import to_raw
from strata.operators.versions import latest_per_key
from strata.functions import parse_lenient_date, trim_ws
from strata.functions.dates import utc_date, utc_date_of_millis, utc_hour_start
from strata.schemas import BRONZE_COLUMNS, RESIDENT_DOCUMENT, RESIDENT_FIELDS, SNAPSHOT_SEQ
from strata.sources.tables import read_table, spread

# Sequence chunk (one day, in ms) and offset chunk used to spread a hot id over tasks in
# ordered scans; see strata.operators.ordering.
SEQ_CHUNK_MS = 86_400_000
OFFSET_CHUNK = 100_000
# Instant of the point-in-time view: 2024-04-01T00:00:00Z in epoch ms.
AS_OF_SEQ = 1711929600000
# Delete markers older than this are purged: 2024-06-01T00:00:00Z in epoch ms.
PURGE_HORIZON = 1717200000000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resident_docs")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "change_messages"))


def decode_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed change event per decodable change message (duplicates kept)."""
    return decode_events(messages(spark, tables_dir))


def decode_keyless_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events decoded from the value alone; deletes cannot be identified and drop."""
    return decode_keyless(messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages with a value that cannot be decoded, with the reason."""
    return quarantine_change_messages(messages(spark, tables_dir))


NARROW = ("id", "op", "seq", "topic", "partition", "offset", "timestamp")


def unique_changes(msgs: DataFrame, columns=NARROW) -> DataFrame:
    """Decoded changes, exact duplicate messages counted once.

    Only ``columns`` are kept, and they are chosen before the de-duplication so its shuffle
    carries narrow rows, not after-images.  Messages equal in (topic, partition, offset) are
    copies and decode to equal rows, so a plain ``distinct`` removes them; it runs as a hash
    aggregate, partially before the shuffle.
    """
    return change_envelopes(msgs).select(*columns).distinct()


def _doc_versions(docs: DataFrame, msgs: DataFrame, upto: int | None = None) -> DataFrame:
    """Snapshot and change versions carrying the document: a typed struct for snapshot rows,
    the after-image text for changes (parsed only for winners, after the reduction)."""
    raw = to_raw(docs)
    snap = raw.select("id", F.struct(*RESIDENT_FIELDS).alias("doc"),
                      F.lit(None).cast("string").alias("after"),
                      F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
                      F.lit(-1).cast("bigint").alias("offset"), F.lit("insert").alias("op"))
    chg = change_envelopes(msgs)
    if upto is not None:
        chg = chg.filter(F.col("seq") <= upto)
    chg = chg.select("id", F.lit(None).cast(RESIDENT_DOCUMENT).alias("doc"), "after", "seq",
                     "offset", "op")
    return snap.unionByName(chg)


def _winner_fields(winners: DataFrame) -> DataFrame:
    doc = F.when(F.col("offset") < 0, F.col("doc")).otherwise(parse_after_image(F.col("after")))
    return winners.withColumn("doc", doc).select(
        "id", "seq", "offset", "op", *[F.col("doc")[f].alias(f) for f in RESIDENT_FIELDS])


def bronze_state(docs: DataFrame, msgs: DataFrame) -> DataFrame:
    """Bronze after the whole change log, delete markers included: bronze columns plus
    ``seq_offset`` (the winner's offset, -1 for snapshot rows)."""
    winners = latest_per_key(_doc_versions(docs, msgs), ["id"], ["seq", "offset"])
    w = _winner_fields(winners)
    return w.select("id", *RESIDENT_FIELDS, F.col("seq").alias("timestamp"),
                    F.col("op").alias("transaction"), F.col("offset").alias("seq_offset")) \
        .withColumn("Birthday", parse_lenient_date(F.col("Birthday")))


def live_bronze(docs: DataFrame, msgs: DataFrame) -> DataFrame:
    return bronze_state(docs, msgs).filter(F.col("transaction") != "delete").select(*BRONZE_COLUMNS)


def apply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole change log onto the snapshot; the live bronze resident rows."""
    return live_bronze(documents(spark, tables_dir), messages(spark, tables_dir))


def _winners_narrow(docs: DataFrame, msgs: DataFrame) -> DataFrame:
    snap = docs.select(F.col("_id").alias("id"), F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
                       F.lit(-1).cast("bigint").alias("offset"), F.lit("insert").alias("op"),
                       F.lit(True).alias("in_snapshot"))
    chg = change_envelopes(msgs).select("id", "seq", "offset", "op",
                                        F.lit(False).alias("in_snapshot"))
    return (snap.unionByName(chg).groupBy("id").agg(
        F.max_by(F.struct("seq", "offset", "op"), F.struct("seq", "offset")).alias("w"),
        F.max("in_snapshot").alias("in_snapshot"))
        .select("id", "w.seq", "w.offset", "w.op", "in_snapshot"))


def deleted_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose final state after the change log is deleted, with the deleting change."""
    w = _winners_narrow(documents(spark, tables_dir), messages(spark, tables_dir))
    return w.filter(F.col("op") == "delete").select(
        "id", F.col("seq").alias("delete_seq"), F.col("offset").alias("delete_offset"),
        "in_snapshot")


def net_changes_since_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, what the change log did to the snapshot: inserted, updated or deleted."""
    w = _winners_narrow(documents(spark, tables_dir), messages(spark, tables_dir))
    live = F.col("op") != "delete"
    kind = (F.when(live & ~F.col("in_snapshot"), F.lit("inserted"))
            .when(~live & F.col("in_snapshot"), F.lit("deleted"))
            .when(live & F.col("in_snapshot") & (F.col("offset") >= 0), F.lit("updated")))
    return (w.select("id", kind.alias("change_kind"), F.col("seq").alias("final_seq"))
            .filter(F.col("change_kind").isNotNull()))


def residents_as_of(spark: SparkSession, tables_dir: str, as_of_seq: int = AS_OF_SEQ) -> DataFrame:
    """The resident table as it stood at ``as_of_seq`` (epoch ms)."""
    versions = _doc_versions(documents(spark, tables_dir), messages(spark, tables_dir),
                             upto=as_of_seq)
    winners = latest_per_key(versions, ["id"], ["seq", "offset"])
    w = _winner_fields(winners).filter(F.col("op") != "delete")
    op = F.when(F.col("offset") < 0, F.lit("snapshot")).otherwise(F.col("op"))
    return w.select("id", "seq", op.alias("op"), "userId", "FullName", "Phone", "Email",
                    "ResidenceStatus")


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest decoded change per id (by sequence, then offset) and the id's change count."""
    ch = unique_changes(messages(spark, tables_dir))
    return (ch.groupBy("id").agg(
        F.max_by(F.struct("op", "seq", "partition", "offset"), F.struct("seq", "offset")).alias("w"),
        F.count(F.lit(1)).alias("changes"))
        .select("id", "w.op", "w.seq", "w.partition", "w.offset", "changes"))


def change_counts_per_resident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes per id, with the first and last change sequence."""
    ch = unique_changes(messages(spark, tables_dir))
    return ch.groupBy("id").agg(
        F.count_if(F.col("op") == "insert").alias("inserts"),
        F.count_if(F.col("op") == "update").alias("updates"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def top_changed_residents(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` ids with the most changes, ranked by changes then id."""
    ch = unique_changes(messages(spark, tables_dir))
    counts = ch.groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    best = counts.orderBy(F.desc("changes"), F.asc("id")).limit(top)
    # ``best`` holds at most ``top`` rows, so ranking it in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("id")))
    return best.select(rank.cast("int").alias("rank"), "id", "changes")


def change_volume_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per UTC hour of change time and operation."""
    ch = unique_changes(messages(spark, tables_dir))
    hour = utc_hour_start(F.timestamp_millis("seq"))
    return ch.groupBy(hour.alias("hour"), "op").agg(F.count(F.lit(1)).alias("changes"))


def cdc_lag_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily capture-to-arrival lag percentiles (approximate, rank error 1/accuracy)."""
    ch = unique_changes(messages(spark, tables_dir))
    lag = (F.unix_millis("timestamp") - F.col("seq")).alias("lag_ms")
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (ch.select(utc_date(F.col("timestamp")).alias("day"), lag)
            .groupBy("day").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def distinct_changed_residents_daily(spark: SparkSession, tables_dir: str,
                                     exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Changes per UTC day of change time and the number of distinct ids that changed.

    By default the distinct count is exact, from a two-level aggregation (day and id, then
    day) that Spark pre-aggregates before each shuffle, so it meets any error bound.  With
    ``exact=False`` it is a HyperLogLog++ estimate with relative deviation ``rsd``.
    """
    ch = unique_changes(messages(spark, tables_dir))
    day = utc_date_of_millis(F.col("seq")).alias("day")
    if not exact:
        return ch.groupBy(day).agg(
            F.count(F.lit(1)).alias("changes"),
            F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))
    per_id = ch.groupBy(day, "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("day").agg(F.sum("n").alias("changes"),
                                     F.count(F.lit(1)).cast("double").alias("approx_ids"))


def field_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field is named as updated in the update descriptions."""
    ch = (unique_changes(messages(spark, tables_dir), NARROW + ("update_description",))
          .filter(F.col("op") == "update"))
    updated = F.from_json("update_description", "updatedFields string")["updatedFields"]
    keys = F.array_distinct(F.json_object_keys(updated))
    return (ch.select(F.explode(keys).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("updates")))


def duplicate_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once: equal key and value bytes (null values equal)."""
    msgs = messages(spark, tables_dir)
    return (msgs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"),
                                            F.count_distinct("offset").alias("offsets"))
            .filter(F.col("copies") >= 2)
            .select(F.col("key").cast("string").alias("key_text"),
                    F.col("value").cast("string").alias("value_text"), "copies", "offsets"))


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived after a newer version of the same id was already known.

    Versions arrive in offset order, the snapshot first.  A change is late when an earlier
    arriving version has a greater ``(seq, offset)``, which, as earlier arrivals have smaller
    offsets, means a strictly greater sequence.  ``newer_seq`` is the greatest sequence among
    the earlier arrivals.
    """
    docs = documents(spark, tables_dir)
    ch = unique_changes(messages(spark, tables_dir)).select("id", "op", "seq", "partition", "offset")
    snap = docs.select(F.col("_id").alias("id"), F.lit(SNAPSHOT_SEQ).cast("bigint").alias("snap_seq"))
    with_prev = prefix_max_before(ch, ["id"], ["offset"],
                                  F.floor(F.col("offset") / OFFSET_CHUNK), "seq", "prev_max")
    j = with_prev.join(snap, "id", "left")
    newer = F.greatest("prev_max", "snap_seq")
    return (j.withColumn("newer_seq", newer).filter(F.col("newer_seq") > F.col("seq"))
            .select("id", "op", "seq", "partition", "offset", "newer_seq"))


def resident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history of every id: one row per snapshot, insert or update version.

    Versions equal in id, sequence, operation and after-image count once (smallest offset
    kept).  ``version_no`` counts deletes too; a delete ends the version before it.
    """
    docs = documents(spark, tables_dir)
    snap = docs.select(F.col("_id").alias("id"), F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
                       F.lit(-1).cast("bigint").alias("offset"), F.lit("snapshot").alias("op"),
                       "userId", "Phone", "Email", "ResidenceStatus")
    # Versions equal in (id, seq, op, after-image) are one version.  They are grouped by a
    # SHA-256 digest of the after-image, so the shuffle carries 32 bytes instead of the
    # document; equal digests mean equal text, and equal text means equal fields.
    fields = ["userId", "Phone", "Email", "ResidenceStatus"]
    doc = F.from_json("after", ", ".join(f"{f} string" for f in fields))
    chg = (change_envelopes(messages(spark, tables_dir))
           .select("id", "seq", "op", "offset", F.sha2("after", 256).alias("image"),
                   *[doc[f].alias(f) for f in fields])
           .groupBy("id", "seq", "op", "image")
           .agg(F.min_by(F.struct(*fields, "offset"), F.col("offset")).alias("v"))
           .select("id", "seq", F.col("v.offset").alias("offset"), "op",
                   *[F.col(f"v.{f}").alias(f) for f in fields]))
    versions = snap.unionByName(chg)
    ordered = ordered_within_key(versions, ["id"], ["seq", "offset"],
                                 F.floor(F.col("seq") / SEQ_CHUNK_MS), lead_cols=["seq"],
                                 row_no="version_no")
    return (ordered.filter(F.col("op") != "delete")
            .select("id", "version_no", F.col("seq").alias("valid_from"),
                    F.col("next_seq").alias("valid_to"), "op", "userId", "Phone", "Email",
                    "ResidenceStatus"))


def apartment_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live residents and owners per (block, floor, room) after the change log."""
    live = apply_change_log(spark, tables_dir)
    entries = (live.select("id", F.explode("Apartments").alias("a"))
               .filter(F.col("a.block").isNotNull() & F.col("a.room").isNotNull())
               .select("id", F.col("a.block").alias("block"), F.col("a.floor").alias("floor"),
                       F.col("a.room").alias("room"),
                       (F.lower(trim_ws(F.col("a.role"))) == "owner").alias("is_owner")))
    per_id = entries.groupBy("block", "floor", "room", "id").agg(
        F.max(F.coalesce("is_owner", F.lit(False))).alias("is_owner"))
    return per_id.groupBy("block", "floor", "room").agg(
        F.count(F.lit(1)).alias("residents"), F.count_if("is_owner").alias("owners"))
