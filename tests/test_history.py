"""Interval unions, membership spans and the history reports against brute force on small random rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from plan_text import physical_plan
from pyspark.sql import functions as F

from strata.functions.json import field_types, json_object, number_field, string_field
from strata.operators.intervals import membership_spans, with_union_start
from strata.plans import change_log, erasure, medications, resident_history
from strata.schemas import RESIDENT_FIELDS
from strata.sources.layers import read_layer, write_layer, write_layer_batch
from strata.sources.tables import table_path


def test_union_of_intervals_equals_merging_one_by_one(spark):
    choose = random.Random(2)
    rows = []
    for key in ("busy", "b", "c"):
        for _ in range(400 if key == "busy" else 30):
            start = choose.randint(0, 3000)
            rows.append((key, start, start + choose.choice([0, 1, 5, 5, 200])))
    rows += [("b", 7, 9), ("b", 7, 9), ("c", 0, 2900)]
    want = set()
    for key in {r[0] for r in rows}:
        first = reached = None
        for start, end in sorted(r[1:] for r in rows if r[0] == key):
            if reached is None or start > reached:
                first, reached = start, end
            reached = max(reached, end)
            want.add((key, start, end, first))
    table = spark.createDataFrame(rows, "k string, s int, e int")
    found = with_union_start(table, ["k"], "s", "e", F.floor(F.col("s") / 50))
    assert {tuple(r) for r in found.collect()} == want
    assert found.count() == len(rows)


def test_membership_spans_follow_each_member(spark):
    choose = random.Random(4)
    rows, want = [], []
    for key in range(6):
        sets = [(seq, {m for m in ("a", "b", None) if choose.random() < 0.6}) for seq in sorted(choose.sample(range(500), 40))]
        rows += [(key, seq, [(m, 1) for m in sorted(s, key=str)]) for seq, s in sets]
        for m in ("a", "b", None):
            since = None
            for seq, s in [*sets, (None, set())]:
                if m in s and since is None:
                    since = seq
                elif m not in s and since is not None:
                    want.append((key, m, since, seq))
                    since = None
    table = spark.createDataFrame(rows, "id int, seq int, homes array<struct<name:string,n:int>>")
    found = membership_spans(table, "id", "seq", "homes", F.floor(F.col("seq") / 60), "since", "until")
    assert sorted(((r.id, r.member.name, r.since, r.until) for r in found.collect()), key=str) == sorted(want, key=str)


def test_episodes_touch_overlap_and_stay_open(spark, work_dir):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(0), day(5), "p", 1), (2, day(5), day(5), "p", 1), (3, day(6), day(7), "p", 1),  # the second touches the first
            (4, day(9), day(8), "p", 1),  # stops before it starts
            (5, day(400), None, "p", 1), (6, day(900), day(901), "p", 1), (7, day(0), day(1), "p", 2)]
    (spark.createDataFrame(rows, "med_id bigint, start_ts timestamp, stop_ts timestamp, patient_id string, code bigint")
     .withColumn("dispenses", F.lit(2)).write.parquet(table_path(work_dir, "medications")))
    found = {tuple(r) for r in medications.medication_episodes(spark, work_dir).collect()}
    assert found == {("p", 1, day(0), day(5), 2, 4), ("p", 1, day(6), day(7), 1, 2), ("p", 1, day(400), None, 2, 4), ("p", 2, day(0), day(1), 1, 2)}


def test_medications_silver_and_set_aside_add_up(spark, work_dir):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, day(1), day(2), 7, "b ", 1.0), (2, day(1), day(1), 7, " a", 1.0), (3, day(1), None, 7, "b", -1.0), (4, day(3), day(2), 7, "a", 1.0),
            (5, day(1), None, 8, "A\t", 0.0), (6, day(1), None, 8, "a", 0.0)]
    source = spark.createDataFrame(rows, "med_id bigint, start_ts timestamp, stop_ts timestamp, code bigint, description string, total_cost double")
    source.write.parquet(table_path(work_dir, "medications"))
    lake = f"{work_dir}/lake"
    silver = medications.load_medications_silver(spark, work_dir, lake)
    assert {(r.med_id, r.description) for r in silver.collect()} == {(1, "a"), (2, "a"), (5, "A\t"), (6, "A\t")}  # ties: first in text order
    aside = spark.read.parquet(f"{lake}/medications_set_aside")
    assert {(r.med_id, r.description, r.reason) for r in aside.collect()} == {(3, "b", "negative_cost"), (4, "a", "stops_before_start")}


def _change(offset, key, seq, after, updated=None):
    """A made-up change message."""
    payload = {"after": None if after is None else json.dumps(after) if isinstance(after, dict) else after, "ts_ms": seq,
               "updateDescription": None if updated is None else {"updatedFields": json.dumps(updated)}}
    return (bytearray(json.dumps({"payload": {"id": json.dumps({"$oid": key})}}), "utf8"), bytearray(json.dumps({"payload": payload}), "utf8"),
            "t", 0, offset, dt.datetime(2024, 2, 1), 0)


def _write_changes(spark, folder, changes, documents=()):
    spark.createDataFrame(changes, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int").write.parquet(table_path(folder, "change_messages"))
    spark.createDataFrame(documents, "_id string, Apartments array<struct<block:string,role:string,floor:string,room:string>>").write.parquet(table_path(folder, "resident_docs"))


def test_leaving_and_returning_gives_two_stays(spark, work_dir):
    home, other = {"block": "A", "room": "1"}, {"block": "A", "floor": "2", "room": "1"}
    seq = resident_history.SNAPSHOT_SEQ
    changes = [_change(1, "x", seq + 10, {"Apartments": [dict(home, role="owner"), home]}, {}), _change(2, "x", seq + 20, {"Apartments": [other]}, {}),
               _change(3, "x", seq + 30, {"Apartments": [home, {"block": "A"}]}, {}), _change(4, "x", seq + 40, None),
               _change(6, "x", seq + 90, {"Apartments": [other]}, {}), _change(5, "x", seq + 90, {"Apartments": [home]}, {})]  # equal sequence: the later offset holds
    _write_changes(spark, work_dir, changes + changes[:2], [("x", [("A", None, None, "1")])])
    found = sorted(((r.floor, r.moved_in - seq, r.moved_out and r.moved_out - seq) for r in resident_history.apartment_stays(spark, work_dir).collect()), key=str)
    assert found == sorted([(None, 0, 20), ("2", 20, 30), (None, 30, 40), ("2", 90, None)], key=str)


def test_balance_counts_states_at_the_end_of_days(spark, work_dir):
    seq, day = resident_history.SNAPSHOT_SEQ, 86_400_000
    changes = [_change(1, "x", seq + 2 * day, None), _change(2, "x", seq + 2 * day + 5, {"a": 1}), _change(3, "y", seq + 3 * day, {"a": 1}), _change(4, "x", seq + 4 * day - 1, None)]
    _write_changes(spark, work_dir, changes, [("x", None)])
    rows = resident_history.daily_resident_balance(spark, work_dir, "2024-01-16", "2024-01-20").orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 0), (1, 0, 0), (1, 1, 1), (1, 0, 0), (1, 0, 0)]


def test_drift_tells_types_and_cases_apart(spark, work_dir):
    changes = [_change(1, "x", 5, '{"Sex": "5", "sex": 5, "a.b": null, "it\'s": [1], "o": {"Sex": 1}, "f": 1.5}'), _change(2, "x", 9, {"Sex": True}), _change(3, "x", 7, "[1]"), _change(4, "y", 3, {"Sex": "m"})]
    _write_changes(spark, work_dir, changes + changes[:1])
    found = {tuple(r) for r in resident_history.document_schema_drift(spark, work_dir).collect()}
    assert found == {("Sex", "string", 2, 3, 5, True), ("Sex", "boolean", 1, 9, 9, True), ("sex", "number", 1, 5, 5, False), ("a.b", "null", 1, 5, 5, False),
                     ("it's", "array", 1, 5, 5, False), ("o", "object", 1, 5, 5, False), ("f", "number", 1, 5, 5, False)}


def test_drift_works_out_each_layout_once(spark, work_dir):
    # Documents made up for the test: no fields, no object, damaged text, a name that comes twice.
    odd = ["{}", "5", "null", "", '{"Sex": "m', '{"a": 1, "a": 2}', None, '{"Sex": null, "n": -1e3, "Apartments": [], "t": false}']
    changes = [_change(i, "x", 10 + i, text) for i, text in enumerate(odd)]
    _write_changes(spark, work_dir, changes + changes)
    drift = resident_history.document_schema_drift(spark, work_dir)
    assert {tuple(r)[:3] for r in drift.collect()} == {("Sex", "null", 1), ("n", "number", 1), ("Apartments", "array", 1), ("t", "boolean", 1)}
    conditions = [line for line in physical_plan(drift).splitlines() if line.startswith("Condition")]
    assert conditions and not any("transform(" in c or "parseJson" in c for c in conditions)


def test_json_fields_keep_their_types(spark):
    texts = ['{"temp": 4, "t": "x"}', '{"meta": {"temp": "a"}, "temp": 4.5, "t": 1}', '{"temp": "4", "t": null}', '{"temp": 1} x', '{"temp": 1},{}', "[1]", "ERR", "", None, "{}"]
    value = json_object(F.col("j"))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string").select(
        "i", number_field(value, "temp").alias("n"), string_field(value, "t").alias("s"), value.isNotNull().alias("is_object"), field_types(value).alias("types")).orderBy("i").collect()
    assert [(r.n, r.s) for r in rows] == [(4.0, "x"), (4.5, None)] + [(None, None)] * 8
    assert [r.is_object for r in rows] == [True] * 3 + [False] * 6 + [True]
    assert rows[9].types == []


def test_messages_belong_to_their_key_or_their_document(spark):
    key = lambda i: json.dumps({"payload": {"id": i}})
    value = lambda i: json.dumps({"payload": {"after": json.dumps({"_id": {"$oid": i}})}})
    rows = [(key('{"$oid": "a"}'), value("x"), "a"), (key('{"$oid": "a"}'), None, "a"), (key("bare"), '{"payl', "bare"), (key('{"$oid": 5}'), None, '{"$oid": 5}'),
            ("{}", value("x"), "x"), ("{}", value(5), None), ("{}", None, None), (None, "", None)]
    found = spark.createDataFrame(rows, "key string, value string, owner string").select("owner", erasure.message_owner(F.col("key"), F.col("value")).alias("found"))
    assert all(r.owner == r.found for r in found.collect())


def test_erasing_leaves_markers_only_and_can_be_repeated(spark, tables_root, work_dir):
    tables, lake = f"{tables_root}/odd", f"{work_dir}/lake"
    deleted = {r.id for r in change_log.deleted_residents(spark, tables).collect()}
    archive = erasure.erase_deleted_residents(spark, tables, lake)
    everything = change_log.messages(spark, tables).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    owner = erasure.message_owner(F.col("key"), F.col("value"))
    kept = [r for r in everything.withColumn("owner", owner).collect() if r.owner not in deleted]
    count = lambda rows: Counter((r.key, r.value) for r in rows)
    first = count(archive.collect())
    assert deleted and 0 < len(kept) < everything.count() and first == count(kept)
    for table in ("raw", "silver", "snapshots"):
        assert not deleted & {r.id for r in spark.read.parquet(f"{lake}/{table}").select("id").collect()}
    markers = spark.read.parquet(f"{lake}/bronze").filter("transaction = 'delete'").collect()
    assert {r.id for r in markers} == deleted and all(r[f] is None for r in markers for f in RESIDENT_FIELDS)
    # A run that stopped while the archive was being replaced left a marked copy and half a table.
    spark.createDataFrame([("copied",)], "state string").write.mode("overwrite").text(f"{lake}/archive_next/state")
    archive.write.mode("overwrite").parquet(f"{lake}/archive_next/rows")
    spark.read.parquet(f"{lake}/archive_next/rows").limit(1).write.mode("overwrite").parquet(f"{lake}/archive")
    assert count(erasure.erase_deleted_residents(spark, tables, lake).collect()) == first


def test_bronze_is_written_again_only_to_erase_something(spark, tables_root, work_dir):
    tables, lake = f"{tables_root}/odd", f"{work_dir}/lake"
    erasure.erase_deleted_residents(spark, tables, lake)
    bronze = f"{lake}/bronze"
    files, rows = spark.read.parquet(bronze).inputFiles(), spark.read.parquet(bronze).count()
    erasure.erase_residents(spark, lake)
    assert spark.read.parquet(bronze).inputFiles() == files
    # Made up for the test: an older version of an erased resident, and a marker that still holds a field.
    first, second = spark.read.parquet(bronze).filter("transaction = 'delete'").orderBy("id").limit(2).collect()
    left = spark.createDataFrame([first, second], spark.read.parquet(bronze).schema).drop("version").withColumn("Phone", F.lit("1"))
    older = left.filter(F.col("id") == first.id).withColumns({"transaction": F.lit("insert"), "timestamp": F.lit(1).cast("bigint")})
    write_layer_batch(older.unionByName(left.filter(F.col("id") == second.id)), bronze, 0)
    erasure.erase_residents(spark, lake)
    after = spark.read.parquet(bronze)
    assert after.filter("transaction = 'delete' and Phone is not null").isEmpty() and after.filter(F.col("id") == first.id).count() == 1
    assert after.count() == rows + 1


def test_erased_ids_are_found_without_reading_documents(spark, tables_root, work_dir):
    write_layer(change_log.bronze_state(change_log.documents(spark, f"{tables_root}/odd"), change_log.messages(spark, f"{tables_root}/odd")), work_dir)
    states = lambda df: {(r.id, r.transaction) for r in df.select("id", "transaction").collect()}
    narrow = read_layer(spark, work_dir, live_only=False, columns=["transaction"])
    assert states(narrow) == states(read_layer(spark, work_dir, live_only=False))
    assert "Password" not in physical_plan(narrow)
