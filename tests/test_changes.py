"""Decoding change messages built by the test, including broken ones."""

import json

from plan_text import physical_plan


from strata.operators.changes import (
    decode_change_events, decode_keyless_changes, quarantine_change_messages,
)
from strata.schemas import MESSAGE, RESIDENT_FIELDS


def _key(oid):
    return json.dumps({"payload": {"id": json.dumps({"$oid": oid})}}).encode()


def _value(after, ts, update=None):
    doc = None if after is None else json.dumps(after)
    return json.dumps({"payload": {"before": None, "after": doc, "updateDescription": update,
                                   "op": "u", "ts_ms": ts}}).encode()


def _messages(spark, rows):
    full = [(k, v, "t", 0, off, None, 0) for off, (k, v) in enumerate(rows)]
    return spark.createDataFrame(full, MESSAGE)


# Made-up ids and documents for the test.
OID = "0123456789abcdef01234567"
DOC = {"_id": {"$oid": OID}, "userId": "u1", "Sex": "male", "isStaff": True,
       "Apartments": [{"block": "A", "role": "owner", "floor": "3", "room": "301"}],
       "FaceID": ["f1"], "Extra": "ignored"}


def test_decode_ops_and_fields(spark):
    msgs = _messages(spark, [
        (_key(OID), _value(DOC, 10)),
        (_key(OID), _value(DOC, 11, {"updatedFields": "{\"Sex\": \"male\"}"})),
        (_key(OID), _value(None, 12)),
        (_key(OID), None),
    ])
    rows = decode_change_events(msgs).orderBy("offset").collect()
    assert [(r.op, r.seq, r.offset) for r in rows] == [("insert", 10, 0), ("update", 11, 1), ("delete", 12, 2)]
    assert rows[0].userId == "u1" and rows[0].isStaff is True and rows[0].FaceID == ["f1"]
    assert rows[0].Apartments[0].room == "301" and rows[0].Email is None
    assert rows[2].userId is None


def test_undecodable_rows_and_reasons(spark):
    bare_key = json.dumps({"payload": {"id": OID}}).encode()
    msgs = _messages(spark, [
        (bare_key, _value(DOC, 10)),                                   # bad_key
        (_key(OID), b'{"payload": {"after": "{\\"a\\": 1}", "ts_'),      # truncated: bad_value
        (_key(OID), b"not json"),                                      # bad_value
        (_key(OID), b'{"payload": null}'),                             # no_payload
        (_key(OID), b'{"payload": {"ts_ms": "12"}}'),                  # no_payload (string ts)
        (_key(OID), b'{"other": 1}'),                                  # no_payload
        (_key(OID), None),                                             # tombstone: skipped
        (_key(OID), _value(DOC, 10)),                                  # decodes
    ])
    assert decode_change_events(msgs).count() == 1
    reasons = [r.reason for r in quarantine_change_messages(msgs).orderBy("offset").collect()]
    assert reasons == ["bad_key", "bad_value", "bad_value", "no_payload", "no_payload", "no_payload"]


def test_keyless_decoding_ignores_key_and_drops_deletes(spark):
    bare_key = json.dumps({"payload": {"id": OID}}).encode()
    no_id = dict(DOC)
    no_id.pop("_id")
    msgs = _messages(spark, [
        (bare_key, _value(DOC, 10)),
        (_key(OID), _value(DOC, 11, {"updatedFields": "{}"})),
        (_key(OID), _value(None, 12)),
        (_key(OID), _value(no_id, 13)),
        (_key(OID), _value(DOC, 14)),
        (_key(OID), _value(DOC, 14)),
    ])
    rows = decode_keyless_changes(msgs).orderBy("offset").collect()
    assert [(r.id, r.timestamp, r.transaction) for r in rows] == [
        (OID, 10, "insert"), (OID, 11, "update"), (OID, 14, "insert"), (OID, 14, "insert")]
    assert decode_keyless_changes(msgs).columns[-4:] == ["timestamp", "transaction", "partition", "offset"]


def test_decoding_stays_in_the_jvm(spark):
    msgs = _messages(spark, [(_key(OID), _value(DOC, 10))])
    plan = physical_plan(decode_change_events(msgs))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_document_is_parsed_once_for_all_fields(spark):
    plan = physical_plan(decode_change_events(_messages(spark, [(_key(OID), _value(DOC, 10))])))
    # A parse is shown with its fields, so each name after the bracket begins a parse of its own.
    assert [f for f in RESIDENT_FIELDS if f"from_json(StructField({f}," in plan] == [RESIDENT_FIELDS[0]]


def test_odd_documents_keep_what_can_be_read(spark):
    # Documents made up for the test, some of them damaged on purpose.
    texts = ['{"userId": "u", "isStaff": "yes", "Apartments": 5, "Sex": 1}', '{"userId": "u", "userId": "v"}', '{"userId": "u"} x', "{}", "5",
             '{"userId": "u", "Sex": "mal', '{"userId": "u", "FaceID": ["f"}']
    values = [json.dumps({"payload": {"after": t, "ts_ms": 1}}).encode() for t in texts]
    rows = decode_change_events(_messages(spark, [(_key(OID), v) for v in values])).orderBy("offset").collect()
    assert [(r.op, r.userId, r.Sex) for r in rows] == [("insert", u, s) for u, s in [("u", "1"), ("v", None), ("u", None)] + [(None, None)] * 4]
    assert rows[0].isStaff is None and rows[0].Apartments is None
