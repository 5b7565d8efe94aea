"""Decoding change-data-capture messages (a document database's change stream).

A message key is JSON ``{"payload": {"id": "<JSON text {\"$oid\": ...}>"}}`` and a value is
JSON ``{"payload": {"before", "after", "updateDescription", "op", "ts_ms", ...}}`` where
``after`` holds the whole document as JSON text.  Every step here is a projection of built-in
``from_json`` calls, one per nesting level, so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from strata.functions.json import json_object, string_field
from strata.operators.columns import evaluate_once
from strata.schemas import RESIDENT_DOCUMENT, RESIDENT_FIELDS

_KEY = T.StructType([T.StructField("payload", T.StructType([T.StructField("id", T.StringType())]))])
_ENVELOPE = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("after", T.StringType()),
    T.StructField("updateDescription", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
]))])
# The after-image with the text of its ObjectId, for decoders that take the id from the document.
_AFTER_WITH_ID = T.StructType([T.StructField("_id", T.StringType())] + list(RESIDENT_DOCUMENT.fields))


def object_id(text: Column) -> Column:
    """The ``$oid`` of an ObjectId written as JSON text, if it is a string."""
    return string_field(json_object(text), "$oid")


def extract_change_key(key: Column) -> Column:
    """The ObjectId text held in ``payload.id`` of a message key; null when absent or bare."""
    return object_id(F.from_json(key.cast("string"), _KEY)["payload"]["id"])


def extract_envelope(value: Column) -> Column:
    """``payload`` of a message value with ``after`` and ``updateDescription`` as JSON text."""
    return F.from_json(value.cast("string"), _ENVELOPE)["payload"]


def classify_op(after: Column, update_description: Column) -> Column:
    """'delete' when the after-image is null, 'update' when an update description is
    present, otherwise 'insert'."""
    return (F.when(after.isNull(), F.lit("delete"))
            .when(update_description.isNotNull(), F.lit("update"))
            .otherwise(F.lit("insert")))


def parse_after_image(after: Column) -> Column:
    """The after-image JSON text as a struct of the 37 resident fields (matched by name)."""
    return F.from_json(after, RESIDENT_DOCUMENT)


def readable(text: Column) -> Column:
    """Whether the text can be read as JSON to its end; a value of an unexpected type does not matter."""
    return F.from_json(text, "_damaged string", {"columnNameOfCorruptRecord": "_damaged"})["_damaged"].isNull()


def change_envelopes(messages: DataFrame) -> DataFrame:
    """Decodable change messages as ``id, op, seq, partition, offset, after`` (after as text),
    plus the message columns ``topic`` and ``timestamp``.

    A message decodes when its value is not null, its key carries an ObjectId and its value
    has an object ``payload`` with an integer ``ts_ms`` (the change sequence).  Other
    messages give no row; see ``quarantine_change_messages``.
    """
    parsed = evaluate_once(
        messages.filter(F.col("value").isNotNull()),
        extract_change_key(F.col("key")).alias("id"), extract_envelope(F.col("value")).alias("p"),
        "topic", "partition", "offset", "timestamp")
    return (parsed.filter(F.col("id").isNotNull() & F.col("p.ts_ms").isNotNull())
            .select("id", classify_op(F.col("p.after"), F.col("p.updateDescription")).alias("op"),
                    F.col("p.ts_ms").alias("seq"), "topic", "partition", "offset", "timestamp",
                    F.col("p.after").alias("after"),
                    F.col("p.updateDescription").alias("update_description")))


def decode_change_events(messages: DataFrame) -> DataFrame:
    """One typed change event per decodable message: ``id, op, seq, partition, offset`` and
    the 37 resident fields of the after-image (null for deletes, absent fields and damaged text).

    Exact duplicate messages give duplicate events.
    """
    event = ["id", "op", "seq", "partition", "offset"]
    # The document is a column of its own before its fields are taken: fields taken from the
    # parsing expression itself make Spark parse the text once for each of them.
    parsed = change_envelopes(messages).select(*event, "after", parse_after_image(F.col("after")).alias("doc"))
    return parsed.select(*event, F.when(readable(F.col("after")), F.col("doc")).alias("doc")).select(*event, "doc.*")


def decode_keyless_changes(messages: DataFrame) -> DataFrame:
    """Decode changes from the value alone, taking the id from ``after._id.$oid``.

    Deletes have no after-image and so no id; they are dropped.  The key is ignored, so
    messages with a malformed key still decode.  Columns: ``id``, the 37 fields,
    ``timestamp`` (the sequence), ``transaction`` ('insert' or 'update'), partition, offset.
    """
    parsed = evaluate_once(messages.filter(F.col("value").isNotNull()),
                           extract_envelope(F.col("value")).alias("p"), "partition", "offset")
    base = evaluate_once(
        parsed.filter(F.col("p.ts_ms").isNotNull() & F.col("p.after").isNotNull()),
        F.from_json(F.col("p.after"), _AFTER_WITH_ID).alias("doc"),
        F.col("p.ts_ms").alias("timestamp"),
        F.when(F.col("p.updateDescription").isNotNull(), F.lit("update"))
        .otherwise(F.lit("insert")).alias("transaction"),
        "partition", "offset")
    named = evaluate_once(base, object_id(F.col("doc._id")).alias("id"), *base.columns)
    return named.filter(F.col("id").isNotNull()).select(
        "id", *[F.col("doc")[f].alias(f) for f in RESIDENT_FIELDS], "timestamp", "transaction", "partition", "offset")


def quarantine_change_messages(messages: DataFrame) -> DataFrame:
    """Messages with a value that cannot be decoded, with the first reason that applies.

    ``bad_key``: the key has no ``payload.id`` holding a JSON object with an ``$oid``;
    ``bad_value``: the value is not a JSON object; ``no_payload``: ``payload`` is missing,
    null or has no integer ``ts_ms``.  Tombstones (null values) are expected and skipped.
    """
    value_text = F.col("value").cast("string")
    is_object = F.expr("json_object_keys(CAST(value AS STRING))").isNotNull()
    reason = (F.when(extract_change_key(F.col("key")).isNull(), F.lit("bad_key"))
              .when(~is_object, F.lit("bad_value"))
              .when(extract_envelope(F.col("value"))["ts_ms"].isNull(), F.lit("no_payload")))
    rows = evaluate_once(messages.filter(F.col("value").isNotNull()),
                         F.col("key").cast("string").alias("key"), value_text.alias("value"),
                         "partition", "offset", reason.alias("reason"))
    return rows.filter(F.col("reason").isNotNull())
