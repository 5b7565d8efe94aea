"""Document collections (for example a MongoDB collection) read in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.functions.json import json_object
from strata.operators.columns import evaluate_once

_DAMAGED = "_damaged"


def read_documents(spark: SparkSession, path_or_collection: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Read a whole document collection with its inferred schema.

    ``fmt`` is ``"mongodb"`` for the MongoDB Spark connector (``options`` then carries the
    connection URI, database and collection), ``"json"`` for exported documents, or
    ``"parquet"`` for an extract already in the lake.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "mongodb":
        return reader.load()
    return reader.load(path_or_collection)


def read_exported_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read documents exported as one JSON object per line: ``line, document``.

    ``document`` holds ``_id`` (the ObjectId text) and the fields of ``schema``, matched by exact name: absent fields are
    null, others are dropped.  It is null for a line that is not one whole JSON object, has no ObjectId or holds a
    value that its field cannot take, so no document is read in part.
    """
    exported = T.StructType([T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])), *schema.fields,
                             T.StructField(_DAMAGED, T.StringType())])
    # Only line feeds end a line: a carriage return stays with the line that is set aside.
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
    read = evaluate_once(lines, "line", json_object(F.col("line")).isNotNull().alias("whole"),
                         F.from_json("line", exported, {"columnNameOfCorruptRecord": _DAMAGED}).alias("read"))
    is_document = F.col("whole") & F.col(f"read.{_DAMAGED}").isNull() & F.col("read._id.$oid").isNotNull()
    fields = [F.col("read._id.$oid").alias("_id"), *(F.col(f"read.{f.name}") for f in schema.fields)]
    return read.select("line", F.when(is_document, F.struct(*fields)).alias("document"))
