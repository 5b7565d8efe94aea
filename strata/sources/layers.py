"""Keyed, versioned layer tables (bronze and silver) stored as plain Parquet.

A layer is one Parquet table partitioned by ``version``.  A full load replaces the whole
table with ``version=0``.  Each streamed micro-batch writes its rows, delete markers
included, as its own partition ``version=<batch id + 1>`` with dynamic partition overwrite,
so replaying a batch rewrites only that partition and leaves the table as it was.

Readers resolve the versions: per key the row with the greatest ``(timestamp, seq_offset,
version)`` wins and delete markers are hidden (merge on read).  Writes therefore cost only
the size of a batch, never a rewrite of the table; ``compact_layer`` folds the versions back
into one when reads grow slow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators.versions import latest_per_key
from strata.schemas import KEY, OP, SEQ, SEQ_OFFSET, VERSION


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether there is something to read at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return False
        raise


def _stored(df: DataFrame) -> DataFrame:
    if SEQ_OFFSET not in df.columns:
        df = df.withColumn(SEQ_OFFSET, F.lit(-1).cast("bigint"))
    return df


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole layer at ``path`` with ``df`` as its base version."""
    (_stored(df).withColumn(VERSION, F.lit(0).cast("bigint"))
     .write.format(fmt).mode("overwrite").partitionBy(VERSION).save(path))


def write_layer_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch of versions into its own partition; a replay rewrites only it."""
    (_stored(df).withColumn(VERSION, F.lit(batch_id + 1).cast("bigint"))
     .write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).save(path))


def read_layer_versions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored version of every key, delete markers included."""
    return spark.read.format(fmt).load(path)


def resolve_layer(versions: DataFrame, key: str = KEY, live_only: bool = True) -> DataFrame:
    """Current state of a layer: the newest version per key, delete markers hidden."""
    cur = latest_per_key(versions, [key], [SEQ, SEQ_OFFSET, VERSION])
    if live_only:
        cur = cur.filter(F.col(OP).isNull() | (F.col(OP) != "delete"))
    return cur.drop(SEQ_OFFSET, VERSION)


def read_layer(spark: SparkSession, path: str, key: str = KEY, live_only: bool = True,
               fmt: str = "parquet", columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows of the layer at ``path``.

    With ``columns`` only these, the key, the sequence and the operation are read and shuffled.
    """
    versions = read_layer_versions(spark, path, fmt)
    if columns is not None:
        versions = versions.select(*dict.fromkeys([key, SEQ, SEQ_OFFSET, VERSION, OP, *columns]))
    return resolve_layer(versions, key, live_only)


def compact_layer(spark: SparkSession, path: str, key: str = KEY, fmt: str = "parquet") -> None:
    """Fold all versions of a layer into one base version, keeping delete markers.

    The resolved state is checkpointed to the shared checkpoint folder first, because a
    table cannot be overwritten while it is being read.
    """
    cur = latest_per_key(read_layer_versions(spark, path, fmt), [key], [SEQ, SEQ_OFFSET, VERSION])
    write_layer(cur.drop(VERSION).checkpoint(eager=True), path, fmt)
