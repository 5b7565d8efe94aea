"""Row rules of the resident raw, bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.functions import band_age_55, derive_age, normalize_sex, parse_lenient_date
from strata.operators.columns import rename_key, select_columns, stamp_load
from strata.schemas import (
    BRONZE_COLUMNS, KEY, RAW_COLUMNS, RESIDENT_FIELDS, SILVER_AS_OF, SILVER_COLUMNS,
)


def to_raw(documents: DataFrame) -> DataFrame:
    """Documents to raw rows: ``_id`` renamed ``id`` and the 37-field allow-list, values kept."""
    return rename_key(select_columns(documents, ["_id"] + RESIDENT_FIELDS)).select(*RAW_COLUMNS)


def to_bronze(raw: DataFrame, seq: int, op: str = "insert") -> DataFrame:
    """Raw rows to bronze: stamp the load sequence and operation, parse Birthday."""
    return (stamp_load(raw, seq, op)
            .withColumn("Birthday", parse_lenient_date(F.col("Birthday")))
            .select(*BRONZE_COLUMNS))


def silver_columns(bronze: DataFrame, as_of: str = SILVER_AS_OF) -> DataFrame:
    """Bronze rows to silver: normalise Sex, add Age (calendar years at ``as_of``) and its band.

    Extra columns of ``bronze`` (such as stored ordering columns) pass through after the
    silver columns.
    """
    age = derive_age(F.col("Birthday"), as_of)
    extra = [c for c in bronze.columns if c not in BRONZE_COLUMNS]
    return (bronze.withColumn("Sex", normalize_sex(F.col("Sex")))
            .withColumn("Age", age)
            .withColumn("age_range", band_age_55(F.col("Age")))
            .select(*SILVER_COLUMNS, *extra))


def change_to_bronze(events: DataFrame) -> DataFrame:
    """Decoded change events (``id, op, seq, offset`` and fields) as bronze versions.

    ``timestamp`` is the change sequence, ``transaction`` its operation and ``seq_offset``
    its message offset; deletes become delete markers with null fields.
    """
    return (events.withColumn("Birthday", parse_lenient_date(F.col("Birthday")))
            .select(KEY, *RESIDENT_FIELDS, F.col("seq").alias("timestamp"),
                    F.col("op").alias("transaction"), F.col("offset").alias("seq_offset")))
