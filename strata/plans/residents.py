"""Snapshot jobs over the resident document collection: raw, bronze and silver layers,
and reports on the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions import (
    epoch_text_to_timestamp, flags_to_text, parse_lenient_date, phone_normal_form,
    sha256_of_digits, trim_ws,
)
from strata.operators.graph import connected_components
from strata.operators.profile import field_fill_rates
from strata.operators.residents import silver_columns, to_bronze, to_raw
from strata.schemas import BRONZE_COLUMNS, RAW_COLUMNS, RESIDENT_DOCUMENT, SILVER_AS_OF, SILVER_COLUMNS, SNAPSHOT_SEQ
from strata.session import ensure_checkpoint_dir, new_run_dir
from strata.sources.documents import read_exported_lines
from strata.sources.layers import write_layer, write_table
from strata.sources.tables import read_table

# Label of the mid-January 2024 extract.
SNAPSHOT_LABEL = "20240115T000000Z"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resident_docs")


def _layer_rows(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows of a layer that was just replaced by a full load (one version per key)."""
    return spark.read.parquet(path).select(*columns)


def load_raw(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Project the collection onto the 37-field allow-list plus its key; write the raw table."""
    lake = lake_dir or new_run_dir(spark, "residents")
    write_table(to_raw(documents(spark, tables_dir)), f"{lake}/raw")
    return spark.read.parquet(f"{lake}/raw").select(*RAW_COLUMNS)


def load_exported_documents(spark: SparkSession, export_path: str, lake_dir: str | None = None) -> DataFrame:
    """Load documents exported as JSON lines into the raw table, replacing it.

    Lines that hold no whole document are kept unchanged in ``<lake>/raw_set_aside``.
    """
    lake = lake_dir or new_run_dir(spark, "residents")
    lines = read_exported_lines(spark, export_path, RESIDENT_DOCUMENT)
    write_table(lines.filter("document is null").select("line"), f"{lake}/raw_set_aside")
    write_table(to_raw(lines.filter("document is not null").select("document.*")), f"{lake}/raw")
    return spark.read.parquet(f"{lake}/raw").select(*RAW_COLUMNS)


def load_bronze(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                seq: int = SNAPSHOT_SEQ) -> DataFrame:
    """Stamp raw rows with the load sequence and 'insert', parse Birthday; write bronze."""
    lake = lake_dir or new_run_dir(spark, "residents")
    raw = load_raw(spark, tables_dir, lake)
    write_layer(to_bronze(raw, seq), f"{lake}/bronze")
    return _layer_rows(spark, f"{lake}/bronze", BRONZE_COLUMNS)


def load_silver(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                as_of: str = SILVER_AS_OF) -> DataFrame:
    """Derive Age, age band and normalised Sex from bronze; write silver."""
    lake = lake_dir or new_run_dir(spark, "residents")
    bronze = load_bronze(spark, tables_dir, lake)
    write_layer(silver_columns(bronze, as_of), f"{lake}/silver")
    return _layer_rows(spark, f"{lake}/silver", SILVER_COLUMNS)


def full_load(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
              as_of: str = SILVER_AS_OF) -> DataFrame:
    """Rebuild raw, bronze and silver from one full read of the collection.

    Each layer replaces its earlier contents and is read back by the next one.  Any failure
    raises, so a partial load never reports success.
    """
    return load_silver(spark, tables_dir, lake_dir, as_of)


def silver_rows(spark: SparkSession, tables_dir: str, as_of: str = SILVER_AS_OF) -> DataFrame:
    """Silver rows of a full load computed without writing the layers."""
    docs = documents(spark, tables_dir)
    return silver_columns(to_bronze(to_raw(docs), SNAPSHOT_SEQ), as_of)


def dated_snapshot(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                   snapshot_id: str = SNAPSHOT_LABEL) -> DataFrame:
    """Write the raw rows under ``snapshot_id``; other snapshots stay untouched."""
    lake = lake_dir or new_run_dir(spark, "residents")
    path = f"{lake}/snapshots"
    raw = to_raw(documents(spark, tables_dir)).withColumn("snapshot_id", F.lit(snapshot_id))
    (raw.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(path))
    return (spark.read.parquet(path).filter(F.col("snapshot_id") == snapshot_id)
            .select(*RAW_COLUMNS, "snapshot_id"))


def invalid_birthdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose Birthday text is present but unreadable by the bronze date rule."""
    docs = documents(spark, tables_dir)
    bad = (F.col("Birthday").isNotNull() & (trim_ws(F.col("Birthday")) != "")
           & parse_lenient_date(F.col("Birthday")).isNull())
    return docs.filter(bad).select(F.col("_id").alias("id"), "Birthday")


def mask_sensitive_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without Password, FaceID and CMND, plus the SHA-256 of CMND's digits."""
    silver = silver_rows(spark, tables_dir)
    keep = [c for c in SILVER_COLUMNS if c not in ("Password", "FaceID", "CMND")]
    return silver.select(*keep, sha256_of_digits(F.col("CMND")).alias("cmnd_sha256"))


def created_time_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CreatedTime text (epoch ms, epoch s or ISO UTC) as a timestamp."""
    docs = documents(spark, tables_dir)
    return docs.select(F.col("_id").alias("id"), "CreatedTime",
                       epoch_text_to_timestamp(F.col("CreatedTime")).alias("created_at"))


def flags_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean flags rendered as 'true' / 'false' text (null renders as 'false')."""
    docs = documents(spark, tables_dir)
    flags = ["isStaff", "SubAccount", "isAddedUnified", "isReceiveNotification"]
    return docs.select(F.col("_id").alias("id"),
                       *[flags_to_text(F.col(f)).alias(f"{f}_text") for f in flags])


def residents_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver residents per (age band, normalised sex); nulls form their own groups."""
    return (silver_rows(spark, tables_dir).groupBy("age_range", "Sex")
            .agg(F.count(F.lit(1)).alias("residents")))


def document_field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill profile of every top-level column of the collection."""
    return field_fill_rates(documents(spark, tables_dir))


def duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone normal forms held by two or more documents, with their ids in text order."""
    docs = documents(spark, tables_dir)
    phones = docs.select(phone_normal_form(F.col("Phone")).alias("phone"), F.col("_id"))
    return (phones.filter(F.col("phone").isNotNull()).groupBy("phone")
            .agg(F.count(F.lit(1)).alias("documents"), F.array_sort(F.collect_list("_id")).alias("ids"))
            .filter(F.col("documents") >= 2))


def resident_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share an account, a phone or an e-mail, grouped transitively.

    Links: equal non-null ``userId``; equal phone normal form; equal e-mail after trimming
    and lower-casing (empty e-mails link nothing).  One row per document in a group of two
    or more, labelled with the smallest ``_id`` of its group.
    """
    ensure_checkpoint_dir(spark)
    docs = documents(spark, tables_dir)
    email = F.lower(trim_ws(F.col("Email")))
    attrs = F.array(
        F.when(F.col("userId").isNotNull(), F.concat(F.lit("u:"), F.col("userId"))),
        F.when(phone_normal_form(F.col("Phone")).isNotNull(),
               F.concat(F.lit("p:"), phone_normal_form(F.col("Phone")))),
        F.when(email != "", F.concat(F.lit("e:"), email)))
    edges = (docs.select(F.col("_id").alias("node"), F.explode(attrs).alias("attr"))
             .filter(F.col("attr").isNotNull()))
    # Values held by one document link nothing; dropping them keeps the graph small.
    shared = edges.groupBy("attr").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2").select("attr")
    comp = connected_components(edges.join(shared, "attr"), "node", "attr")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").filter(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
