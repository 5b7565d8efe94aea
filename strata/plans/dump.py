"""Jobs over the tagged key-value dump of resident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions import band_age_50, derive_age, normalize_sex_bilingual, parse_iso_date, translate_status
from strata.operators.tagged import (
    attribute_tags, flatten_pending_resident_items, flatten_resident_items, unwrap_table,
)
from strata.schemas import SILVER_AS_OF
from strata.session import new_run_dir
from strata.sources.item_dump import read_item_dump, read_item_pages, read_item_tags, unreadable_pages
from strata.sources.layers import write_table
from strata.sources.tables import read_table, spread


def dump_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_item_dump(spread(read_item_pages(spark, tables_dir)))


def unreadable_dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages that give no items because their body cannot be read, with the reason."""
    return unreadable_pages(read_item_pages(spark, tables_dir))


def flattened_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bronze rows of every dump item (computed, not written)."""
    return flatten_resident_items(dump_items(spark, tables_dir))


def flatten_items(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Flatten every dump item into one typed row and write the dump bronze table."""
    lake = lake_dir or new_run_dir(spark, "dump")
    write_table(flattened_items(spark, tables_dir), f"{lake}/bronze")
    return spark.read.parquet(f"{lake}/bronze")


def flatten_pending_items(spark: SparkSession, tables_dir: str,
                          lake_dir: str | None = None) -> DataFrame:
    """Extract pending change requests keyed by resident; write the pending bronze table."""
    lake = lake_dir or new_run_dir(spark, "dump")
    write_table(flatten_pending_resident_items(dump_items(spark, tables_dir)), f"{lake}/pending")
    return spark.read.parquet(f"{lake}/pending")


def bilingual_silver(bronze: DataFrame, as_of: str = SILVER_AS_OF) -> DataFrame:
    """Dump bronze to silver: strict ISO Birthday, bilingual Sex, Age and 50-year bands."""
    return (bronze.withColumn("Birthday", parse_iso_date(F.col("Birthday")))
            .withColumn("Sex", normalize_sex_bilingual(F.col("Sex")))
            .withColumn("Age", derive_age(F.col("Birthday"), as_of))
            .withColumn("age_range", band_age_50(F.col("Age"))))


def load_silver_bilingual(spark: SparkSession, tables_dir: str,
                          lake_dir: str | None = None) -> DataFrame:
    """Derive silver rows from the flattened dump and write the dump silver table."""
    lake = lake_dir or new_run_dir(spark, "dump")
    bronze = flatten_items(spark, tables_dir, lake)
    write_table(bilingual_silver(bronze), f"{lake}/silver")
    return spark.read.parquet(f"{lake}/silver")


def translate_resident_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump resident statuses with their Vietnamese display labels."""
    rows = flattened_items(spark, tables_dir)
    return rows.select("userId", "ResidentStatus",
                       translate_status(F.col("ResidentStatus")).alias("status_vi"))


def dump_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which type tags each top-level attribute carries, and in how many items."""
    items = read_item_tags(spread(read_item_pages(spark, tables_dir)))
    pairs = items.select(F.explode("item").alias("attribute", "tags"))
    return (pairs.select("attribute", F.explode(F.map_keys("tags")).alias("tag"))
            .groupBy("attribute", "tag").agg(F.count(F.lit(1)).alias("items")))


def reconcile_dump_with_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids present in only one source: the dump or the document collection."""
    dump_ids = (flattened_items(spark, tables_dir).select("userId")
                .filter(F.col("userId").isNotNull()).distinct()
                .withColumn("in_dump", F.lit(True)))
    doc_ids = (read_table(spark, tables_dir, "resident_docs").select("userId")
               .filter(F.col("userId").isNotNull()).distinct()
               .withColumn("in_documents", F.lit(True)))
    j = dump_ids.join(doc_ids, "userId", "full")
    return (j.select("userId", F.coalesce("in_dump", F.lit(False)).alias("in_dump"),
                     F.coalesce("in_documents", F.lit(False)).alias("in_documents"))
            .filter(F.col("in_dump") != F.col("in_documents")))


def unwrap_dump_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the dump generically: profile the tags of every attribute, then unwrap each
    attribute by the conversion its tags call for.

    This is the schema-driven counterpart of ``flatten_items`` for dumps whose layout is not
    known in advance.  The case-colliding names keep their lower-camel spelling; the pending
    information and its dotted status stay out, as in ``flatten_items``.
    """
    tags = attribute_tags(dump_tag_profile(spark, tables_dir))
    return unwrap_table(dump_items(spark, tables_dir), tags,
                        survivors=("isResident", "roomInfo"),
                        exclude=("pendingInformation", "pendingInformation.ApproveStatus"),
                        text_numbers=("AuthyID", "effectiveDate"))
