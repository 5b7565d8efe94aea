"""Jobs over the relational medications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.functions.dates import utc_year
from strata.operators.intervals import with_union_start
from strata.session import new_run_dir
from strata.sources.jdbc import read_jdbc
from strata.sources.layers import write_table
from strata.sources.tables import read_table

# Records of one patient and drug are put in order in parts of 90 days, in microseconds.
EPISODE_CHUNK = 90 * 86_400_000_000
# Instant of the active-medications view: 2024-06-30T00:00:00Z.
ACTIVE_AS_OF = "2024-06-30T00:00:00Z"


def medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "medications")


def land_relational_table(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                          jdbc_url: str | None = None, table: str = "medications",
                          key: str = "med_id", partitions: int = 8,
                          properties: dict | None = None) -> DataFrame:
    """Copy a relational table unchanged into the lake, replacing the landed table.

    With ``jdbc_url`` the table is read over JDBC in ``partitions`` parallel ranges of
    ``key``; otherwise ``<tables_dir>/<table>.parquet`` is the source.
    """
    lake = lake_dir or new_run_dir(spark, "relational")
    if jdbc_url:
        src = read_jdbc(spark, jdbc_url, table, key, partitions, properties)
    else:
        src = read_table(spark, tables_dir, table)
    write_table(src, f"{lake}/{table}")
    return spark.read.parquet(f"{lake}/{table}")


def active_medications_as_of(spark: SparkSession, tables_dir: str,
                             as_of: str = ACTIVE_AS_OF) -> DataFrame:
    """Records started at or before ``as_of`` and not stopped by then."""
    t = F.to_timestamp(F.lit(as_of), "yyyy-MM-dd'T'HH:mm:ssXXX")
    m = medications(spark, tables_dir)
    return (m.filter((F.col("start_ts") <= t) & (F.col("stop_ts").isNull() | (F.col("stop_ts") > t)))
            .select("med_id", "patient_id", "code", "description", "start_ts"))


def medication_cost_by_payer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, patients, total cost and payer coverage per payer and UTC start year."""
    m = medications(spark, tables_dir)
    return (m.groupBy("payer_id", utc_year(F.col("start_ts")).alias("year"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.sum("total_cost").alias("total_cost"),
                 F.sum("payer_coverage").alias("payer_coverage")))


def medication_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping records of one patient and drug as continuous treatment episodes.

    Records that stop before they start are left out; one without a stop leaves its episode open (null end).
    """
    ongoing = F.lit(2**63 - 1)
    records = medications(spark, tables_dir).filter("stop_ts is null or stop_ts >= start_ts").select(
        "patient_id", "code", "dispenses", F.unix_micros("start_ts").alias("start"), F.coalesce(F.unix_micros("stop_ts"), ongoing).alias("stop"))
    marked = with_union_start(records, ["patient_id", "code"], "start", "stop", F.floor(F.col("start") / EPISODE_CHUNK))
    return (marked.groupBy("patient_id", "code", "union_start")
            .agg(F.max("stop").alias("stop"), F.count(F.lit(1)).alias("records"), F.sum("dispenses").alias("dispenses"))
            .select("patient_id", "code", F.timestamp_micros("union_start").alias("episode_start"),
                    F.when(F.col("stop") < ongoing, F.timestamp_micros("stop")).alias("episode_end"), "records", "dispenses"))


def set_aside_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: why a record contradicts itself, or null."""
    return records.withColumn("reason", F.when(F.col("stop_ts") < F.col("start_ts"), F.lit("stops_before_start"))
                              .when(F.col("total_cost") < 0, F.lit("negative_cost")))


def usual_descriptions(records: DataFrame) -> DataFrame:
    """``code`` and its most frequent description without outer spaces; of equally frequent ones the first in text order."""
    counts = records.groupBy("code", F.trim("description").alias("description")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("code").agg(F.min_by("description", F.struct(-F.col("n"), "description")).alias("description"))


def load_medications_silver(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land the table, then write silver with one description per drug code; contradictory records go to their own table.

    ``<lake>/medications_silver`` and ``<lake>/medications_set_aside`` (with the reason) add up to the landed table.
    Returns the silver rows.
    """
    lake = lake_dir or new_run_dir(spark, "relational")
    landed = land_relational_table(spark, tables_dir, lake)
    judged = set_aside_reason(landed)
    write_table(judged.filter("reason is not null"), f"{lake}/medications_set_aside")
    # Codes are few beside records; Spark sends them to all tasks while they are small.
    silver = judged.filter("reason is null").drop("description").join(usual_descriptions(landed), "code").select(*landed.columns)
    write_table(silver, f"{lake}/medications_silver")
    return spark.read.parquet(f"{lake}/medications_silver")
