"""Reports over the history of residents: stays in apartments, daily balance, and what changes carry and who makes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.functions.dates import utc_date_of_millis
from strata.functions.json import field_types, json_object
from strata.operators.changes import change_envelopes, parse_after_image
from strata.operators.columns import evaluate_once
from strata.operators.intervals import membership_spans
from strata.plans.change_log import NARROW, SEQ_CHUNK_MS, documents, messages, unique_changes
from strata.schemas import RESIDENT_FIELDS, SNAPSHOT_SEQ

# First and last day of the balance: the first full day after the snapshot, and the end of the change log.
BALANCE_DAYS = ("2024-01-16", "2024-06-30")


def _homes(apartments: Column) -> Column:
    """Distinct apartments of a resident; those without a block or a room do not count."""
    known = F.filter(apartments, lambda a: a["block"].isNotNull() & a["room"].isNotNull())
    homes = F.array_distinct(F.transform(known, lambda a: F.struct(a["block"].alias("block"), a["floor"].alias("floor"), a["room"].alias("room"))))
    return F.coalesce(homes, F.expr("cast(array() as array<struct<block:string,floor:string,room:string>>)"))


def apartment_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who lived in which apartment, from when to when (epoch ms); open stays have no ``moved_out``.

    Of versions with equal sequence only the last one counts.  A change that keeps an apartment does not end the stay;
    leaving and returning gives two.
    """
    snapshot = documents(spark, tables_dir).select(F.col("_id").alias("id"), F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
                                                   F.lit(-1).cast("bigint").alias("offset"), _homes(F.col("Apartments")).alias("homes"))
    changes = change_envelopes(messages(spark, tables_dir)).select("id", "seq", "offset", _homes(parse_after_image(F.col("after"))["Apartments"]).alias("homes"))
    versions = snapshot.unionByName(changes).groupBy("id", "seq").agg(F.max_by("homes", "offset").alias("homes"))
    spans = membership_spans(versions, "id", "seq", "homes", F.floor(F.col("seq") / SEQ_CHUNK_MS), "moved_in", "moved_out")
    return spans.select("id", "member.block", "member.floor", "member.room", "moved_in", "moved_out")


def daily_resident_balance(spark: SparkSession, tables_dir: str, first: str = BALANCE_DAYS[0], last: str = BALANCE_DAYS[1]) -> DataFrame:
    """Live, arrived and departed residents for every UTC day from ``first`` to ``last``.

    Each id gives at most one row for a day on which it changed, so ids are never paired with all days; the live count
    is the running total of arrivals less departures, begun with those of all earlier days.
    """
    opening = F.date_sub(F.lit(first).cast("date"), 1)
    snapshot = documents(spark, tables_dir).select(F.col("_id").alias("id"), F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
                                                   F.lit(-1).cast("bigint").alias("offset"), F.lit(True).alias("live"))
    changes = change_envelopes(messages(spark, tables_dir)).select("id", "seq", "offset", (F.col("op") != "delete").alias("live"))
    day = F.greatest(utc_date_of_millis(F.col("seq")), opening)
    ends = (snapshot.unionByName(changes).withColumn("day", day).filter(F.col("day") <= F.lit(last).cast("date"))
            .groupBy("id", "day").agg(F.max_by("live", F.struct("seq", "offset")).alias("live")))
    was = F.coalesce(F.lag("live").over(Window.partitionBy("id").orderBy("day")), F.lit(False))
    moves = (ends.select("day", "live", was.alias("was")).groupBy("day")
             .agg(F.count_if(F.col("live") & ~F.col("was")).alias("arrived"), F.count_if(~F.col("live") & F.col("was")).alias("departed")))
    days = spark.range(1).select(F.explode(F.sequence(opening, F.lit(last).cast("date"))).alias("day"))
    filled = days.join(moves, "day", "left").fillna(0)
    # One row per day: a single ordered window is small.
    live = F.sum(F.col("arrived") - F.col("departed")).over(Window.orderBy("day"))
    return filled.select("day", live.alias("live"), "arrived", "departed").filter(F.col("day") > opening)


def resident_changes_by_field_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per updated field, every resident that changed it, ranked by how often (ties share a rank).

    A field that everybody changes is not sorted in one task: residents are counted for each number of updates, and a
    rank is the sum of the counts above it.
    """
    changes = unique_changes(messages(spark, tables_dir), (*NARROW, "update_description")).filter(F.col("op") == "update")
    updated = F.from_json("update_description", "updatedFields string")["updatedFields"]
    counts = (changes.select("id", F.explode(F.array_distinct(F.json_object_keys(updated))).alias("field"))
              .groupBy("field", "id").agg(F.count(F.lit(1)).alias("updates")))
    above = Window.partitionBy("field").orderBy(F.desc("updates")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.groupBy("field", "updates").agg(F.count(F.lit(1)).alias("ids"))
             .select("field", "updates", (F.coalesce(F.sum("ids").over(above), F.lit(0)) + 1).cast("int").alias("rank")))
    return counts.join(ranks, ["field", "updates"]).select("field", "id", "updates", "rank")


def document_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that changed documents carry, since when and until when, and whether the layers keep them.

    Documents are reduced to their layout (the names and types of their fields) at once.  Layouts are few, so counting them
    first leaves little to take apart by field.
    """
    changes = change_envelopes(messages(spark, tables_dir)).filter(F.col("after").isNotNull())
    message = ["topic", "partition", "offset", "seq"]
    parsed = evaluate_once(changes, *message, json_object(F.col("after")).alias("document")).filter(F.col("document").isNotNull())
    layouts = (parsed.select(*message, field_types(F.col("document")).alias("layout")).distinct()
               .groupBy("layout").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")))
    # A plain ``inline`` would make Spark look for empty layouts first, working out the layout of every document once more.
    fields = layouts.select(F.inline_outer("layout"), "n", "first", "last").filter(F.col("field").isNotNull())
    return (fields.groupBy("field", "json_type")
            .agg(F.sum("n").alias("changes"), F.min("first").alias("first_seq"), F.max("last").alias("last_seq"))
            .withColumn("in_schema", F.col("field").isin(RESIDENT_FIELDS)))
