"""Grouping records that are linked, directly or through others (connected components).

Every round replaces links by links to smaller records: first each record hands its smallest neighbour to its
larger ones, then to its smaller ones.  Links turn into stars around the smallest record of each group within a few
rounds, also for long chains.  No round makes more links than there were, and each is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.session import ensure_checkpoint_dir

#: A record with more than this fraction (one in so many) of all links is a hub; there are at most twice as many hubs.
HUBS = 1000


def connected_components(edges: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """``edges(node, attr)`` -> ``(node, component)`` where ``component`` is the smallest
    ``node`` reachable through shared ``attr`` values.  Nodes without edges are absent."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("u"), F.col(attr).alias("a")).filter("u is not null and a is not null").distinct().checkpoint()
    leaders = e.groupBy("a").agg(F.min("u").alias("v"))
    stars = linked_components(e.join(leaders, "a").select("u", "v"))
    return e.select("u").distinct().join(stars, "u", "left").select(F.col("u").alias(node), F.coalesce("component", "u").alias("component"))


def linked_components(links: DataFrame) -> DataFrame:
    """``links(u, v)`` -> ``(u, component)`` for every record but the smallest of each group."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct().checkpoint()
    state = None
    while (now := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != state:
        state, many = now, now[0] / HUBS
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both.filter("v > u"), both, many).select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        links = (_with_smallest(larger, larger, many).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
                 .select("x.*").filter("u <> v").distinct().checkpoint())
    return links.select("u", F.col("v").alias("component"))


def _with_smallest(rows: DataFrame, links: DataFrame, many: float) -> DataFrame:
    """Add to ``rows(u, v)`` the smallest ``v`` that ``links`` have for their ``u``, as ``m``.

    Records with more than ``many`` links are few: theirs is broadcast, and their rows are dealt by ``v`` too, so that
    no task gets all rows of one record.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    hubs = smallest.filter(F.col("n") > many).select("u", F.col("m").alias("of_hub"))
    dealt = rows.join(F.broadcast(hubs), "u", "left").withColumn("part", F.when(F.col("of_hub").isNull(), 0).otherwise(F.pmod(F.xxhash64("v"), F.lit(HUBS)).cast("int") + 2))
    others = smallest.select("u", "m", (F.col("n") > many).cast("int").alias("part"))
    return dealt.join(others, ["u", "part"], "left").select("u", "v", F.coalesce("of_hub", "m").alias("m"))
