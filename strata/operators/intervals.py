"""Joining overlapping intervals, and finding how long a record stays in a set that changes.

Both follow the order of time within a key through :mod:`strata.operators.ordering`, so a key that holds a large share of the
rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.operators.ordering import ordered_within_key, prefix_max_before


def with_union_start(df: DataFrame, keys: Sequence[str], start: str, end: str, chunk: Column, out: str = "union_start") -> DataFrame:
    """Add ``out``: where the union of overlapping intervals that holds this one begins.

    Intervals include both ends, so those that share one instant overlap; neither end may be null.  An interval begins a
    union when it starts after the greatest end of all intervals before it, however long ago that one started.
    """
    reached = prefix_max_before(df, keys, [start, end], chunk, end, "_reached")
    begins = F.when(F.col("_reached").isNull() | (F.col("_reached") < F.col(start)), F.col(start))
    # Unions begin in the order of time: the latest beginning so far is that of the current one.  Among equal intervals
    # the one that begins the union comes first.
    marked = prefix_max_before(reached.withColumn("_begins", begins), keys, [start, F.col("_begins").isNull()], chunk, "_begins", "_latest")
    return marked.withColumn(out, F.coalesce("_begins", "_latest")).drop("_reached", "_begins", "_latest")


def membership_spans(versions: DataFrame, key: str, seq: str, members: str, chunk: Column, since: str, until: str) -> DataFrame:
    """Unbroken spans of membership: ``key, member, since, until``.

    ``versions`` has one row per ``key`` and ``seq``, with the array of distinct ``members`` from then on.  A span ends at the
    first later version without the member; ``until`` is null when there is none.  ``chunk`` is computed from ``seq``.
    """
    ordered = ordered_within_key(versions, [key], [seq], chunk, lag_cols=[members], row_no=None)
    before = F.coalesce(F.col(f"prev_{members}"), F.slice(members, 1, 0))
    turns = F.concat(F.transform(F.array_except(members, before), lambda m: F.struct(m.alias("member"), F.lit(True).alias("enters"))),
                     F.transform(F.array_except(before, members), lambda m: F.struct(m.alias("member"), F.lit(False).alias("enters"))))
    # Members may hold nulls, which a join on them would drop; their text does not.
    steps = ordered.select(key, seq, F.inline(turns)).withColumn("_name", F.to_json("member"))
    paired = ordered_within_key(steps, [key, "_name"], [seq], chunk, lead_cols=[seq], row_no=None)
    return paired.filter("enters").select(key, "member", F.col(seq).alias(since), F.col(f"next_{seq}").alias(until))
