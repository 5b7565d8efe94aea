"""Keeping the newest row per key and merging changes into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared left to right).

    Written as a grouped ``max_by`` so Spark aggregates partially before the shuffle: a key
    holding a large share of the rows costs one row per input partition on the wire, not all
    of its rows in one task.  Ties on the whole ``order`` tuple keep one arbitrary row; callers
    make ``order`` unique per key.  Null keys form one group.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("_row"))
    return packed.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def apply_changes(target_versions: DataFrame, changes: DataFrame, key: str,
                  order: Sequence[str], op_col: str) -> DataFrame:
    """Merge change versions into a keyed table and return its live rows.

    Both inputs hold versions ``(key, order..., op_col, fields...)``.  Per key the greatest
    ``order`` wins: a delete removes the row, anything else replaces all its columns, an
    unknown key is inserted.  Deletes of unknown keys never become live rows, and because the
    winner is chosen by order, not arrival, a stale change loses to a newer stored row.
    """
    union = target_versions.unionByName(changes, allowMissingColumns=True)
    winners = latest_per_key(union, [key], order)
    return winners.filter(F.col(op_col).isNull() | (F.col(op_col) != "delete"))


def upsert_newer(target: DataFrame, source: DataFrame, key: str, seq: str) -> DataFrame:
    """Insert source rows whose key is absent; replace target rows whose ``seq`` is strictly
    older than the source's; keep every other target row.  Nothing is deleted.

    Both sides must hold one row per key.  They are merged by one grouped maximum, in which
    the target wins a tie.
    """
    sides = target.withColumn("_stored", F.lit(True)).unionByName(
        source.select(*target.columns).withColumn("_stored", F.lit(False)))
    return latest_per_key(sides, [key], [seq, "_stored"]).select(*target.columns)
