"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task.  Here rows are
first windowed within ``(key, chunk)``, where ``chunk`` is a caller-given expression that
never decreases along the order (for example the hour of a timestamp), so a hot key is spread
over many tasks.  A per-``(key, chunk)`` summary, at most one row per chunk, then stitches the
chunks together: counts before the chunk, the last row of the previous chunk and the first
row of the next one.  Keys and order columns must not be null.

The input is evaluated twice: in full for the windows and narrowed to keys and order
columns for the summary.  Callers whose input is expensive can persist it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_CH = "_chunk"


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       chunk: Column, lag_cols: Sequence[str] = (),
                       lead_cols: Sequence[str] = (), row_no: str | None = "row_no") -> DataFrame:
    """Add ``row_no`` (1-based position within the key), ``prev_<c>`` for ``lag_cols`` and
    ``next_<c>`` for ``lead_cols``, following ``order`` within each key."""
    keys = list(keys)
    order_cols = _cols(order)
    d = df.withColumn(_CH, chunk)
    w = Window.partitionBy(*keys, _CH).orderBy(*order_cols)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in lag_cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in lead_cols:
        d = d.withColumn(f"_lead_{c}", F.lead(c).over(w))
    # The summary is computed from the window's output (through _rn), so it reuses the
    # window's shuffle: the input is read once and the summary needs no exchange of its own.
    aggs = [F.max("_rn").alias("_n")]
    if lag_cols:
        aggs.append(F.max_by(F.struct(*lag_cols), F.col("_rn")).alias("_last"))
    if lead_cols:
        aggs.append(F.min_by(F.struct(*lead_cols), F.col("_rn")).alias("_first"))
    summ = d.groupBy(*keys, _CH).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(_CH)
    sel = [*keys, _CH, "_n",
           F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)).alias("_before")]
    if lag_cols:
        sel.append(F.lag("_last").over(ws).alias("_prev_last"))
    if lead_cols:
        sel.append(F.lead("_first").over(ws).alias("_next_first"))
    summ = summ.select(*sel)
    out = d.join(summ, [*keys, _CH])
    if row_no:
        out = out.withColumn(row_no, (F.col("_rn") + F.col("_before")).cast("int"))
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col(f"_lag_{c}")))
    for c in lead_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("_rn") == F.col("_n"),
                                                 F.col("_next_first")[c])
                             .otherwise(F.col(f"_lead_{c}")))
    drop = [_CH, "_rn", "_n", "_before", "_prev_last", "_next_first"]
    drop += [f"_lag_{c}" for c in lag_cols] + [f"_lead_{c}" for c in lead_cols]
    return out.drop(*[c for c in drop if c in out.columns])


def prefix_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      chunk: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the rows of the same key strictly before
    this one in ``order`` (null for the first row)."""
    keys = list(keys)
    d = df.withColumn(_CH, chunk)
    w = (Window.partitionBy(*keys, _CH).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_pm_local", F.max(value).over(w))
    # Built from the window's output so that both share one shuffle of the input.
    summ = d.groupBy(*keys, _CH).agg(F.max(F.greatest(F.col(value), F.col("_pm_local"))).alias("_cmax"))
    ws = Window.partitionBy(*keys).orderBy(_CH).rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.select(*keys, _CH, F.max("_cmax").over(ws).alias("_pm_before"))
    j = d.join(summ, [*keys, _CH])
    return (j.withColumn(out, F.greatest("_pm_local", "_pm_before"))
            .drop(_CH, "_pm_local", "_pm_before"))
