"""Column selection, renaming, stamping and schema fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep an ordered allow-list of columns.  A column missing from ``df`` is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_key(df: DataFrame, source: str = "_id", target: str = "id") -> DataFrame:
    """Rename the document key column."""
    return df.withColumnsRenamed({source: target})


def stamp_load(df: DataFrame, seq: int, op: str = "insert", seq_col: str = "timestamp",
               op_col: str = "transaction") -> DataFrame:
    """Add the load sequence (epoch milliseconds, given by the caller) and the operation."""
    return df.withColumns({seq_col: F.lit(seq).cast("bigint"), op_col: F.lit(op)})


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit ``df`` to ``schema`` by name: missing fields become null, extra ones are dropped,
    nested struct fields are reordered by name."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(f.name)
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols).to(schema)


def evaluate_once(df: DataFrame, *cols) -> DataFrame:
    """Select ``cols`` so that each expression runs once per row.

    Catalyst pushes a later filter below the projection that defines its columns and copies
    the expressions into it, so an expensive expression such as JSON parsing would run once
    in the filter and again in the projection.  Here the expressions are computed in one
    plain projection (where Spark shares common subexpressions) and passed through a
    one-element ``inline`` of column references: filters on the result stay above it.
    """
    projected = df.select(*cols)
    refs = [F.col(f"`{c}`") for c in projected.columns]
    return projected.select(F.inline(F.array(F.struct(*refs))))
