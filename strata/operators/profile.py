"""Profiles of a table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from strata.functions import trim_ws


def field_fill_rates(df: DataFrame) -> DataFrame:
    """One row per top-level column: ``field, total, non_null, empty``.

    ``empty`` counts text that is empty after trimming white space and empty lists; it is 0
    for other types.  All counts come from one aggregation pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(trim_ws(c) == "").alias(f"e{i}"))
        elif isinstance(f.dataType, T.ArrayType):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("field"), F.col(f"n{i}").alias("non_null"),
                     F.col(f"e{i}").alias("empty")) for i, f in enumerate(df.schema.fields)]
    return (wide.select("total", F.explode(F.array(*rows)).alias("r"))
            .select("r.field", "total", "r.non_null", "r.empty"))
