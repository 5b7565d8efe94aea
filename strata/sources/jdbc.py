"""Relational tables read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict | None = None, lower: int | None = None,
              upper: int | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of the integer column ``key``.

    The bounds only decide how the key range is split: every row is read whatever they are.
    When they are not given, one small query asks the database for ``min(key)`` and ``max(key)``.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                  .load().first())
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
    if lower is None:
        lower, upper = 0, 0
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=num_partitions,
                           properties=props)
