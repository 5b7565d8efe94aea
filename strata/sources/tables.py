"""Named Parquet tables in a folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    File streams need a folder or a glob, not a single file; the one-character class
    ``[.]`` makes the table's own name a glob that matches it whether it is one Parquet file
    or a folder of them.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    Large inputs come in many files and are returned unchanged; a small extract stored as
    one file would otherwise run its CPU-heavy decoding in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
