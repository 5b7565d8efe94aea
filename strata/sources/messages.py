"""Message topics (Kafka) as batch or streaming DataFrames with the Kafka column layout.

Offline, a folder of Parquet files with the same seven columns stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import MESSAGE


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """All messages of a topic as a batch DataFrame, from the earliest offset."""
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", "endingOffsets": "latest"}
        opts.update(options or {})
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).options(**(options or {})).load(source)


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """A topic as a streaming DataFrame that starts from the earliest offset.

    With ``fmt="kafka"`` ``source`` is the topic name and ``options`` carries the bootstrap
    servers.  Any other format reads files of the Kafka layout as they appear under ``source``.
    """
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest"}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    return (spark.readStream.format(fmt).schema(MESSAGE).options(**(options or {}))
            .load(source))
