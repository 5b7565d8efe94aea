"""Starting and waiting for streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing-time interval such as ``"5 seconds"``, or ``None`` to
    process what is available and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery, trigger: str | None) -> None:
    """Wait until ``query`` has processed everything available, then stop it."""
    if trigger is None:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery],
              poll_seconds: float = 0.5) -> None:
    """Wait for every query to end; if one fails, stop the others and raise its error.

    Only these queries are watched, so earlier queries of the session cannot interfere.
    """
    pending = list(queries)
    while True:
        failed = [q for q in pending if not q.isActive and q.exception() is not None]
        if failed:
            for q in pending:
                if q.isActive:
                    q.stop()
            raise failed[0].exception()
        active = [q for q in pending if q.isActive]
        if not active:
            return
        active[0].awaitTermination(poll_seconds)
