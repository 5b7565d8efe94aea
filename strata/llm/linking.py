"""Linking similar records exactly, without comparing or emitting all pairs of a group.

Records that may be similar are first gathered into clusters.  Within a cluster, links are followed breadth first: a
record is compared only with those not reached yet, so a dense group costs little more than one comparison for each
record.  A large cluster is cut into parts, and each pair of parts is a tile that another task may take.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: About how many records of a cluster a part holds.
PART_RECORDS = 2_000


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near`` connects; ``near(i, others)`` tells which others are linked with record i."""
    left = np.arange(n)
    while len(left):
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            here = frontier.pop()
            linked = near(here, left)
            for other in left[linked].tolist():
                yield here, other
                frontier.append(other)
            left = left[~linked]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of at least two with equal ``key`` from batches in its order."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[keys[0] != last], keys[1:] != keys[:-1]]))
        last = keys[-1]
        if not len(starts):
            open_rows.append(batch)
            continue
        open_rows.append(batch.slice(0, int(starts[0])))
        if sum(b.num_rows for b in open_rows) > 1:
            yield pa.Table.from_batches(open_rows)
        sizes = np.diff(starts)
        for i in np.flatnonzero(sizes > 1):
            yield pa.Table.from_batches([batch.slice(int(starts[i]), int(sizes[i]))])
        open_rows = [batch.slice(int(starts[-1]))]
    if sum(b.num_rows for b in open_rows) > 1:
        yield pa.Table.from_batches(open_rows)


def tiled(members: DataFrame, cluster: str, record: str) -> DataFrame:
    """Add ``tile``: every two members of a cluster share one, and each holds about two parts at most."""
    sizes = members.groupBy(cluster).agg(F.ceil(F.count("*") / PART_RECORDS).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64(record), F.col("_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (members.join(sizes, cluster).withColumn("_part", part).withColumn("_other", other)
            .withColumn("tile", F.xxhash64(cluster, F.least("_part", "_other"), F.greatest("_part", "_other"))).drop("_parts", "_part", "_other"))
