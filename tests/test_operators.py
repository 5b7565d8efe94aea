"""Operators against brute-force answers on small rows the tests build."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window, functions as F

from strata.operators.graph import _with_smallest, connected_components, linked_components
from strata.operators.ordering import ordered_within_key, prefix_max_before
from strata.operators.versions import apply_changes, latest_per_key, upsert_newer


def _rows(seed=7, keys=6, n=300):
    rnd = random.Random(seed)
    # Key "hot" holds about half the rows, the rest spread over a few keys; ties in ts occur.
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(keys)}"
        out.append((k, rnd.randrange(50), i, rnd.choice([None, rnd.randrange(100)])))
    return out


def test_ordered_within_key_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, ts int, o int, v int")
    w = Window.partitionBy("k").orderBy("ts", "o")
    want = df.select("k", "o", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("pv"),
                     F.lead("ts").over(w).alias("nts"))
    # Chunks of width 7 split every key into several chunks, some of them empty.
    got = ordered_within_key(df, ["k"], ["ts", "o"], F.floor(F.col("ts") / 7),
                             lag_cols=["v"], lead_cols=["ts"])
    got = got.select("k", "o", F.col("row_no").alias("rn"), F.col("prev_v").alias("pv"),
                     F.col("next_ts").alias("nts"))
    assert sorted(want.collect()) == sorted(got.collect())


def test_prefix_max_before_matches_window(spark):
    df = spark.createDataFrame(_rows(3), "k string, ts int, o int, v int")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "o", F.max("v").over(w).alias("m"))
    got = prefix_max_before(df, ["k"], ["o"], F.floor(F.col("o") / 13), "v", "m").select("k", "o", "m")
    assert sorted(want.collect()) == sorted(got.collect())


def test_latest_per_key_picks_greatest_order(spark):
    df = spark.createDataFrame(_rows(5), "k string, ts int, o int, v int")
    got = {r.k: (r.ts, r.o) for r in latest_per_key(df, ["k"], ["ts", "o"]).collect()}
    want = {}
    for k, ts, o, _ in _rows(5):
        want[k] = max(want.get(k, (-1, -1)), (ts, o))
    assert got == want


def test_apply_changes_is_order_independent(spark):
    target = [("a", 10, -1, "insert", "t-a"), ("b", 10, -1, "insert", "t-b"), ("c", 10, -1, "insert", "t-c")]
    changes = [("a", 12, 1, "update", "a12"), ("a", 11, 2, "update", "a11-late"),
               ("b", 13, 3, "delete", None), ("b", 12, 4, "update", "b-late"),
               ("c", 9, 5, "update", "c-stale"), ("d", 5, 6, "delete", None),
               ("e", 7, 7, "insert", "e7"), ("e", 7, 8, "update", "e7-tie-later-offset")]
    schema = "id string, seq long, o long, op string, doc string"
    want = {("a", "a12"), ("c", "t-c"), ("e", "e7-tie-later-offset")}
    for seed in range(3):
        shuffled = changes[:]
        random.Random(seed).shuffle(shuffled)
        got = apply_changes(spark.createDataFrame(target, schema), spark.createDataFrame(shuffled, schema),
                            "id", ["seq", "o"], "op")
        assert {(r.id, r.doc) for r in got.collect()} == want


def test_upsert_newer_replaces_only_strictly_newer(spark):
    schema = "id string, ts long, doc string"
    target = spark.createDataFrame([("a", 10, "t-a"), ("b", 10, "t-b"), ("c", 10, "t-c")], schema)
    source = spark.createDataFrame([("a", 11, "s-a"), ("b", 10, "s-b-tie"), ("c", 9, "s-c-old"),
                                    ("d", 1, "s-d")], schema)
    got = {(r.id, r.doc) for r in upsert_newer(target, source, "id", "ts").collect()}
    assert got == {("a", "s-a"), ("b", "t-b"), ("c", "t-c"), ("d", "s-d")}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        find(n)
        by_attr.setdefault(a, []).append(n)
    for nodes in by_attr.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain (many rounds), a star around one shared value, and random links.
    edges = [(f"n{i:03d}", f"chain{i // 2}") for i in range(40)]
    edges += [(f"n{i:03d}", f"chain{(i + 1) // 2}") for i in range(40)]
    edges += [(f"s{i:03d}", "hub") for i in range(30)]
    edges += [(f"r{rnd.randrange(60):03d}", f"x{rnd.randrange(40)}") for _ in range(80)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "node string, attr string")).collect()}
    assert got == _union_find(edges)


def test_long_chains_settle_in_any_order(spark):
    names = [f"n{i:04d}" for i in range(600)]
    random.Random(3).shuffle(names)
    ends_first = ["n0000", *[f"n{i:04d}" for i in range(2, 300)], "n0001"]
    for chain in (names, ends_first):
        edges = [(n, f"a{i}") for i, n in enumerate(chain)] + [(n, f"a{i}") for i, n in enumerate(chain[1:])]
        got = connected_components(spark.createDataFrame(edges, "node string, attr string")).collect()
        assert {r.node: r.component for r in got} == dict.fromkeys(chain, "n0000")


def test_hubs_of_any_rank_join_their_records(spark):
    # The first hub is the smallest of its group, the second the largest, and a third links both ways; two groups share a record.
    links = [(0, i) for i in range(1, 400)] + [(9999, i) for i in range(1000, 1400)] + [(2500, i) for i in range(2300, 2700)] + [(399, 2300)]
    got = {r.u: r.component for r in linked_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    want = dict.fromkeys([*range(1, 400), *range(2300, 2700)], 0) | dict.fromkeys([*range(1001, 1400), 9999], 1000)
    assert got == want


def test_links_of_a_hub_are_dealt_over_tasks(spark):
    links = spark.range(1, 4001).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v")).unionByName(
        spark.range(5000, 5100).select(F.col("id").alias("u"), (F.col("id") + 1000).alias("v")))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = _with_smallest(links, links, 10).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(joined) == 4100 and all(r.m == (1 if r.u == 0 else r.v) for r in joined)
    tasks = Counter(r.task for r in joined)
    assert len(tasks) == 8 and max(tasks.values()) < 1000


def test_epoch_text_and_json_types(spark):
    from strata.functions.dates import epoch_text_to_timestamp, keep_epoch_digits
    from strata.operators.changes import extract_change_key
    from strata.operators.sensors import parse_reading_time, parse_readings

    texts = ["0001717200000", "1717200000", "1717200000\n", "0000001717200000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_seconds(parse_reading_time(F.col("t"))), F.unix_seconds(epoch_text_to_timestamp(F.col("t"))), keep_epoch_digits(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(1717200000, 1717200, True), (1717200000, 1717200000, True), (None, None, False), (1717200000, 1717200, True)]
    values = ['{"temp": "NaN", "humd": 1.5, "time_stamp": 1717200000}', '{"temp": 2.5, "humd": "1", "time_stamp": "1717200000"}']
    messages = spark.createDataFrame([(v, 0, i) for i, v in enumerate(values)], "value string, partition int, offset long")
    assert [tuple(r)[:3] for r in parse_readings(messages).collect()] == [(None, 1.5, None), (2.5, None, "1717200000")]
    keys = ['{"payload": {"id": "{\\"$oid\\": 12}"}}', '{"payload": {"id": "{\\"$oid\\": \\"12\\"}"}}']
    assert [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(extract_change_key(F.col("k"))).collect()] == [None, "12"]
