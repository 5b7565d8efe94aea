"""Documents exported as JSON lines load into the raw layer without loss, and damaged lines are set aside."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from strata.plans.residents import load_exported_documents, load_raw
from strata.schemas import RAW_COLUMNS


def test_whole_lines_load_and_damaged_ones_are_set_aside(spark, work_dir):
    # All residents and damaged lines here are made up for the test.
    home = {"room": "4", "block": "B", "floor": None}
    good = [
        {"_id": {"$oid": "a1"}, "Note": " two\nlines\r\n đ ", "Email": "", "FaceID": ["x", None, ""], "Apartments": [home, None], "isStaff": False},
        {"_id": {"$oid": "a2"}, "FaceID": [], "note": "another field", "OTP": {"Token": "t"}},
        {"_id": {"$oid": "a2"}, "Apartments": []},
    ]
    whole = json.dumps({"_id": {"$oid": "a3"}, "userId": "u"})
    bad = [whole[:-1], whole[:20], whole + " x", whole + whole, "[1]", "", "text\r", '{"userId": "u"}', '{"_id": {"$oid": "a4"}, "isStaff": {"a": 1}}']
    export = Path(work_dir, "export")
    export.mkdir()
    lines = [*(json.dumps(d, ensure_ascii=False) for d in good), *bad]
    Path(export, "part-1.json").write_bytes("\n".join(lines[::2]).encode() + b"\n")
    Path(export, "part-2.json").write_bytes("\n".join(lines[1::2]).encode() + b"\n")
    lake = f"{work_dir}/lake"
    for _ in range(2):  # a second load replaces the first
        loaded = load_exported_documents(spark, str(export), lake)
    assert loaded.columns == RAW_COLUMNS
    rows = sorted((r.asDict(recursive=True) for r in loaded.collect()), key=lambda r: (r["id"], r["FaceID"] is None))
    assert [r["id"] for r in rows] == ["a1", "a2", "a2"]
    first = {k: v for k, v in rows[0].items() if v is not None}
    assert first == {"id": "a1", "Note": good[0]["Note"], "Email": "", "FaceID": ["x", None, ""], "isStaff": False,
                     "Apartments": [{"block": "B", "role": None, "floor": None, "room": "4"}, None]}
    assert rows[1]["FaceID"] == [] and rows[1]["Note"] is None and rows[2]["Apartments"] == []
    assert sorted(r.line for r in spark.read.parquet(f"{lake}/raw_set_aside").collect()) == sorted(bad)


def test_exporting_and_loading_gives_the_raw_layer(spark, tables_root, work_dir):
    for folder in ("sf0.001", "odd"):
        tables = f"{tables_root}/{folder}"
        documents = spark.read.parquet(f"{tables}/resident_docs.parquet")
        others = [c for c in documents.columns if c != "_id"]
        documents.select(F.to_json(F.struct(F.struct(F.col("_id").alias("$oid")).alias("_id"), *others))).write.text(f"{work_dir}/{folder}")
        loaded, raw = load_exported_documents(spark, f"{work_dir}/{folder}"), load_raw(spark, tables)
        assert loaded.count() == raw.count() > 0
        assert loaded.exceptAll(raw).isEmpty() and raw.exceptAll(loaded).isEmpty()
