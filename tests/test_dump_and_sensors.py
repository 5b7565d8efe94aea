"""Dump flattening and sensor validation on pages and messages the tests build."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from strata.operators.sensors import classify_readings, dedup_readings, parse_reading_time
from strata.operators.tagged import flatten_pending_resident_items, flatten_resident_items
from strata.schemas import MESSAGE
from strata.sources.item_dump import read_item_dump, read_item_tags, unreadable_pages

# Made-up resident items for the test.
ITEM_A = {
    "userId": {"S": "u1"}, "Sex": {"S": "nữ"}, "Phone": {"NULL": True},
    "CreatedTime": {"N": "1704067200000"}, "ApprovedTime": {"N": "1704067201000"},
    "AuthyID": {"N": "123"}, "Floor": {"S": "12"}, "FaceIdCount": {"N": "2"},
    "SubAccount": {"S": "có"}, "expiredDate": {"S": ""}, "effectiveDate": {"NULL": True},
    "AppToken": {"M": {"OS": {"S": "ios"}}},
    "OTP": {"M": {"ExpirationTime": {"N": "99"}, "Token": {"S": "t"}}},
    "FaceID": {"L": [{"S": "f1"}, {"S": "f2"}]},
    "Apartments": {"L": [{"M": {"block": {"S": "A"}, "floor": {"S": "3"}, "role": {"S": "owner"},
                                "room": {"S": "301"}}},
                         {"M": {"block": {"S": "B"}, "room": {"S": "9"}}}]},
    "isResident": {"BOOL": True}, "IsResident": {"BOOL": False},
    "roomInfo": {"S": "A-301"}, "RoomInfo": {"S": "other"},
    "pendingInformation": {"M": {"FaceID": {"L": []},
                                 "AppToken": {"M": {"OS": {"S": "web"}, "Token": {"S": "x"}}}}},
    "pendingInformation.ApproveStatus": {"S": "waiting"},
}
ITEM_B = {"userId": {"S": "u2"}, "SubAccount": {"BOOL": False}, "Floor": {"N": "7"},
          "expiredDate": {"S": "2024-01-01"}, "IsResident": {"BOOL": True}}


def _pages(spark, ascii_escape):
    body = json.dumps({"Items": [ITEM_A, ITEM_B], "Count": 2, "ScannedCount": 2},
                      ensure_ascii=ascii_escape)
    return spark.createDataFrame([(1, 0, None, body)], "page_id long, segment int, scanned_at timestamp, body string")


def test_flatten_items(spark):
    for escaped in (True, False):
        rows = flatten_resident_items(read_item_dump(_pages(spark, escaped))).orderBy("userId").collect()
        a, b = rows
        assert a.Sex == "nữ" and a.Phone is None and a.CreatedTime == "1704067200000"
        assert a.ApprovedTime == "1704067201000" and a.AuthyID == "123" and a.Floor == "12"
        assert a.FaceIdCount == 2 and a.SubAccount is True and a.expiredDate is None
        assert a.effectiveDate is None and a.AppToken.OS == "ios" and a.AppToken.Token is None
        assert a.OTP.ExpirationTime == "99" and a.FaceID == ["f1", "f2"]
        assert [(x.block, x.room, x.role) for x in a.Apartments] == [("A", "301", "owner"), ("B", "9", None)]
        assert a.isResident is True and a.roomInfo == "A-301" and a.syncFailure is None
        assert b.SubAccount is False and b.Floor == "7" and b.isResident is None
        assert b.AppToken.OS is None and b.FaceID is None and b.expiredDate == "2024-01-01"


def test_flatten_pending_items(spark):
    rows = flatten_pending_resident_items(read_item_dump(_pages(spark, True))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.userId, r.ApproveStatus, r.Apartments, r.FaceID) == ("u1", "waiting", None, [])
    assert (r.AppToken.OS, r.AppToken.Token) == ("web", "x")


def test_tag_profile_keeps_exact_names(spark):
    tags = read_item_tags(_pages(spark, True)).select(F.explode("item").alias("a", "t"))
    names = {r.a for r in tags.collect()}
    assert {"isResident", "IsResident", "roomInfo", "RoomInfo", "pendingInformation.ApproveStatus"} <= names


def test_reading_time_formats(spark):
    vals = ["2024-03-01 10:00:00", "2024-03-01T10:00:00Z", "2024-03-01T17:00:00+07:00",
            "1709287200", "2024-03-01T10:00:00", "2024-02-30 10:00:00", "2024-03-01 10:00:00 ",
            "", None, "2024-03-01T10:00:00.5Z"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("t"))).collect()]
    t = dt.datetime(2024, 3, 1, 10, 0)
    assert got[:4] == [t, t, t, t]
    assert got[4:] == [None] * 6


def _msg(key, value, off):
    return (None if key is None else key.encode(), None if value is None else value.encode(),
            "t", 0, off, dt.datetime(2024, 3, 1, 10, 5), 0)


def test_sensor_reasons_ranges_and_resends(spark):
    good = '{"temp": 30.0, "humd": 50, "time_stamp": "2024-03-01 10:00:00"}'
    rows = [
        _msg("d1", good, 0), _msg("d1", good, 0), _msg("d1", good, 3),          # copy and resend
        _msg(None, good, 1),                                                   # no_device
        _msg("d1", None, 2),                                                   # no_value
        _msg("d1", "ERR sensor timeout", 4),                                   # bad_json
        _msg("d1", '{"temp": 1.0, "time_stamp": null}', 5),                    # bad_time
        _msg("d2", '{"temp": "27.4", "humd": 101, "time_stamp": "1709287200"}', 6),
        _msg("d2", '{"temp": -40.0, "humd": 0, "time_stamp": "1709287200"}', 7),
        _msg("d2", '{"temp": -999.0, "time_stamp": "1709287200"}', 8),
    ]
    c = classify_readings(spark.createDataFrame(rows, MESSAGE))
    reasons = {r.offset: r.reason for r in c.collect()}
    assert reasons == {0: None, 1: "no_device", 2: "no_value", 3: None, 4: "bad_json", 5: "bad_time",
                       6: None, 7: None, 8: None}
    vals = {r.offset: (r.temp, r.humd) for r in c.collect()}
    assert vals[6] == (None, None) and vals[7] == (-40.0, 0.0) and vals[8] == (None, None)
    clean = c.filter("reason IS NULL").select("device", "reading_ts", "arrival", "temp", "humd",
                                              "partition", "offset", "value")
    kept = sorted(r.offset for r in dedup_readings(clean).collect())
    assert kept == [0, 6, 7, 8]


def test_unwrap_table_follows_tags(spark):
    import pytest
    from strata.operators.tagged import attribute_tags, unwrap_table
    pages = _pages(spark, True)
    items = read_item_dump(pages)
    tags_df = (read_item_tags(pages).select(F.explode("item").alias("attribute", "t"))
               .select("attribute", F.explode(F.map_keys("t")).alias("tag")).distinct())
    tags = attribute_tags(tags_df)
    with pytest.raises(ValueError):
        unwrap_table(items, tags)
    out = unwrap_table(items, tags, survivors=("isResident", "roomInfo"),
                       exclude=("pendingInformation",), text_numbers=("AuthyID",))
    assert "IsResident" not in out.columns and "RoomInfo" not in out.columns
    rows = {r.userId: r for r in out.collect()}
    a, b = rows["u1"], rows["u2"]
    assert a.Phone is None and a.CreatedTime == "1704067200000" and a.AuthyID == "123"
    assert a.FaceIdCount == 2 and a.isResident is True and a.Floor == "12" and b.Floor == "7"
    assert a.effectiveDate is None
    # SubAccount mixes BOOL and S tags, so it keeps its tag struct for a specific rule.
    assert a.SubAccount.S == "có" and b.SubAccount.BOOL is False


def test_generic_unwrap_agrees_with_fixed_layout(spark):
    import os
    from compare import canon
    from strata.plans import dump
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    generic = dump.unwrap_dump_items(spark, tables)
    fixed = dump.flattened_items(spark, tables)
    shared = ["userId", "FullName", "Phone", "Sex", "Birthday", "CreatedTime", "ApprovedTime",
              "AuthyID", "Floor", "FaceIdCount", "isResident", "roomInfo", "ResidentStatus"]
    assert canon(generic.select(*shared).collect()) == canon(fixed.select(*shared).collect())


def test_nothing_of_the_dump_is_lost_silently(spark):
    deep = {"a": {"M": {"b": {"L": [{"M": {"c": {"M": {"d": {"S": "deep"}}}}}]}}}}
    bodies = [json.dumps({"Items": [deep]}), '{"Items": [{"userId": {"S": "cut', "{}", " ", None]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    assert [(r.page_id, r.reason) for r in unreadable_pages(pages).orderBy("page_id").collect()] == [
        (1, "invalid json"), (2, "no items"), (3, "empty"), (4, "empty")]
    item = read_item_dump(pages.filter("page_id = 0")).first()["item"]
    assert json.loads(item["a"]["M"]["b"]["L"][0]["M"]["c"]["M"]) == {"d": {"S": "deep"}}
