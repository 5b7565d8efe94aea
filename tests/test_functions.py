"""Column rules on hand-made values, including awkward ones."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from strata.functions import (
    band_age_50, band_age_55, derive_age, epoch_text_to_timestamp, flags_to_text,
    keep_epoch_digits, normalize_sex, normalize_sex_bilingual, parse_flags, parse_iso_date,
    parse_lenient_date, phone_normal_form, sha256_of_digits, translate_status,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_flags(spark):
    vals = ["true", "TRUE", "có", "Có", "co", "yes", "false", "không", "khong", "NO", " yes", "1", "", None]
    assert _one(spark, vals, parse_flags) == [True, True, True, True, True, True, False, False,
                                              False, False, None, None, None, None]


def test_flags_to_text(spark):
    assert _one(spark, [True, False, None], flags_to_text, "boolean") == ["true", "false", "false"]


def test_lenient_birthday(spark):
    vals = ["1990-07-15", "1990-7-5", "1990", "1990-07", "1990-07-15T00:00:00.000Z",
            "1990-07-15 10:00", " 1990-07-15 ", "1990-02-30", "15/07/1990", "unknown", "", None,
            "1990-07-15x", "19900-01-01"]
    d = dt.date
    assert _one(spark, vals, parse_lenient_date) == [
        d(1990, 7, 15), d(1990, 7, 5), d(1990, 1, 1), d(1990, 7, 1), d(1990, 7, 15),
        d(1990, 7, 15), d(1990, 7, 15), None, None, None, None, None, None, None]


def test_strict_iso_date(spark):
    vals = ["1990-07-15", "1990-7-15", "1990-02-30", "1990-07-15T00:00:00Z", " 1990-07-15", None]
    assert _one(spark, vals, parse_iso_date) == [dt.date(1990, 7, 15), None, None, None, None, None]


def test_age_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2006, 12, 31),), (dt.date(1989, 1, 1),), (None,)], "b date")
    ages = [r[0] for r in df.select(derive_age(F.col("b"), "2024-06-30")).collect()]
    assert ages == [18, 35, None]
    ages = [17, 18, 35, 36, 50, 51, 55, 56, None]
    assert _one(spark, ages, band_age_55, "int") == [
        "Under 18 years old", "18 to 35 years old", "18 to 35 years old", "36 to 55 years old",
        "36 to 55 years old", "36 to 55 years old", "36 to 55 years old", "Over 55 years old", None]
    assert _one(spark, ages, band_age_50, "int") == [
        "Under 18", "18-35", "18-35", "36-50", "36-50", "Over 50", "Over 50", "Over 50", None]


def test_sex_vocabularies(spark):
    vals = ["male", "MALE", " male", "female ", "Other", "nam", "nữ", "nũ", "nu", "khác", "M", "", None]
    assert _one(spark, vals, normalize_sex) == [
        "Male", "Male", None, None, "Other", None, None, None, None, None, None, None, None]
    # The decomposed spelling of 'nữ' (u + combining marks) is not normalised and gives null.
    decomposed = unicodedata.normalize("NFD", "n\u1eef")
    assert decomposed != "n\u1eef"
    assert _one(spark, ["nam", "nữ", decomposed, "NU", "khác", "other"], normalize_sex_bilingual) == [
        "Male", "Female", None, "Female", "Other", "Other"]


def test_status_labels(spark):
    vals = ["active", "ACTIVE", " active", "rejected", "deactivated", "expired", "inactive", "", None]
    assert _one(spark, vals, translate_status) == [
        "Hoạt động", "Hoạt động", None, "Đã từ chối", "Đã hủy", "Hết hạn", "Vô hiệu hóa", None, None]


def test_epoch_and_iso_times(spark):
    vals = ["1704067200000", "1704067200", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00.5Z",
            "2024-01-01T00:00:00+07:00", " 1704067200", "-1", "", None, "99999999999999999999"]
    got = _one(spark, vals, epoch_text_to_timestamp)
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 1, 1, tzinfo=utc)] * 3 + [dt.datetime(2024, 1, 1, 0, 0, 0, 500000, tzinfo=utc)]
    assert [g.replace(tzinfo=utc) if g else None for g in got[:4]] == want
    assert got[4:] == [None] * 6
    # Epoch seconds written in Arabic-Indic and full-width digits.
    other_scripts = _one(spark, ["١٧٠٤٠٦٧٢٠٠", "１７０４０６７２００"], epoch_text_to_timestamp)
    assert [g.replace(tzinfo=utc) for g in other_scripts] == [dt.datetime(2024, 1, 1, tzinfo=utc)] * 2


def test_keep_epoch_digits(spark):
    assert _one(spark, ["123", "12a", "", None, "١٢٣"], keep_epoch_digits) == ["123", None, None, None, "١٢٣"]


def test_phone_and_hash(spark):
    vals = ["+84 912 345 678", "0912345678", "84912345678", "091 234", None, "8484123456"]
    assert _one(spark, vals, phone_normal_form) == [
        "0912345678", "0912345678", "0912345678", None, None, "084123456"]
    got = _one(spark, ["123 456", "123456", "abc", None], sha256_of_digits)
    assert got[0] == got[1] == "8d969eef6ecad3c29a3a629280e686cf0c3f5d5a86aff3ca12020c923adc6c92"
    assert got[2:] == [None, None]
