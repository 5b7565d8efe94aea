"""Text cleaning, vocabulary mapping and banding expressions."""

from pyspark.sql import Column, functions as F

# Sex values of the English vocabulary, keyed by their lower-case form.
SEX_EN = {"male": "Male", "female": "Female", "other": "Other"}
# Sex values of the bilingual vocabulary: English plus Vietnamese words (composed 'nữ' only).
SEX_BILINGUAL = {"male": "Male", "nam": "Male", "female": "Female", "nữ": "Female", "nu": "Female",
                 "other": "Other", "khác": "Other"}
# Resident status display labels in Vietnamese, keyed by the lower-case status.
STATUS_VI = {"rejected": "Đã từ chối", "deactivated": "Đã hủy", "active": "Hoạt động",
             "expired": "Hết hạn", "inactive": "Vô hiệu hóa"}
# Age bands (upper bound inclusive, label) of the 55-year scheme, then the 50-year scheme.
AGE_BANDS_55 = [(17, "Under 18 years old"), (35, "18 to 35 years old"), (55, "36 to 55 years old")]
AGE_OVER_55 = "Over 55 years old"
AGE_BANDS_50 = [(17, "Under 18"), (35, "18-35"), (50, "36-50")]
AGE_OVER_50 = "Over 50"


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    """Empty text becomes null; white space is kept."""
    return F.nullif(c, F.lit(""))


def digits_only(c: Column) -> Column:
    """Keep only the characters 0-9."""
    return F.regexp_replace(c, r"[^0-9]", "")


def phone_normal_form(c: Column, min_digits: int = 9) -> Column:
    """Digits of a phone number with a leading country code 84 replaced by 0.

    Forms shorter than ``min_digits`` give null, so they never link anything.
    """
    d = F.regexp_replace(digits_only(c), r"^84", "0")
    return F.when(F.length(d) >= min_digits, d)


def sha256_of_digits(c: Column) -> Column:
    """Lower-case hex SHA-256 of the digits of ``c``; null when there are none."""
    d = digits_only(c)
    return F.when(F.length(d) > 0, F.sha2(d, 256))


def normalize_sex(c: Column) -> Column:
    """Lower-cased (untrimmed) English sex words to 'Male', 'Female', 'Other'; else null."""
    return _lookup(SEX_EN, F.lower(c))


def normalize_sex_bilingual(c: Column) -> Column:
    """Like ``normalize_sex`` but also accepts Vietnamese words, by exact code points."""
    return _lookup(SEX_BILINGUAL, F.lower(c))


def translate_status(c: Column) -> Column:
    """Lower-cased (untrimmed) resident status to its Vietnamese label; else null."""
    return _lookup(STATUS_VI, F.lower(c))


def _band(age: Column, bands, over: str) -> Column:
    expr = None
    for upper, label in bands:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    return expr.when(age > bands[-1][0], over)


def band_age_55(age: Column) -> Column:
    """Age to the 55-year band labels; null stays null."""
    return _band(age, AGE_BANDS_55, AGE_OVER_55)


def band_age_50(age: Column) -> Column:
    """Age to the 50-year band labels; null stays null."""
    return _band(age, AGE_BANDS_50, AGE_OVER_50)
