"""Column expressions built only from Spark's native functions (no Python UDFs)."""

from strata.functions.dates import (
    derive_age, epoch_text_to_timestamp, keep_epoch_digits, parse_dates_pattern,
    parse_iso_date, parse_lenient_date,
)
from strata.functions.flags import flags_to_text, parse_flags
from strata.functions.text import (
    band_age_50, band_age_55, digits_only, empty_to_null, normalize_sex,
    normalize_sex_bilingual, phone_normal_form, sha256_of_digits, translate_status, trim_ws,
)

__all__ = [
    "band_age_50", "band_age_55", "derive_age", "digits_only", "empty_to_null",
    "epoch_text_to_timestamp", "flags_to_text", "keep_epoch_digits", "normalize_sex",
    "normalize_sex_bilingual", "parse_dates_pattern", "parse_flags", "parse_iso_date",
    "parse_lenient_date", "phone_normal_form", "sha256_of_digits", "translate_status", "trim_ws",
]
