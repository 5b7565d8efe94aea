"""Date and time parsing rules for resident fields."""

import functools
import sys

from pyspark.sql import Column, functions as F

from strata.functions.text import trim_ws

# A four-digit year, optional 1-2 digit month and day, then optionally 'T' or a space and anything.
_LENIENT_DATE = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$"


def parse_lenient_date(c: Column) -> Column:
    """Birthday rule of the bronze layer.

    After trimming white space, ``yyyy[-M[-d]]`` optionally followed by ``T`` or a space and
    anything gives that date, a missing month or day counting as 1.  Impossible dates and any
    other text give null.
    """
    t = trim_ws(c)
    ok = t.rlike(_LENIENT_DATE)
    y = F.regexp_extract(t, _LENIENT_DATE, 1)
    m = F.regexp_extract(t, _LENIENT_DATE, 2)
    d = F.regexp_extract(t, _LENIENT_DATE, 3)
    m = F.when(m == "", "1").otherwise(m)
    d = F.when(d == "", "1").otherwise(d)
    text = F.concat_ws("-", y, m, d)
    return F.when(ok, F.try_to_date(text, "yyyy-M-d"))


def parse_iso_date(c: Column) -> Column:
    """Strict ``yyyy-MM-dd`` (whole text, real date) to a date; anything else null."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dates_pattern(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to a date with an explicit pattern; text that does not match gives null."""
    return F.try_to_date(c, pattern)


def derive_age(birthday: Column, as_of: str) -> Column:
    """Calendar-year difference between ``as_of`` and the birthday; month and day are ignored."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(birthday)).cast("int")


def keep_epoch_digits(c: Column) -> Column:
    """Keep text made only of decimal digits (non-empty); anything else becomes null."""
    return F.when(c.rlike(r"\A\p{Nd}+\z"), c)


# The latest instant that a timestamp can hold, in microseconds.
_MOST_MICROS = 2**63 - 1

_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z\z"


@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, built from the Unicode
    database so epoch text written in any script's digits can be cast."""
    src = [chr(cp) for cp in range(128, sys.maxunicode + 1) if chr(cp).isdecimal()]
    return "".join(src), "".join(str(int(ch)) for ch in src)


def epoch_text_to_timestamp(c: Column, ms_min_digits: int = 13) -> Column:
    """Mixed creation-time text to a timestamp.

    Text made only of Unicode decimal digits is epoch time: ``ms_min_digits`` or more digits
    are milliseconds, fewer are seconds.  ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` is that UTC instant.
    Anything else (white space, signs, other zones), and epoch values too large for a
    timestamp, give null.
    """
    src, dst = _decimal_digits()
    n = F.translate(c, src, dst).try_cast("bigint")
    length = F.length(c)
    from_epoch = (F.when(length >= ms_min_digits,
                         F.when(n <= _MOST_MICROS // 1000, F.timestamp_millis(n)))
                  .otherwise(F.timestamp_seconds(n)))
    iso = F.try_to_timestamp(F.regexp_replace(c, "Z$", "+00:00"),
                             F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"))
    return (F.when(c.rlike(r"\A\p{Nd}+\z"), from_epoch)
            .when(c.rlike(_ISO_Z), iso))


# Calendar helpers computed from epoch arithmetic, so they give UTC days and hours whatever
# the session time zone is.
_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _US_PER_DAY).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _US_PER_HOUR) * _US_PER_HOUR)


def utc_year(ts: Column) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))
