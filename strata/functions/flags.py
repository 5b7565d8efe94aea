"""Boolean flag parsing and rendering."""

from pyspark.sql import Column, functions as F

# Flag words, compared after lower-casing without trimming (English and Vietnamese).
TRUE_WORDS = ["true", "có", "co", "yes"]
FALSE_WORDS = ["false", "không", "khong", "no"]


def parse_flags(c: Column) -> Column:
    """Text flag to boolean: a true word gives true, a false word false, anything else null."""
    low = F.lower(c)
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def flags_to_text(c: Column) -> Column:
    """Boolean to the text 'true' or 'false'; null renders as 'false'."""
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))
