"""Column expressions that tokenize text into words on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.size(split_words(text)).cast("long")
