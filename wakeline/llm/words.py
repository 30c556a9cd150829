"""Spark expressions for word tokenization. Null text has no words."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Tokenize the text into an array of words, preserving their order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Count the matches of ``pattern`` in the text. The default pattern counts words."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
