"""Column expressions for word tokenization. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column | str) -> Column:
    """Split a text into words, in order. Null gives an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")
