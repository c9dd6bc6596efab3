"""A lightweight heuristic for detecting postings written in Danish."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    regexp_count,
    when,
)

# Letters that indicate Danish. "å" is excluded because Swedish also uses it.
DANISH_LETTERS = "æøÆØ"

# Minimum count to classify a text as Danish. English postings contain a few in place names and page boilerplate.
DANISH_THRESHOLD = 10

DANISH = "danish"
ENGLISH = "english"


def count_danish_letters(text: Column) -> Column:
    """Count the Danish letters in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[{DANISH_LETTERS}]")), lit(0))


def guess_language(text: Column, threshold: int = DANISH_THRESHOLD) -> Column:
    """Classify a text as Danish or English by its Danish letter count.

    Each Danish letter takes two bytes in UTF-8, so texts with too few extra bytes skip the regex scan.
    """
    may_be_danish = octet_length(text) - length(text) >= threshold
    return when(
        may_be_danish & (count_danish_letters(text) >= threshold), DANISH
    ).otherwise(ENGLISH)
