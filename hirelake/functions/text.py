"""Normalization, tokenization and hashing for comparing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)

# A word is a sequence of Unicode letters and decimal digits.
WORD_PATTERN = r"\p{javaLetterOrDigit}+"

# Legal entity suffixes that job boards include inconsistently in employer names.
LEGAL_FORMS = ("a/s", "aps", "ab", "ltd")


def normalize_text(text: Column) -> Column:
    """Lowercase, collapse whitespace and trim. The regex skips single spaces to avoid redundant replacements."""
    return trim(regexp_replace(lower(text), r"\s(?:\s+|(?<! ))", " "))


def words(text: Column) -> Column:
    """Tokenize a text into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def employer_base(name: Column) -> Column:
    """Normalize an employer name and strip its legal entity suffix."""
    return regexp_replace(normalize_text(name), rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")


def normalized_key(*texts: Column) -> Column:
    """Build a composite key from the normalized texts, or return null if any is null or blank.

    Normalized text contains no newlines, so using one as the delimiter cannot cause key collisions.
    """
    delimiter = lit("\n")
    key = concat(
        delimiter,
        *(part for text in texts for part in (normalize_text(text), delimiter)),
    )
    return when(~key.contains("\n\n"), key)


def fingerprint(*texts: Column) -> Column:
    """Compute a SHA-256 digest to shuffle and compare in place of long texts. Null and empty hash differently."""
    length_prefixed = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    ]
    return unhex(sha2(concat(*length_prefixed), 256))


def hash128(*values: Column) -> Column:
    """Compute a fast 128-bit hash for high-cardinality keys where 64 bits would risk collisions."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )
