"""Extract salary ranges from descriptions and parse their currency and amounts."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

# The currency codes and symbols that anchor a range, mapped to their ISO codes.
CURRENCIES = {
    "DKK": "DKK",
    "USD": "USD",
    "EUR": "EUR",
    "NOK": "NOK",
    "SEK": "SEK",
    "GBP": "GBP",
    "$": "USD",
    "€": "EUR",
    "£": "GBP",
}

# Range components: a currency, an amount such as "584.000,00" or "90k", and the separator between amounts.
CURRENCY_PATTERN = f"(?:{'|'.join(map(re.escape, CURRENCIES))})"
AMOUNT_PATTERN = r"\d[\d.,]*+\s?[Kk]?"
SEPARATOR_PATTERN = r"\s*(?:-{1,3}|–|—|to)\s*"

# Range formats in priority order: "EUR 1-2", "1-2 EUR" and "1 EUR - 2 EUR".
RANGE_PATTERNS = {
    "leading": rf"{CURRENCY_PATTERN}\s?{AMOUNT_PATTERN}{SEPARATOR_PATTERN}{CURRENCY_PATTERN}?\s?{AMOUNT_PATTERN}",
    "trailing": rf"{AMOUNT_PATTERN}{SEPARATOR_PATTERN}{AMOUNT_PATTERN}\s?{CURRENCY_PATTERN}",
    "per_amount": rf"{AMOUNT_PATTERN}\s?{CURRENCY_PATTERN}{SEPARATOR_PATTERN}{AMOUNT_PATTERN}\s?{CURRENCY_PATTERN}",
}

# The leftmost match can only start at a number's first digit. Anchoring there stops the regex engine from
# retrying at every later digit, which takes quadratic time on a long run of digits.
_START_OF_NUMBER = r"(?=[\d.,])(?<![\d.,])[.,]*+"

# A single-character lookahead is cheaper than trying every currency at each position.
_START_OF_CURRENCY = f"(?=[{''.join(symbol[0] for symbol in CURRENCIES)}])"


def mentions_currency(text: Column) -> Column:
    return reduce(or_, (text.contains(currency) for currency in CURRENCIES))


def range_pattern(shape: str) -> str:
    """Build the search regex for a range format. The first capture group is the range."""
    pattern = RANGE_PATTERNS[shape]
    return f"{_START_OF_NUMBER if pattern.startswith(AMOUNT_PATTERN) else _START_OF_CURRENCY}({pattern})"


def extract_salary_range(text: Column, shape: str) -> Column:
    """Extract the leftmost range in the given format, untrimmed, or null if there is none."""
    return get(regexp_extract_all(text, lit(range_pattern(shape)), 1), 0)


def salary_range(text: Column) -> Column:
    """Extract a range using the highest-priority format that matches. Texts without a currency are skipped."""
    return when(
        mentions_currency(text),
        coalesce(*(extract_salary_range(text, shape) for shape in RANGE_PATTERNS)),
    )


def range_currency(snippet: Column) -> Column:
    """Return a range's currency code, or null if it contains conflicting currencies."""
    matched_codes = [
        when(snippet.contains(symbol), code) for symbol, code in CURRENCIES.items()
    ]
    return when(
        least(*matched_codes) == greatest(*matched_codes), least(*matched_codes)
    )


def range_amounts(snippet: Column) -> Column:
    """Parse the two amounts of a range as numbers, in order of appearance."""
    return transform(regexp_extract_all(snippet, lit(AMOUNT_PATTERN), 0), _parse_amount)


def _parse_amount(amount: Column) -> Column:
    """Parse an amount as a double.

    A final dot or comma followed by one or two digits is the decimal separator. All others are thousands separators.
    """
    numeric_text = regexp_extract(amount, r"[\d.,]*\d", 0)
    number = translate(
        regexp_replace(numeric_text, r"[.,](?!\d{1,2}\z)", ""), ",", "."
    ).cast("double")
    return number * when(amount.rlike("[Kk]"), 1000).otherwise(1)
