r"""Fast matching of curated regular expressions, with consistent results across JVM versions.

A plain ``rlike`` is a poor fit for title rules and dictionary terms for two reasons:

* The JVM tries a pattern such as ``\b(py)?spark\b`` at every position of every text. Prefiltering on the
  required word, "spark" or "pyspark", rejects most texts much faster.
* ``\b`` counts "ø" as a letter on Java 17 but not on Java 21, which would change results for Danish text.

Both are handled only for patterns limited to the syntax supported by ``_REGEX_TOKEN``. Any other pattern, such
as one with inline flags, is run unmodified against every text.
"""

import math
import re
from functools import reduce
from itertools import groupby, product, takewhile
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, try_reflect

_LITERAL = r"\\[^A-Za-z0-9]|[^\\\[\](){}|?*+.^$]"
_CHAR_CLASS = r"\\[dDsSwW]|\.|\[\^?(?:[^\\\[\]^]|\\[^A-Za-z0-9]|\\[dDsSwW])+\]"
_QUANTIFIER = r"(?:[?*+]|\{[0-9]+(?:,[0-9]*)?\})[?+]?"
_REGEX_TOKEN = re.compile(
    rf"(?:{_LITERAL}|{_CHAR_CLASS}|\))(?:{_QUANTIFIER})?|\(\?(?:[:=!]|<[=!])|[(|^$]|\\b"
)

# Token types: optional tokens, word characters and word separators.
_OPTIONAL_TOKEN = re.compile(rf"({_LITERAL}|{_CHAR_CLASS})\?|\(([a-z0-9]+)\)\?")
_WORD_CHAR = re.compile("[a-z0-9_]")
_WORD_SEPARATOR = re.compile(r"\\[bs.+]|[ /-]|\[(?:\\s|[ /-])+\]")

_MAX_VARIANTS = 16

# Unicode letters, digits and the underscore. The last character is outside the Basic Multilingual Plane:
# including one makes the JVM evaluate lookbehinds by code point instead of by UTF-16 code unit.
_JVM_WORD_CHAR = "[\\p{javaLetterOrDigit}_\N{DESERET CAPITAL LETTER LONG I}]"
_JVM_WORD_BOUNDARY = f"(?:(?<={_JVM_WORD_CHAR})(?!{_JVM_WORD_CHAR})|(?<!{_JVM_WORD_CHAR})(?={_JVM_WORD_CHAR}))"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether a valid ``pattern`` matches anywhere in ``text``, or null for null input."""
    conditions = (
        text.contains(_longest_required_literal(alt)) & text.rlike(to_jvm_regex(alt))
        for alt in split_alternatives(pattern)
    )
    return reduce(or_, conditions)


def is_valid_pattern(pattern: Column) -> Column:
    """Return whether the pattern compiles on the JVM, where it will run."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def split_on_word_boundaries(text: Column) -> Column:
    r"""Split a text into words at ``\b`` boundaries, dropping the separators."""
    return regexp_extract_all(text, lit(r"[\p{javaLetterOrDigit}_]+"), 0)


def split_alternatives(pattern: str) -> list[str]:
    """Split a pattern on top-level ``|``. The pattern matches if and only if one of the alternatives does."""
    alternatives = [""]
    for token in _tokenize_pattern(pattern):
        if token == "|":
            alternatives.append("")
        else:
            alternatives[-1] += token
    return alternatives


def expand_optional_tokens(alternative: str) -> list[str]:
    """Expand an alternative into an equivalent set of variants, with and without each optional token."""
    choices = [
        (
            ("", match[1] or match[2])
            if (match := _OPTIONAL_TOKEN.fullmatch(token))
            else (token,)
        )
        for token in _tokenize_pattern(alternative)
    ]
    return (
        list(map("".join, product(*choices)))
        if math.prod(map(len, choices)) <= _MAX_VARIANTS
        else [alternative]
    )


def find_required_word(alternative: str) -> str | None:
    """Return a word that ``split_on_word_boundaries`` yields for every text matching the alternative, or None."""
    template = "".join(
        (
            token
            if _WORD_CHAR.fullmatch(token)
            else " " if _WORD_SEPARATOR.fullmatch(token) else "?"
        )
        for token in _tokenize_pattern(alternative)
    )
    # In terms such as "data mesh" the last word tends to be more selective.
    return next(reversed(re.findall(r"(?<= )\w+(?= )", template)), None)


def to_jvm_regex(alternative: str) -> str:
    r"""Replace each ``\b`` in an alternative with explicit lookarounds.

    The JVM scans faster when a pattern starts with a literal prefix, so a leading word boundary is checked
    after the prefix.
    """
    tokens, prefix = _pieces(alternative), ""
    if tokens[:1] == [r"\b"] and (
        literal := "".join(takewhile(_WORD_CHAR.fullmatch, tokens[1:]))
    ):
        tokens, prefix = (
            tokens[1 + len(literal) :],
            f"{literal}(?<!{_JVM_WORD_CHAR}{literal})",
        )
    return prefix + "".join(
        _JVM_WORD_BOUNDARY if token == r"\b" else token for token in tokens
    )


def _longest_required_literal(alternative: str) -> str:
    """Return the longest literal substring outside any group. Every match must contain it."""
    runs = groupby(
        _tokenize_pattern(alternative),
        key=lambda token: re.fullmatch(_LITERAL, token) is not None,
    )
    return max(
        ("".join(token[-1] for token in run) for is_literal, run in runs if is_literal),
        key=len,
        default="",
    )


def _pieces(pattern: str) -> list[str]:
    """Split a pattern into raw tokens, or return it as a single token if it uses unsupported syntax."""
    tokens = _REGEX_TOKEN.findall(pattern)
    return tokens if "".join(tokens) == pattern else [pattern]


def _tokenize_pattern(pattern: str) -> list[str]:
    """Tokenize a pattern, treating each top-level group as a single token."""
    tokens, depth = [], 0
    for raw_token in _pieces(pattern):
        if depth:
            tokens[-1] += raw_token
        else:
            tokens.append(raw_token)
        depth += raw_token.startswith("(") - raw_token.startswith(")")
    return tokens
