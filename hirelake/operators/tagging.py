"""Text tagging using a dictionary of regular expressions."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    flatten,
    from_json,
    lit,
    rlike,
    sort_array,
    transform,
    when,
)

from hirelake.functions import patterns
from hirelake.operators.rows import string_array, with_pushdown_barrier
from hirelake.sources.scratch import materialize

# Maximum number of terms sent to the executors in one pass.
TERMS_PER_PASS = 2_000

# Up to this many terms, one regex search per term is faster than tokenizing the text.
SMALL_DICTIONARY_THRESHOLD = 10


class InvalidPatternError(ValueError):
    """Raised when a dictionary pattern is not a valid regular expression."""


def with_matching_terms(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    output_col: str,
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """Add a sorted array of every ``canonical_term`` whose ``match_pattern`` is found in ``text``.

    Terms match independently, so overlapping matches are all included. Null text yields an empty array. Terms are
    embedded in the query plan, which avoids joins, row fan-out and shuffles. A dictionary with more than
    ``terms_per_pass`` terms is applied in batches, materializing the result between passes.
    """
    tagged = with_pushdown_barrier(df, "_text", text).withColumn(
        output_col, string_array([])
    )
    for batch_index, batch in enumerate(_batch_terms(terms, terms_per_pass)):
        if batch_index > 0:
            tagged = materialize(tagged, "tagged")
        matches = flatten(
            array_compact(
                array(col(output_col), *_build_match_expressions(col("_text"), batch))
            )
        )
        tagged = with_pushdown_barrier(
            tagged, output_col, sort_array(array_distinct(matches))
        )
    return tagged.drop("_text")


def _build_match_expressions(text: Column, terms: Sequence[Row]) -> Iterator[Column]:
    """Yield expressions that each evaluate to an array of matched terms, or null.

    Most patterns require a specific whole word. These go into an inverted index keyed by that word, so the text is
    tokenized once regardless of the number of patterns. Each remaining pattern needs its own regex search.
    """
    if invalid_terms := [term.canonical_term for term in terms if not term.is_valid]:
        raise InvalidPatternError(
            f"Terms with an invalid pattern: {', '.join(sorted(invalid_terms))}"
        )
    word_index = defaultdict(list)
    unindexed = defaultdict(list)
    for term, pattern, _ in terms:
        for alternative in patterns.split_alternatives(pattern):
            required_words = {
                variant: patterns.find_required_word(variant)
                for variant in patterns.expand_optional_tokens(alternative)
            }
            if len(terms) <= SMALL_DICTIONARY_THRESHOLD or not all(
                required_words.values()
            ):
                unindexed[alternative].append(term)
                continue
            for variant, word in required_words.items():
                is_exact_word = variant == rf"\b{word}\b"
                word_index[word].append(
                    {
                        "term": term,
                        "regex": (
                            None if is_exact_word else patterns.to_jvm_regex(variant)
                        ),
                    }
                )
    if word_index:
        yield _match_indexed_terms(text, word_index)
    for alternative, term_names in unindexed.items():
        yield when(patterns.matches_pattern(text, alternative), lit(term_names))


def _match_indexed_terms(text: Column, word_index: Mapping[str, list[dict]]) -> Column:
    entries_by_word = from_json(
        lit(json.dumps(word_index)),
        "map<string, array<struct<term: string, regex: string>>>",
    )
    matched_words = array_distinct(
        F.filter(
            patterns.split_on_word_boundaries(text), lambda word: word.isin(*word_index)
        )
    )
    candidates = flatten(transform(matched_words, lambda word: entries_by_word[word]))
    return F.filter(
        candidates, lambda entry: entry["regex"].isNull() | rlike(text, entry["regex"])
    )["term"]


def _batch_terms(terms: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    non_null_terms = terms.select("canonical_term", "match_pattern").dropna()
    checked_terms = non_null_terms.withColumn(
        "is_valid", patterns.is_valid_pattern(col("match_pattern"))
    )
    first_rows = checked_terms.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        yield first_rows
        return
    term_iterator = checked_terms.toLocalIterator()
    while batch := list(islice(term_iterator, batch_size)):
        yield batch
