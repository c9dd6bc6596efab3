"""Full-text search of the feed, for words that the technology dictionary does not cover."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from hirelake.functions.text import words
from hirelake.operators.ranking import top_per_key
from hirelake.operators.rows import string_array
from hirelake.plans.silver import read_silver
from hirelake.sources.scratch import materialize

# Standard Okapi BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_DISCOUNT = 1.2, 0.75

EXAMPLE_SEARCHES = (
    "Floewright streaming feeds",
    "churn forecasts with Python",
    "Høreapparater fjernvarme",
)


def search_postings(feed: DataFrame, searches: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` postings for each of one or more queries, by BM25 score over title and description.

    Documents are scanned once for all queries. Their text is reduced to a token count and the matching tokens.
    """
    queries = feed.sparkSession.range(1, numPartitions=1).select(
        explode(string_array(searches)).alias("text")
    )
    tokens_by_query = dict(
        queries.select("text", sort_array(array_distinct(words(col("text"))))).collect()
    )
    vocabulary = sorted(
        {token for tokens in tokens_by_query.values() for token in tokens}
    )
    detail_cols = ["external_job_id", "title", "employer"]
    tokenized = feed.select(
        *detail_cols, words(concat_ws(" ", "title", "description")).alias("words")
    )
    matched_tokens = F.filter("words", lambda token: token.isin(vocabulary)).alias(
        "hits"
    )
    postings = materialize(
        tokenized.select(*detail_cols, size("words").alias("length"), matched_tokens),
        "search-hits",
    )
    doc_freq_exprs = (count_if(array_contains("hits", token)) for token in vocabulary)
    doc_count, mean_length, *doc_freqs = postings.agg(
        count("*"), avg("length"), *doc_freq_exprs
    ).first()
    idf = {
        token: math.log(1 + (doc_count - freq + 0.5) / (freq + 0.5))
        for token, freq in zip(vocabulary, doc_freqs)
    }
    length_norm = SATURATION * (
        1 - LENGTH_DISCOUNT + LENGTH_DISCOUNT * col("length") / (mean_length or 1)
    )

    def score_token(token: str) -> Column:
        term_freq = size("hits") - size(array_remove("hits", token))
        return idf[token] * (SATURATION + 1) * term_freq / (term_freq + length_norm)

    scores = (
        struct(
            lit(query).alias("search_text"),
            sum(map(score_token, tokens), lit(0.0)).alias("score"),
        )
        for query, tokens in tokens_by_query.items()
    )
    scored = (
        postings.filter(size("hits") > 0)
        .select(*detail_cols, inline(array(*scores)))
        .filter("score > 0")
    )
    top_matches = top_per_key(
        scored, ["search_text"], [F.round("score", 9).desc(), col("external_job_id")], k
    )
    return top_matches.select("search_text", "position", *detail_cols, "score")


def posting_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
    k: int = 20,
) -> DataFrame:
    """Run a full-text search over postings, for words that the dictionary does not cover.

    Matching ignores case and word order, and there is no stemming. Rare words and short postings score higher.
    """
    return search_postings(read_silver(spark, data_dir), searches, k)
