"""Feature extraction from postings for linear models."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    lit,
    pmod,
    transform,
    xxhash64,
)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Feature hashing maps every token to one of these buckets, which bounds model size regardless of vocabulary size.
NUM_HASH_BUCKETS = 2**20

# Added to every example so that at least one bucket is always populated.
_BIAS_TOKEN = "*"


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens to distinguish them from identical tokens from other sources."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))


def hash_tokens(*token_arrays: Column) -> Column:
    """Return the hash buckets of all non-null tokens, including the bias token."""
    tokens = array_compact(
        flatten(array_compact(array(array(lit(_BIAS_TOKEN)), *token_arrays)))
    )
    return transform(
        tokens,
        lambda token: pmod(xxhash64(token), lit(NUM_HASH_BUCKETS)).cast("string"),
    )


def filter_training_split(examples: DataFrame) -> DataFrame:
    return examples.filter(col("data_split") == TRAIN)


def with_features(examples: DataFrame, buckets_col: str) -> DataFrame:
    """Add a ``features`` count vector built from ``buckets_col``, with one dimension per bucket seen in training."""
    vectorizer = CountVectorizer(
        inputCol=buckets_col, outputCol="features", vocabSize=NUM_HASH_BUCKETS
    )
    return vectorizer.fit(filter_training_split(examples)).transform(examples)
