"""Language, role and pay classifiers trained on human review labels.

Naive Bayes models are trained in a single pass on the postings reviewed before a cutoff. Postings reviewed
later are held out and marked ``test``, so a model's accuracy can be computed from its output.
The probabilities rank postings well but are uncalibrated: they lie closer to 0 and 1 than the true probabilities.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    get,
    isnull,
    length,
    lit,
    reverse,
    size,
    transform,
    when,
    zip_with,
)

from hirelake.functions.dates import utc_datetime
from hirelake.functions.salary import RANGE_PATTERNS, range_pattern
from hirelake.functions.text import words
from hirelake.functions.titles import rule_result
from hirelake.models.features import (
    TEST,
    TRAIN,
    UNLABELLED,
    prefix_tokens,
    hash_tokens,
    filter_training_split,
    with_features,
)
from hirelake.operators.rows import with_pushdown_barrier
from hirelake.plans.marts import build_salaries
from hirelake.plans.reviews import latest_labels
from hirelake.plans.silver import latest_captures, read_silver
from hirelake.sources.dataset import read_captures, read_table
from hirelake.sources.scratch import materialize

REVIEW_CUTOFF = utc_datetime(2026, 6, 1)

# Minimum description length for reliable language detection.
MIN_LANGUAGE_LENGTH = 100

# Number of context words on each side of a monetary range, used to infer what the amount refers to.
CONTEXT_WORDS = 5

# Weight of the description relative to the title. It is low because its many words are highly redundant.
DESCRIPTION_WEIGHT = 0.1


def predict_languages(
    postings: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    eligible_postings = postings.filter(length("description") >= MIN_LANGUAGE_LENGTH)
    examples = _build_labelled_examples(
        eligible_postings, reviews, "language_label", cutoff
    )
    predictions = _classify(examples, [(words(col("description")), lit(1))])
    return predictions.withColumnRenamed("predicted", "predicted_language")


def predict_roles(
    postings: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict roles by combining a model on title words and the rule-based result with a model on description words.

    Postings without a title use only the description model.
    """
    title = coalesce("title", lit(""))
    has_title = size(words(title)) > 0
    examples = _build_labelled_examples(
        postings, reviews, "role_label", cutoff
    ).withColumn("rule_result", rule_result(title))
    feature_groups = [
        (
            concat(prefix_tokens("rule", array("rule_result")), words(title)),
            has_title.cast("int"),
        ),
        (words(col("description")), when(has_title, DESCRIPTION_WEIGHT).otherwise(1)),
    ]
    return _classify(examples, feature_groups, ["rule_result"]).withColumnRenamed(
        "predicted", "predicted_role"
    )


def predict_pay(salaries: DataFrame, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict whether a posting states pay from the words around every range in its description, not just the first."""
    range_regex = "|".join(map(range_pattern, RANGE_PATTERNS))
    examples = _build_labelled_examples(salaries, reviews, "states_pay", cutoff)
    examples = with_pushdown_barrier(
        examples, "between", transform(F.split("description", range_regex), words)
    )
    num_ranges = size("between") - 1
    left_context = transform(
        F.slice("between", 1, num_ranges),
        lambda segment: F.slice(reverse(segment), 1, CONTEXT_WORDS),
    )
    right_context = transform(
        F.slice("between", 2, num_ranges),
        lambda segment: F.slice(segment, 1, CONTEXT_WORDS),
    )
    tokens = concat(
        prefix_tokens("before", flatten(left_context)),
        prefix_tokens("after", flatten(right_context)),
    )

    predictions = _classify(
        examples, [(tokens, lit(1))], ["salary_range_raw"], min_labels=2
    )
    probability = when(col("predicted") == "true", col("confidence")).otherwise(
        1 - col("confidence")
    )
    return predictions.select(
        "external_job_id",
        "salary_range_raw",
        "data_split",
        probability.alias("pay_probability"),
        (probability >= 0.5).alias("is_pay"),
    )


def _build_labelled_examples(
    postings: DataFrame, reviews: DataFrame, label_col: str, cutoff: datetime
) -> DataFrame:
    split = (
        when(isnull("label"), UNLABELLED)
        .when(col("reviewed_at") < cutoff, TRAIN)
        .otherwise(TEST)
    )
    examples = postings.join(
        latest_labels(reviews, label_col), "external_job_id", "left"
    )
    return examples.withColumns(
        {"data_split": split, "label": col("label").cast("string")}
    )


def _classify(
    examples: DataFrame,
    feature_groups: Sequence[tuple[Column, Column]],
    extra_cols: Sequence[str] = (),
    min_labels: int = 1,
) -> DataFrame:
    """Return each example's ``predicted`` label and ``confidence``, or nulls if training has too few distinct labels.

    Each feature group is a token array and a weight. One model is fitted per group, and their weighted
    log-likelihoods are added to the class log priors.
    """
    columns = ["external_job_id", "data_split", *extra_cols]
    feature_cols = {}
    for group_index, (tokens, weight) in enumerate(feature_groups):
        feature_cols |= {
            f"slots_{group_index}": hash_tokens(array_distinct(tokens)),
            f"weight_{group_index}": weight,
        }
    dataset = materialize(
        examples.withColumns(feature_cols).select(*columns, "label", *feature_cols),
        "examples",
    )
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(
        filter_training_split(dataset)
    )
    labels = indexer.labels
    if len(labels) < min_labels:
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")
    elif len(labels) == 1:
        predicted = lit(labels[0])
        confidence = lit(1.0)
    else:
        for group_index in range(len(feature_groups)):
            dataset = _add_model_scores(dataset, indexer, group_index)
        max_score = array_max("scores")
        predicted = get(
            lit(labels), array_position("scores", max_score).cast("int") - 1
        )
        confidence = 1 / aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
    return dataset.select(
        *columns, predicted.alias("predicted"), confidence.alias("confidence")
    )


def _add_model_scores(
    examples: DataFrame, indexer: StringIndexerModel, group_index: int
) -> DataFrame:
    """Fit a model on one feature group and add its weighted log-likelihoods to the per-label ``scores``."""
    vectorized = with_features(examples, f"slots_{group_index}")
    estimator = NaiveBayes(
        labelCol="label_index", smoothing=0.1, predictionCol="", probabilityCol=""
    )
    model = estimator.fit(indexer.transform(filter_training_split(vectorized)))
    log_priors = lit(model.pi.toArray().tolist())
    weight = col(f"weight_{group_index}")
    log_likelihoods = zip_with(
        vector_to_array(col("rawPrediction")),
        log_priors,
        lambda joint, prior: weight * (joint - prior),
    )
    scores = zip_with(
        col("scores") if group_index else log_priors,
        log_likelihoods,
        lambda score, delta: score + delta,
    )
    return (
        model.transform(vectorized)
        .withColumn("scores", scores)
        .drop("features", "rawPrediction")
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_reviews")


def language_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Predict each posting's language from its words.

    The letter-count heuristic misses short Danish texts and misclassifies Swedish as English.
    """
    return predict_languages(
        latest_captures(read_captures(spark, data_dir)),
        _read_reviews(spark, data_dir),
        cutoff,
    )


def role_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Predict each posting's role to recover relevant jobs that the title rules drop or classify as ``other``."""
    return predict_roles(
        latest_captures(read_captures(spark, data_dir)),
        _read_reviews(spark, data_dir),
        cutoff,
    )


def pay_range_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Predict whether each posting in the salary mart states pay or only turnover, budgets or grants."""
    return predict_pay(
        build_salaries(read_silver(spark, data_dir)),
        _read_reviews(spark, data_dir),
        cutoff,
    )
