"""Pay estimation for postings with no disclosed pay, trained on postings that disclose it."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from hirelake.functions.text import employer_base, normalize_text, words
from hirelake.functions.titles import normalize_seniority
from hirelake.models.features import (
    TEST,
    TRAIN,
    UNLABELLED,
    prefix_tokens,
    hash_tokens,
    filter_training_split,
    with_features,
)
from hirelake.plans.marts import with_salary_range
from hirelake.plans.salaries import YEARLY_PAY_BOUNDS, convert_to_dkk, yearly_pay
from hirelake.plans.silver import read_silver
from hirelake.sources.dataset import read_table
from hirelake.sources.scratch import materialize

# Up to this many features, the normal equations reach the same fit faster. Their size is quadratic in the feature count.
MAX_DIRECT_SOLVER_FEATURES = 1024

# The ridge penalty does not grow with the training set, so it shrinks rare tokens but barely affects common ones.
RIDGE_PENALTY = 3

# Category and seniority are the strongest predictors of pay. Repeating their tokens reduces their shrinkage.
MAIN_TOKEN_COUNT = 4

# Some ranges are budgets rather than pay. Postings with a log-pay residual above this are downweighted on refit.
HUBER_DELTA = 0.08
IRLS_ITERATIONS = 2


def estimate_pay(silver: DataFrame, rates: DataFrame, cutoff: date) -> DataFrame:
    """Estimate pay by robust ridge regression of log pay on title words, category, seniority, location and employer.

    The description is excluded to avoid target leakage, since pay is parsed from it. Postings published on or after
    ``cutoff`` are held out.
    """
    pay = col("disclosed_dkk")
    split = (
        when(pay.isNull(), UNLABELLED)
        .when(col("posted_date") >= cutoff, TEST)
        .otherwise(TRAIN)
    )
    postings = convert_to_dkk(with_salary_range(silver), rates).withColumn(
        "disclosed_dkk", yearly_pay()
    )
    columns = ["external_job_id", "data_split", "disclosed_dkk"]
    buckets = hash_tokens(
        array_distinct(words(col("title"))),
        prefix_tokens("category", array_repeat("job_category", MAIN_TOKEN_COUNT)),
        prefix_tokens(
            "seniority",
            array_repeat(normalize_seniority(col("seniority_raw")), MAIN_TOKEN_COUNT),
        ),
        prefix_tokens("place", array(normalize_text(col("location")))),
        prefix_tokens("employer", array(employer_base(col("employer")))),
    )
    examples = postings.withColumn("data_split", split).select(
        *columns, buckets.alias("slots")
    )
    examples = materialize(examples, "examples").withColumn("label", log(pay))

    train_count = filter_training_split(examples).count()
    if not train_count:
        return examples.select(
            *columns, lit(None).cast("double").alias("estimated_dkk")
        )
    vectorized = with_features(examples, "slots")
    model = _fit_huber_regression(
        materialize(
            filter_training_split(vectorized).select("features", "label"), "training"
        ),
        train_count,
    )
    min_pay, max_pay = map(lit, YEARLY_PAY_BOUNDS)
    estimate = least(greatest(exp("prediction"), min_pay), max_pay)
    return model.transform(vectorized).select(*columns, estimate.alias("estimated_dkk"))


def _fit_huber_regression(
    train_df: DataFrame, train_count: int
) -> LinearRegressionModel:
    """Fit a Huber regression by iteratively reweighted least squares, in far fewer passes than gradient descent."""
    solver = (
        "normal"
        if train_df.first().features.size <= MAX_DIRECT_SOLVER_FEATURES
        else "l-bfgs"
    )
    estimator = LinearRegression(
        regParam=RIDGE_PENALTY / train_count,
        standardization=False,
        solver=solver,
        weightCol="weight",
    )
    model = estimator.fit(train_df.withColumn("weight", lit(1.0)))
    clamped_residual = greatest(
        F.abs(col("label") - col("prediction")), lit(HUBER_DELTA)
    )
    for _ in range(IRLS_ITERATIONS):
        weighted_df = model.transform(train_df).withColumn(
            "weight", HUBER_DELTA / clamped_residual
        )
        model = estimator.fit(weighted_df.drop("prediction"))
    return model


def salary_estimates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 6, 1)
) -> DataFrame:
    """Estimate yearly pay in DKK for every relevant posting, alongside the disclosed pay where available."""
    return estimate_pay(
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "exchange_rates"),
        cutoff,
    )
