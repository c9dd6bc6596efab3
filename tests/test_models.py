"""Tests for model accuracy on held-out postings and behaviour with insufficient training data."""

from datetime import date, timedelta

import pandas as pd
import pytest

from hirelake.functions.dates import utc_datetime
from hirelake.models import classifiers
from hirelake.models.clusters import technology_clusters
from hirelake.models.forecast import forecast_volume, posting_volume_forecast
from hirelake.models.pay import estimate_pay, salary_estimates
from hirelake.plans.silver import build_silver
from tests.comparing import rows, run_sql, values
from tests.datasets import START, make_capture, captures, table


@pytest.fixture(scope="module")
def larger_data(data_root):
    return str(data_root / "sf0.1")


def held_out(predictions, data_dir, label_col):
    """Assert that splits follow each posting's latest review, then return the labelled test rows."""
    reviews = pd.read_parquet(f"{data_dir}/posting_reviews.parquet").dropna(
        subset=["portal_job_id", label_col]
    )
    latest = reviews.sort_values(["reviewed_at", "review_id"]).drop_duplicates(
        "portal_job_id", keep="last"
    )
    joined = predictions.toPandas().merge(
        latest, "left", left_on="external_job_id", right_on="portal_job_id"
    )
    assert (
        (joined.data_split == "train")
        == (joined.reviewed_at < classifiers.REVIEW_CUTOFF)
    ).all()
    assert ((joined.data_split == "unlabelled") == joined.reviewed_at.isna()).all()
    return joined[joined.data_split == "test"].rename(columns={label_col: "label"})


def test_language_classifier_meets_letter_count_baseline(spark, sample_data):
    test = held_out(
        classifiers.language_classifier(spark, sample_data),
        sample_data,
        "language_label",
    )
    baseline = (
        run_sql("main_captures", sample_data).to_pandas().query("precedence == 1")
    )
    test = test.merge(baseline, on="external_job_id")
    assert (test.predicted_language == test.label).mean() >= max(
        0.95, (test.language_guess == test.label).mean()
    )
    assert test.confidence.between(0, 1).all()


def test_role_classifier_meets_title_rule_baseline(spark, sample_data):
    test = held_out(
        classifiers.role_classifier(spark, sample_data), sample_data, "role_label"
    )
    assert (test.predicted_role == test.label).mean() >= max(
        0.85, (test.rule_result == test.label).mean()
    )


def test_role_classifier_uses_description_when_titles_are_identical_or_missing(spark):
    duties = {
        "data_engineer": "build pipelines and warehouses for streams",
        "irrelevant": "cook soups or stews daily",
    }
    labelled = [
        (f"{role}{i}", "Specialist", role) for role in duties for i in range(10)
    ]
    unlabelled = [
        (f"{title}/{role}", title, role)
        for role in duties
        for title in ("Specialist", " ", None)
    ]
    postings = captures(
        spark,
        *(
            make_capture(key, title=title, description=duties[role])
            for key, title, role in labelled + unlabelled
        ),
    )
    reviews = [
        {"review_id": 1, "portal_job_id": key, "role_label": role, "reviewed_at": START}
        for key, _, role in labelled
    ]
    predictions = classifiers.predict_roles(
        postings, table(spark, "posting_reviews", reviews), classifiers.REVIEW_CUTOFF
    )
    assert dict(rows(predictions, "external_job_id", "predicted_role")) == {
        key: role for key, _, role in labelled + unlabelled
    }


def test_pay_estimates_reflect_employer_at_high_cardinality(spark):
    def make_posting(key):
        amount = 800 if key % 2 else 400
        return make_capture(
            str(key),
            company=f"Firm {key % 1500}",
            description=f"DKK {amount}k-{amount}k",
        )

    silver = build_silver(captures(spark, *map(make_posting, range(3000))))
    estimates = estimate_pay(
        silver, table(spark, "exchange_rates", []), date(2026, 6, 1)
    ).toPandas()
    is_high_pay = estimates.disclosed_dkk == 800_000
    assert (
        estimates.estimated_dkk[is_high_pay].min()
        > estimates.estimated_dkk[~is_high_pay].max()
    )


def test_pay_classifier_ranks_salaries_above_other_amounts(spark, larger_data):
    test = held_out(
        classifiers.pay_range_classifier(spark, larger_data), larger_data, "states_pay"
    )
    is_pay = test.label.astype(bool)
    margins = (
        test.pay_probability[is_pay].to_numpy()[:, None]
        - test.pay_probability[~is_pay].to_numpy()
    )
    assert (margins > 0).mean() + (margins == 0).mean() / 2 >= 0.85
    assert (test.is_pay == (test.pay_probability >= 0.5)).all()


def test_pay_estimates_outperform_mean_baseline(spark, larger_data):
    estimates = salary_estimates(spark, larger_data).toPandas()
    train = estimates[estimates.data_split == "train"]
    test = estimates[estimates.data_split == "test"]
    mae = (test.estimated_dkk - test.disclosed_dkk).abs().mean()
    assert mae <= 0.75 * (train.disclosed_dkk.mean() - test.disclosed_dkk).abs().mean()
    assert estimates.estimated_dkk.between(200_000, 3_000_000).all()


def test_forecast_error_is_within_tolerance_of_baseline(spark, larger_data):
    forecast = posting_volume_forecast(spark, larger_data).toPandas()
    model_error, baseline_error = (
        forecast[["forecast_count", "baseline_count"]]
        .sub(forecast.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert len(forecast) == 24 and model_error <= 1.25 * baseline_error


def test_forecast_follows_trend_without_holdout_leakage(spark):
    monday = date(2026, 1, 5)

    def run_forecast(weekly_counts):
        days = [
            monday + timedelta(weeks=week, days=6)
            for week, n in enumerate(weekly_counts)
            for _ in range(n)
        ]
        bronze = captures(
            spark,
            *(
                make_capture(str(key), date=f"{day:%d %B %Y}")
                for key, day in enumerate(days)
            ),
        )
        (row,) = (
            forecast_volume(build_silver(bronze), monday, 9, 1)
            .where("job_category = 'data_engineer'")
            .collect()
        )
        return row

    low_volume = run_forecast([*range(9), 0])
    high_volume = run_forecast([*range(9), 50])
    assert (
        low_volume.actual_count,
        high_volume.actual_count,
        low_volume.baseline_count,
    ) == (0, 50, 4.5)
    assert (
        low_volume.forecast_count
        == high_volume.forecast_count
        > low_volume.baseline_count
    )


@pytest.mark.parametrize(
    ("trained", "predicted"),
    [([], None), (["danish"], "danish"), (["danish", ""] * 2, "danish")],
)
def test_only_training_labels_are_predicted(spark, trained, predicted):
    texts = dict(zip("0123", ["ord " * 30, "word " * 30] * 2, strict=True))
    texts |= {"held out": "ord " * 30, "no words": "?" * 100, "short": "ord"}
    postings = captures(
        spark, *(make_capture(key, description=text) for key, text in texts.items())
    )
    train_labels = [
        (str(key), label, utc_datetime(2026, 1, 1)) for key, label in enumerate(trained)
    ]
    reviews = [
        {
            "review_id": i,
            "portal_job_id": key,
            "language_label": label,
            "reviewed_at": reviewed_at,
        }
        for i, (key, label, reviewed_at) in enumerate(
            [*train_labels, ("held out", "swedish", classifiers.REVIEW_CUTOFF)]
        )
    ]
    predictions = classifiers.predict_languages(
        postings, table(spark, "posting_reviews", reviews), classifiers.REVIEW_CUTOFF
    )
    assert values(predictions, "external_job_id") == [*"0123", "held out", "no words"]
    assert values(predictions.where("data_split = 'test'"), "predicted_language") == [
        predicted
    ]
