"""Registry of jobs that run on a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelake.models import classifiers, clusters, forecast, pay
from hirelake.plans import (
    answers,
    dictionary,
    distinct_jobs,
    employers,
    estimates,
    history,
    incremental,
    marts,
    matching,
    monitoring,
    quality,
    questions,
    refresh,
    reviews,
    salaries,
    search,
    seekers,
    silver,
    snapshots,
    staging,
    technologies,
    versions,
)
from hirelake.streaming import activity, alerts, archive, tables

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        staging.source_contract_check,
        snapshots.pending_snapshots,
        staging.snapshot_upload,
        snapshots.snapshot_listing,
        archive.landing_schema_inference,
        archive.bronze_ingest,
        archive.second_source_ingest,
        archive.incremental_ingest,
        archive.schema_evolution_ingest,
        archive.ingest_with_quarantine,
    ),
    "Silver and the marts": (
        refresh.daily_refresh,
        refresh.queued_refreshes,
        refresh.catalog_publish,
        silver.latest_capture,
        silver.clean_postings,
        silver.union_sources,
        marts.evaluation_feed,
        marts.salary_postings,
        marts.posting_technologies,
        marts.employer_trends,
        incremental.silver_upsert,
        incremental.trends_merge,
    ),
    "Questions": (
        questions.top_employers_last_month,
        questions.employer_ranking,
        questions.postings_with_terms,
        questions.postings_since,
        questions.latest_postings,
        search.posting_search,
        answers.natural_language_questions,
        answers.question_benchmark,
    ),
    "Quality and monitoring": (
        quality.quality_gate,
        quality.raw_quality_checks,
        quality.layer_counts,
        monitoring.source_freshness,
        monitoring.staleness_gaps,
        monitoring.quality_drift,
        monitoring.distribution_drift,
        estimates.approx_distinct_postings,
        estimates.approx_capture_lag,
        estimates.approx_dominant_values,
    ),
    "Tuning the rules and the dictionary": (
        reviews.title_review,
        reviews.origin_review,
        reviews.salary_review,
        reviews.language_calibration,
        reviews.title_rule_accuracy,
        dictionary.dictionary_load,
        dictionary.dictionary_change_impact,
        dictionary.term_candidates,
    ),
    "History": (
        versions.posting_history,
        history.posting_lifetimes,
        history.open_postings_daily,
        history.listing_survival,
        history.lost_descriptions,
        history.late_snapshot_audit,
        history.feed_backfill,
        history.poll_missed_postings,
    ),
    "One job under several ids": (
        matching.reposted_jobs,
        matching.cross_source_matches,
        matching.second_source_coverage,
        matching.duplicate_job_groups,
        matching.reworded_posting_pairs,
        distinct_jobs.top_employers_by_jobs,
        distinct_jobs.board_exclusivity,
    ),
    "Technologies": (
        technologies.term_frequency,
        technologies.technology_trends,
        technologies.category_top_technologies,
        technologies.emerging_technologies,
        technologies.technology_pairs,
        technologies.frequent_technology_stacks,
        seekers.skill_match_shortlist,
        seekers.skills_to_learn,
    ),
    "Employers and pay": (
        employers.employer_profiles,
        employers.employer_momentum,
        employers.employer_name_groups,
        employers.market_cube,
        salaries.salary_normalization,
        salaries.salary_bands,
        salaries.technology_pay_premium,
    ),
    "Streams": (
        tables.stream_clean_postings,
        tables.stream_employer_trends,
        alerts.stream_technology_alerts,
        alerts.stream_cross_source_pairs,
        activity.stream_ingest_monitor,
        activity.stream_listing_spells,
    ),
    "Models": (
        classifiers.language_classifier,
        classifiers.role_classifier,
        classifiers.pay_range_classifier,
        pay.salary_estimates,
        clusters.technology_clusters,
        forecast.posting_volume_forecast,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def parameters(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the session and the dataset directory."""
    return {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }


def describe_job(job: Job) -> str:
    """Format a job's docstring and parameter defaults as help text."""
    lines = [
        f"  {name}={_format_param_value(default)}"
        for name, default in parameters(job).items()
    ]
    return "\n".join(
        [
            inspect.getdoc(job),
            *(["", "Parameters and their defaults:", *lines] if lines else []),
        ]
    )


def format_job_list() -> str:
    return "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__:28}{get_job_summary(job)}" for job in topic_jobs),
            ]
        )
        for topic, topic_jobs in JOBS_BY_TOPIC.items()
    )


def _format_param_value(value: object) -> str:
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)
