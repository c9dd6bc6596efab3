"""Technology dictionary maintenance: loading a new version, analyzing its impact and suggesting new terms."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
)

from hirelake.operators.tagging import with_matching_terms
from hirelake.plans.data_tests import DataTestError
from hirelake.plans.marts import TAGS, publish, with_tags
from hirelake.plans.silver import read_silver
from hirelake.plans.technologies import RECENT, split_by_period
from hirelake.sources.dataset import read_table, read_terms
from hirelake.sources.dictionary import OK, check_lines, select_valid_terms
from hirelake.sources.scratch import materialize, scratch_path

logger = logging.getLogger(__name__)

# Captures words of three or more characters that start with a letter. Words that start with a digit are
# consumed but not captured, so that matching does not resume mid-word.
_CANDIDATE_WORD = r"(\p{javaLetter}\p{javaLetterOrDigit}{2,})|\p{javaLetterOrDigit}+"


def load_dictionary(
    lines: DataFrame, output_dir: str, strict: bool = True
) -> DataFrame:
    """Validate dictionary lines, publish the valid ones as ``technology_terms`` and return the validation report.

    Any invalid line counts as a load failure. In ``strict`` mode this raises ``DataTestError`` before anything is
    published, so that a typo cannot drop a term. Otherwise the failure is only logged.
    """
    report = materialize(check_lines(lines), "dictionary-report")
    errors = (
        report.filter(col("status") != OK)
        .groupBy("status")
        .agg(F.count("*"), F.min("line_no"))
        .collect()
    )
    if errors:
        summary = ", ".join(
            f"{count} {status} (first on line {first_line})"
            for status, count, first_line in sorted(errors)
        )
        if strict:
            raise DataTestError(f"The dictionary load has failed: {summary}")
        logger.warning("The dictionary load has failed: %s", summary)
    publish("technology_terms", select_valid_terms(report), output_dir)
    return report


def compare_dictionaries(
    silver: DataFrame, old_terms: DataFrame, new_terms: DataFrame
) -> DataFrame:
    """Return the postings whose tags differ between two dictionary versions.

    Terms are prefixed with a version marker and both versions are applied together, so each text is tokenized
    once and shared patterns are evaluated once.
    """

    def prefix_terms(terms: DataFrame, prefix: str) -> DataFrame:
        return terms.select(
            concat(lit(prefix), "canonical_term").alias("canonical_term"),
            "match_pattern",
        )

    def extract_tags(prefix: str) -> Column:
        return transform(
            F.filter(TAGS, lambda tag: tag.startswith(prefix)),
            lambda tag: substr(tag, lit(2)),
        )

    old_tags = extract_tags("-")
    new_tags = extract_tags("+")
    changed = with_tags(
        silver, prefix_terms(old_terms, "-").union(prefix_terms(new_terms, "+"))
    ).filter(old_tags != new_tags)
    return changed.select(
        "external_job_id",
        array_except(new_tags, old_tags).alias("added_terms"),
        array_except(old_tags, new_tags).alias("removed_terms"),
        new_tags.alias("new_terms"),
    )


def suggest_terms(
    silver: DataFrame,
    terms: DataFrame,
    recent: Sequence[date],
    min_postings: int = 5,
    min_growth: int = 2,
) -> DataFrame:
    """Return words that match no pattern and whose share of postings grew by a factor of at least ``min_growth``."""
    postings = split_by_period(silver.filter("description IS NOT NULL"), recent)
    is_recent = col("is_recent")
    words = array_distinct(
        regexp_extract_all(lower("description"), lit(_CANDIDATE_WORD), 1)
    )
    count_exprs = [
        count_if(is_recent).alias("recent_count"),
        count_if(~is_recent).alias("earlier_count"),
    ]
    frequent_words = (
        postings.select(explode(words).alias("word"), is_recent)
        .filter("word <> ''")
        .groupBy("word")
        .agg(*count_exprs)
        .filter(col("recent_count") >= min_postings)
        .withColumn("total", postings.agg(struct(*count_exprs)).scalar())
    )

    def smooth_count(count_col: str) -> Column:
        return (col(count_col) + 1).cast("decimal(18, 0)")

    recent_scaled = smooth_count("recent_count") * smooth_count("total.earlier_count")
    earlier_scaled = smooth_count("earlier_count") * smooth_count("total.recent_count")
    trending_words = frequent_words.filter(
        recent_scaled >= earlier_scaled * min_growth
    ).withColumn("growth", recent_scaled.cast("double") / earlier_scaled.cast("double"))
    unmatched_words = with_matching_terms(
        trending_words, col("word"), terms, "terms"
    ).filter(size("terms") == 0)
    return unmatched_words.select("word", "recent_count", "earlier_count", "growth")


def dictionary_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the next dictionary version and return the validation status of each line.

    Only lines with status ``ok`` are published. Lines are rejected if they are malformed or have a missing field,
    a duplicate term or an invalid pattern.
    """
    lines = read_table(spark, data_dir, "dictionary_lines")
    return load_dictionary(
        lines, output_dir or scratch_path(spark, "dictionary"), strict=False
    )


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags that each posting would gain or lose under the next dictionary version.

    Returns one row per affected posting, for review before the version is rolled out. Terms on invalid lines are
    treated as removed.
    """
    new_terms = select_valid_terms(
        check_lines(read_table(spark, data_dir, "dictionary_lines"))
    )
    return compare_dictionaries(
        read_silver(spark, data_dir), read_terms(spark, data_dir), new_terms
    )


def term_candidates(
    spark: SparkSession, data_dir: str, recent: Sequence[date] = RECENT
) -> DataFrame:
    """Suggest dictionary terms from words that are much more frequent in recent postings than in earlier ones.

    A word must appear in five or more recent postings, have at least doubled its share and match no existing pattern.
    """
    return suggest_terms(
        read_silver(spark, data_dir), read_terms(spark, data_dir), recent
    )
