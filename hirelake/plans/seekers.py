"""Recommendations based on a job seeker's skills. ``tagged`` is Silver or the feed with a tags column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    asc,
    col,
    desc,
    desc_nulls_last,
    get,
    lit,
    size,
)

from hirelake.functions.language import ENGLISH
from hirelake.operators.ranking import top_per_key
from hirelake.operators.rows import literal_rows, string_array
from hirelake.plans.marts import TAGS, read_tagged
from hirelake.sources.dataset import read_terms
from hirelake.sources.scratch import materialize


def shortlist_postings(tagged: DataFrame, skills: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` English postings per category, ranked by most matched skills, then fewest missing."""
    skill_matches = tagged.filter(col("language_guess") == ENGLISH).withColumns(
        {
            "matched_terms": array_intersect(TAGS, string_array(skills)),
            "missing_terms": array_except(TAGS, string_array(skills)),
        }
    )
    sort_order = [
        size("matched_terms").desc(),
        size("missing_terms").asc(),
        desc_nulls_last("posted_date"),
        asc("external_job_id"),
    ]
    top_matches = top_per_key(
        skill_matches.filter(size("matched_terms") > 0), ["job_category"], sort_order, k
    )
    detail_cols = [
        "external_job_id",
        "title",
        "employer",
        "posted_date",
        "matched_terms",
        "missing_terms",
    ]
    return top_matches.select("job_category", "position", *detail_cols)


def plan_learning(
    tagged: DataFrame, terms: DataFrame, known: Sequence[str], steps: int
) -> DataFrame:
    """Greedily pick the term that covers the most new postings at each step. A covered posting has no unknown terms.

    Postings are pre-aggregated by their set of missing terms. Each step runs one aggregation over those sets
    and collects only the top row to the driver.
    """
    requirements = tagged.filter(size(TAGS) > 0).select(TAGS, lit(1).alias("postings"))
    # Add a zero-count row per term so that a term can still be chosen when none increases coverage.
    fallback_terms = terms.select(array("canonical_term"), lit(0))
    gaps = requirements.union(fallback_terms).select(
        array_except(TAGS, string_array(known)).alias("missing"), "postings"
    )
    gap_counts = (
        gaps.filter(size("missing") <= steps)
        .groupBy("missing")
        .agg(F.sum("postings").alias("postings"))
    )
    gap_counts = materialize(gap_counts, "skill-gaps")

    total_covered = (
        gap_counts.filter(size("missing") == 0).agg(F.sum("postings")).first()[0] or 0
    )
    plan = []
    for step_no in range(1, steps + 1):
        missing = array_except(
            "missing", string_array(step["canonical_term"] for step in plan)
        )
        by_term = gap_counts.filter(size(missing) == 1).groupBy(
            get(missing, 0).alias("canonical_term")
        )
        ranked = by_term.agg(F.sum("postings").alias("newly_covered")).orderBy(
            desc("newly_covered"), "canonical_term"
        )
        if (top_row := ranked.first()) is None:
            break
        total_covered += top_row.newly_covered
        plan.append(
            {"step_no": step_no, **top_row.asDict(), "total_covered": total_covered}
        )
    schema = (
        "step_no int, canonical_term string, newly_covered bigint, total_covered bigint"
    )
    return literal_rows(tagged.sparkSession, plan, schema)


def skill_match_shortlist(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = ("python", "databricks", "tarnql", "emberjet", "nimbrava"),
    k: int = 20,
) -> DataFrame:
    """Return the postings in each category that best match a job seeker's skills, with the missing skills."""
    return shortlist_postings(read_tagged(spark, data_dir), skills, k)


def skills_to_learn(
    spark: SparkSession,
    data_dir: str,
    known: Sequence[str] = ("python", "tarnql"),
    steps: int = 10,
) -> DataFrame:
    """Recommend technologies to learn next, in the order that covers the most new postings at each step.

    A posting is covered once the job seeker knows every technology that it mentions.
    """
    return plan_learning(
        read_tagged(spark, data_dir), read_terms(spark, data_dir), known, steps
    )
