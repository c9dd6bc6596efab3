"""Natural-language question answering over Bronze, Silver and the marts.

No language model is used. Each question is parsed into a measure and filters, and every filter applies to every
measure. The answer's note lists the applied filters so that parsing mistakes are easy to spot.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    from_json,
    get,
    lit,
    lower,
    map_filter,
    map_values,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
)

from hirelake.functions.dates import month_start
from hirelake.operators.rows import string_array, union_all
from hirelake.plans.catalog import RELATION_NOTES, register
from hirelake.plans.marts import TAGS
from hirelake.plans.reading import (
    ParsedQuestion,
    UnsupportedQuestionError,
    parse_question,
)
from hirelake.plans.refresh import rebuild
from hirelake.plans.silver import POSTING_KEY, read_silver
from hirelake.sources.bronze import Bronze
from hirelake.sources.dataset import read_terms
from hirelake.sources.feeds import PORTAL
from hirelake.sources.scratch import scratch_path

ANSWERED = "answered"
TODAY = date(2026, 8, 30)

EXAMPLE_QUESTIONS = (
    "Who was hiring the most last month?",
    "Show the jobs that require both Python and Databricks.",
    "What are the 4 newest jobs?",
    "Which 5 tools are most requested of data engineers?",
    "Which data scientist jobs of June 2026 disclose a salary?",
    "How many postings are in Danish?",
    "How many raw captures and snapshots have been ingested?",
)

BENCHMARK_QUESTIONS = (
    "How many Python jobs are there?",
    "Which jobs mention Python or Databricks?",
    "Which Danish-language jobs do not mention Python?",
    "Which companies posted data engineer jobs mentioning Python in July?",
    "Top 5 employers in the last 3 months",
    "Which jobs mention Cobol?",
    "What is the average salary?",
)


@dataclass(frozen=True)
class Answer:
    """Result of a question. ``note`` lists the filters applied to ``rows``, or the reason for rejection."""

    status: str
    note: str
    rows: DataFrame | None = None


def answer_questions(
    questions: Sequence[str],
    relations: Mapping[str, DataFrame],
    terms: DataFrame,
    today: date,
) -> Iterator[Answer]:
    """Yield one answer per question. ``relations`` holds ``bronze``, Silver and the marts, keyed by name."""
    question_terms = terms.withColumn("question", explode(string_array(questions)))
    mention_regex = concat(
        "match_pattern", lit(r"|\b\Q"), lower("canonical_term"), lit(r"\E\b")
    )
    matches = explode(regexp_extract_all(lower("question"), mention_regex, 0))
    mentions = sorted(
        question_terms.select("question", matches, "canonical_term").collect()
    )
    for question in questions:
        term_by_mention = {
            mention.strip(): term
            for source_question, mention, term in mentions
            if source_question == question and mention.strip()
        }
        try:
            parsed = parse_question(question, term_by_mention, today)
        except UnsupportedQuestionError as error:
            yield Answer(error.status, str(error))
        else:
            yield (
                _answer_ingestion_question(relations["bronze"])
                if parsed.measure == "ingestion"
                else _answer_jobs_question(parsed, relations)
            )


def _answer_ingestion_question(bronze: DataFrame) -> Answer:
    totals = bronze.agg(
        count("*").alias("captures"),
        count_distinct("source_file").alias("snapshots"),
        F.max("file_modification_time").alias("latest_upload"),
    )
    return Answer(ANSWERED, f"Filters: none. {RELATION_NOTES['bronze']}", totals)


def _answer_jobs_question(
    parsed: ParsedQuestion, relations: Mapping[str, DataFrame]
) -> Answer:
    postings = relations["clean_postings"]
    caveats = []
    if parsed.with_pay:
        postings = relations["salary_postings"]
        caveats = [RELATION_NOTES["salary_postings"]]
    if parsed.terms or parsed.group == "technology":
        tags = relations["posting_technologies"].select(*POSTING_KEY, TAGS)
        postings = postings.join(tags, list(POSTING_KEY), "left").withColumn(
            TAGS, coalesce(TAGS, string_array([]))
        )
        caveats.append(RELATION_NOTES["posting_technologies"])
    filters = dict(_build_filters(parsed))
    for predicate in filters.values():
        postings = postings.filter(predicate)
    limit_notes = (
        [f"Only the first {parsed.limit} are given."]
        if parsed.limit is not None
        else []
    )
    note = " ".join(
        [f"Filters: {'; '.join(filters) or 'none'}.", *limit_notes, *caveats]
    )
    return Answer(ANSWERED, note, _apply_measure(postings, parsed))


def _build_filters(parsed: ParsedQuestion) -> Iterator[tuple[str, Column]]:
    """Yield a ``(description, predicate)`` pair for each filter in the question."""
    for match_mode, terms in parsed.terms:
        match_count = size(array_intersect(TAGS, string_array(terms)))
        predicate = {
            "all": match_count == len(set(terms)),
            "any": match_count > 0,
            "none": match_count == 0,
        }[match_mode]
        yield f"mentions {match_mode} of {', '.join(terms)}", predicate
    if parsed.categories:
        yield f"category {' or '.join(parsed.categories)}", col("job_category").isin(
            parsed.categories
        )
    if parsed.language:
        yield f"language {parsed.language}", col("language_guess") == parsed.language
    if parsed.period:
        first_day = parsed.period[0]
        last_day = parsed.period[1] - timedelta(days=1)
        yield f"published from {first_day} to {last_day}", col("posted_date").between(
            first_day, last_day
        )
    if parsed.with_pay:
        yield "discloses a money range", col("salary_range_raw").isNotNull()


def _apply_measure(postings: DataFrame, parsed: ParsedQuestion) -> DataFrame:
    if parsed.measure == "count":
        return postings.agg(count("*").alias("n"))
    if group_col := parsed.group:
        derived_cols = {
            "technology": explode(TAGS),
            "posted_month": month_start(col("posted_date")),
        }
        group_values = postings.select(
            derived_cols.get(group_col, col(group_col)).alias(group_col)
        )
        if parsed.measure == "count_of":
            return group_values.agg(count_distinct(group_col).alias("n"))
        ranked = (
            group_values.groupBy(group_col)
            .agg(count("*").alias("n"))
            .orderBy(desc("n"), asc_nulls_last(group_col))
        )
        return ranked if parsed.limit is None else ranked.limit(parsed.limit)
    optional_cols = [
        name for name in (TAGS, "salary_range_raw") if name in postings.columns
    ]
    posting_details = postings.select(
        "external_job_id", "title", "employer", "url", "posted_date", *optional_cols
    )
    if parsed.measure == "newest":
        return posting_details.orderBy(desc("posted_date"), "external_job_id").limit(
            parsed.limit
        )
    return posting_details


def _answer_from_dataset(
    spark: SparkSession, data_dir: str, questions: Sequence[str], today: date
) -> Iterator[Answer]:
    terms = read_terms(spark, data_dir)
    marts = rebuild(read_silver(spark, data_dir), terms, scratch_path(spark, "marts"))
    relations = {"bronze": Bronze(spark, data_dir, PORTAL).read_typed(), **marts}
    register(relations)
    return answer_questions(questions, relations, terms, today)


def natural_language_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = EXAMPLE_QUESTIONS,
    today: date = TODAY,
) -> DataFrame:
    """Answer natural-language questions with all of their filters applied, or reject them with a reason.

    Returns one row per result row, serialized as JSON, with a ``note`` listing the filters. A rejected question yields
    one row with its ``status``, the reason and a null answer. The relations remain registered as session views.
    """

    def format_answer(question_no: int, answer: Answer) -> DataFrame:
        row_json = to_json(
            struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        return (
            spark.range(1, numPartitions=1) if answer.rows is None else answer.rows
        ).select(
            lit(question_no).alias("question_no"),
            lit(questions[question_no - 1]).alias("question"),
            lit(answer.status).alias("status"),
            lit(answer.note).alias("note"),
            when(lit(answer.status == ANSWERED), row_json).alias("answer"),
        )

    return union_all(
        format_answer(*numbered_answer)
        for numbered_answer in enumerate(
            _answer_from_dataset(spark, data_dir, questions, today), start=1
        )
    )


def question_benchmark(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = BENCHMARK_QUESTIONS,
    today: date = TODAY,
) -> DataFrame:
    """Answer a fixed set of questions in a common schema, to track the natural-language interface over time.

    ``item`` is a job ID or group key, and ``n`` is a count.
    """
    answers = natural_language_questions(spark, data_dir, questions, today)
    fields = from_json("answer", "map<string, string>")
    item = get(map_values(map_filter(fields, lambda name, _: name != "n")), 0)
    return answers.select(
        "question_no",
        "status",
        item.alias("item"),
        fields["n"].cast("long").alias("n"),
        "note",
    )
