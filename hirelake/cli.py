"""Command-line interface. Commands exit with status 1 when a scheduler should treat the run as failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hirelake import jobs
from hirelake.operators.tagging import InvalidPatternError
from hirelake.plans import answers, catalog, questions
from hirelake.plans.data_tests import DataTestError, raise_on_failures, run_data_tests
from hirelake.plans.dictionary import load_dictionary
from hirelake.plans.marts import publish
from hirelake.plans.monitoring import (
    StaleSourceError,
    check_freshness,
    raise_on_stale_sources,
)
from hirelake.plans.reading import UnsupportedQuestionError
from hirelake.plans.refresh import read_published, refresh
from hirelake.plans.search import search_postings
from hirelake.plans.staging import check_staging, upload_pending
from hirelake.session import build_session
from hirelake.sources.bronze import Bronze
from hirelake.sources.dataset import TERMS_TABLE, read_bronze, read_terms
from hirelake.sources.dictionary import read_lines
from hirelake.sources.feeds import FEEDS, PORTAL, Feed
from hirelake.sources.landing import LandingZone
from hirelake.sources.lease import AlreadyRunningError, LeaseLostError, exclusive_run
from hirelake.sources.scratch import materialize
from hirelake.sources.starter_terms import starter_terms
from hirelake.sources.store import Table
from hirelake.streaming import activity, alerts, tables
from hirelake.streaming.batches import stream_captures, streams_by_feed
from hirelake.streaming.ingest import infer_schemas, ingest, build_capture_validator

logger = logging.getLogger("hirelake")

Arguments = argparse.Namespace


class UsageError(ValueError):
    """Raised when a job receives an unknown parameter or an invalid value."""


# Errors with self-explanatory messages, logged without a traceback. All others propagate.
_EXPECTED_ERRORS = (
    AlreadyRunningError,
    DataTestError,
    FileNotFoundError,
    InvalidPatternError,
    LeaseLostError,
    UnsupportedQuestionError,
    StaleSourceError,
    UsageError,
)


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """List staged files that are not valid snapshots of a known source, with their violations."""
    return check_staging(LandingZone(spark, args.staging)).filter(
        "size(violations) > 0"
    )


def _upload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy pending snapshots from staging to the landing zone."""
    return upload_pending(
        LandingZone(spark, args.staging), LandingZone(spark, args.landing), args.dry_run
    )


def _infer_schema(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the schemas of the landed snapshots and save them for ingestion."""
    with exclusive_run(spark, args.state):
        return infer_schemas(LandingZone(spark, args.landing), args.state)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append a platform's new snapshots to its Bronze table."""
    (feed,) = _select_feeds([args.platform])
    validator = build_capture_validator(feed) if args.gate else None
    with exclusive_run(spark, args.state):
        ingested_df = ingest(
            LandingZone(spark, args.landing),
            Bronze(spark, args.state, feed),
            gate=validator,
            evolve=args.evolve,
        )
    return ingested_df.groupBy("source_file").count()


def _load_dictionary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and publish a version of the technology dictionary."""
    with exclusive_run(spark, args.state):
        if args.csv is None:
            return publish(TERMS_TABLE, starter_terms(spark), args.state)
        return load_dictionary(read_lines(spark, args.csv), args.state)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the daily job: ingest, rebuild Silver and the marts, and test them."""
    landing = LandingZone(spark, args.landing)
    terms = read_terms(spark, args.state)
    options = {
        "evolve": args.evolve,
        "incremental": args.incremental,
        "database": args.database,
    }
    options |= {"feeds": _select_feeds(args.platforms), "wait_seconds": args.wait}
    return refresh(landing, args.state, args.output, terms, **options).summary()


def _test(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the data tests on the published tables."""
    relations = read_published(spark, args.output) | {
        TERMS_TABLE: read_terms(spark, args.state)
    }
    report = materialize(run_data_tests(relations), "data-tests")
    raise_on_failures(report)
    return report


def _freshness(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check that each source has a recent upload."""
    bronze = {
        feed.platform: read_bronze(spark, args.state, feed)
        for feed in _select_feeds(args.platforms)
    }
    report = materialize(check_freshness(bronze, [args.now]), "freshness")
    raise_on_stale_sources(report)
    return report


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a streaming table with the data ingested since its last run."""

    def send_alerts(captures: DataFrame, output_dir: str, progress: str) -> Table:
        return alerts.send_technology_alerts(
            captures, read_terms(spark, args.state), args.watch, output_dir, progress
        )

    handlers = {
        "silver": tables.maintain_silver,
        "trends": tables.maintain_trends,
        "alerts": send_alerts,
        "monitor": activity.monitor_ingestion,
        "spells": activity.follow_spells,
    }
    if args.table == "alerts" and not args.watch:
        raise UsageError("Name the terms to be alerted to with --watch.")
    feeds = FEEDS if args.table == "pairs" else _select_feeds(args.platforms)
    output_dir = f"{args.output}/streams/{args.table}"
    sources = [Bronze(spark, args.state, feed) for feed in feeds]
    with exclusive_run(spark, output_dir):
        if args.table == "pairs":
            return alerts.pair_sources(stream_captures(sources), output_dir).read()
        for progress, captures in streams_by_feed(sources, output_dir).items():
            table = handlers[args.table](captures, output_dir, progress=progress)
        return table.read()


def _poll(spark: SparkSession, args: Arguments) -> DataFrame:
    """Return the feed's postings captured after a cursor, and print the next cursor."""
    result = questions.poll(
        read_published(spark, args.output)["evaluation_feed"],
        args.cursor,
        args.inclusive,
    )
    print(f"Next cursor: {result.next_cursor()}")
    return result.postings


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over Bronze, Silver and the marts."""
    catalog.register(_load_tables(spark, args))
    return spark.sql(args.statement)


def _ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a natural-language question, or report which part could not be parsed."""
    (answer,) = answers.answer_questions(
        [args.question],
        _load_tables(spark, args),
        read_terms(spark, args.state),
        args.now.date(),
    )
    if answer.rows is None:
        raise UnsupportedQuestionError(answer.note, answer.status)
    print(answer.note)
    return answer.rows


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a full-text search over the feed's postings and return the top matches."""
    return search_postings(
        read_published(spark, args.output)["evaluation_feed"], [args.words], args.top
    )


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """Print a table's superseded subdirectories for a retention job to remove."""
    for path in Table(spark, args.folder).superseded():
        print(path)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a registered job on a dataset directory."""
    job = jobs.JOBS[args.job]
    defaults = jobs.parameters(job)
    time_params = {"today": args.now.date(), "clocks": (args.now,)}
    params = {name: value for name, value in time_params.items() if name in defaults}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise UsageError(
                f"{args.job} has no parameter {name}. It takes: {', '.join(defaults) or 'none'}."
            )
        try:
            params[name] = _parse_param_value(defaults[name], text)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return job(spark, args.data, **params)


def _load_tables(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    return {
        "bronze": Bronze(spark, args.state, PORTAL).read_typed(),
        **read_published(spark, args.output),
    }


def _select_feeds(platforms: Sequence[str]) -> list[Feed]:
    return [feed for feed in FEEDS if feed.platform in platforms]


def _parse_utc_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _parse_param_value(default: object, text: str) -> object:
    """Parse a parameter value as the type of its default. List values are comma-separated."""
    if isinstance(default, tuple):
        return tuple(
            _parse_param_value(default[0], part) for part in text.split(",") if part
        )
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    return {
        datetime: _parse_utc_timestamp,
        date: date.fromisoformat,
        int: int,
        float: float,
    }.get(type(default), str)(text)


_PLATFORMS = [feed.platform for feed in FEEDS]
_OPTIONS = {
    "--staging": dict(
        required=True, help="the scrapers' folder, with a subfolder per platform"
    ),
    "--landing": dict(
        required=True, help="the landing folder, with a subfolder per platform"
    ),
    "--state": dict(
        required=True, help="the folder of Bronze, its progress and the dictionary"
    ),
    "--output": dict(required=True, help="the folder of Silver and the marts"),
    "--data": dict(required=True, help="a dataset folder, such as the state folder"),
    "--platform": dict(choices=_PLATFORMS, default=PORTAL.platform),
    "--platforms": dict(choices=_PLATFORMS, default=[PORTAL.platform], nargs="+"),
    "--dry-run": dict(action="store_true", help="only list the files"),
    "--gate": dict(
        action="store_true",
        help="quarantine captures that lack a key, title, employer or date",
    ),
    "--evolve": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="add a column for each new field",
    ),
    "--incremental": dict(
        action="store_true",
        help="merge new captures instead of rereading all of Bronze",
    ),
    "--database": dict(
        help="also publish views in the metastore's namespaces DATABASE_bronze, _silver and _gold"
    ),
    "--wait": dict(
        type=float,
        default=float("inf"),
        metavar="SECONDS",
        help="the longest wait for another run",
    ),
    "--top": dict(type=int, default=20, metavar="K", help="how many postings to find"),
    "--csv": dict(
        help="a file headed canonical_term,match_pattern; without it, the starter dictionary"
    ),
    "--now": dict(
        type=_parse_utc_timestamp,
        default=datetime.now(timezone.utc),
        help="the time to go by instead of the clock",
    ),
    "--watch": dict(
        nargs="+", default=[], metavar="TERM", help="the technologies to be alerted to"
    ),
    "--cursor": dict(
        type=date.fromisoformat,
        help="what the last poll printed; without it, the whole feed",
    ),
    "--inclusive": dict(action="store_true", help="give the cursor's own day again"),
    "--set": dict(
        action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job"
    ),
    "--to": dict(
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead of showing it",
    ),
    "--show": dict(type=int, default=20, metavar="ROWS", help="how many rows to show"),
    "table": dict(choices=["silver", "trends", "alerts", "pairs", "monitor", "spells"]),
    "job": dict(
        choices=jobs.JOBS,
        metavar="job",
        help="one of those that the jobs command lists",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake", description="Job-posting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *option_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS.get(option, {}))

    result_options = ("--to", "--show")
    add_command("check", _check, "--staging", *result_options)
    add_command(
        "upload", _upload, "--staging", "--landing", "--dry-run", *result_options
    )
    add_command("infer-schema", _infer_schema, "--landing", "--state", *result_options)
    add_command(
        "ingest",
        _ingest,
        "--landing",
        "--state",
        "--platform",
        "--gate",
        "--evolve",
        *result_options,
    )
    add_command(
        "load-dictionary", _load_dictionary, "--state", "--csv", *result_options
    )
    refresh_options = ("--evolve", "--incremental", "--database", "--wait")
    add_command(
        "refresh",
        _refresh,
        "--landing",
        "--state",
        "--output",
        "--platforms",
        *refresh_options,
        *result_options,
    )
    add_command("test", _test, "--state", "--output", *result_options)
    add_command(
        "freshness", _freshness, "--state", "--platforms", "--now", *result_options
    )
    add_command(
        "follow",
        _follow,
        "table",
        "--state",
        "--output",
        "--platforms",
        "--watch",
        *result_options,
    )
    add_command("poll", _poll, "--output", "--cursor", "--inclusive", *result_options)
    add_command("sql", _sql, "statement", "--state", "--output", *result_options)
    add_command(
        "ask", _ask, "question", "--state", "--output", "--now", *result_options
    )
    add_command("search", _search, "words", "--output", "--top", *result_options)
    add_command("superseded", _superseded, "folder")
    add_command("run", _run, "job", "--data", "--set", "--now", *result_options)
    jobs_parser = subparsers.add_parser("jobs", help="List the jobs, or describe one.")
    jobs_parser.add_argument("job", nargs="?", **_OPTIONS["job"])
    jobs_parser.set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            jobs.describe_job(jobs.JOBS[args.job])
            if args.job
            else jobs.format_job_list()
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.command(spark, args)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.to:
        result.write.parquet(args.to)
    elif result is not None:
        result.show(args.show, truncate=60)
    return 0
