"""Command-line interface for the corpus operators. Each command reads one directory and writes a new one."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import (
    chat,
    decontamination,
    mixing,
    quality,
    repeats,
    saved_models,
    warc,
)
from hirelake.llm.corpus import repartition_if_small
from hirelake.llm.language_model import fit_language_model, score_documents
from hirelake.llm.main_text import extract_main_text, fit_block_labeller
from hirelake.llm.minhash import SimilarityConfig
from hirelake.llm.near_duplicates import drop_near_duplicates
from hirelake.llm.toxicity import fit_toxicity, score_toxicity
from hirelake.session import build_session
from hirelake.sources.files import Folder

Arguments = argparse.Namespace


def _write_archives(spark: SparkSession, args: Arguments) -> None:
    """Write pages to .warc.zst archives, deduplicating identical payloads."""
    warc.write_archives(spark.read.parquet(args.input), args.output, datetime.now(UTC))


def _read_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Decode and validate a directory of .warc.zst archives. Corrupt records have an error instead of a payload."""
    records = warc.read_archives(spark, args.input)
    return warc.extract_response_pages(records) if args.pages else records


def _fit_extractor(spark: SparkSession, args: Arguments) -> None:
    """Train the block labeller on pages. No labels are needed."""
    saved_models.save_weights(
        spark, fit_block_labeller(spark.read.parquet(args.input)), args.output
    )


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract the main text of pages."""
    return extract_main_text(
        _read_input(spark, args), saved_models.load_weights(spark, args.model)
    )


def _fit_quality(spark: SparkSession, args: Arguments) -> None:
    """Fit a text quality profile for each language in the documents."""
    saved_models.save_language_profiles(
        spark, quality.fit_language_profiles(_read_input(spark, args)), args.output
    )


def _drop_low_quality(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep documents that pass the length, repetition and prose quality filters."""
    return quality.drop_low_quality(
        _read_input(spark, args), saved_models.load_language_profiles(spark, args.model)
    )


def _fit_toxicity(spark: SparkSession, args: Arguments) -> None:
    """Train the toxicity classifier on a bounded sample of labelled documents."""
    model = fit_toxicity(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    )
    saved_models.save_weights(spark, model, args.output)


def _score_toxicity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score each document by its most toxic window."""
    return score_toxicity(
        _read_input(spark, args), saved_models.load_weights(spark, args.model)
    )


def _fit_language_model(spark: SparkSession, args: Arguments) -> None:
    """Train the language model on all documents."""
    saved_models.save_language_model(
        spark, fit_language_model(_read_input(spark, args)), args.output
    )


def _score_likelihood(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the log probability and perplexity of each document."""
    return score_documents(
        _read_input(spark, args), saved_models.load_language_model(spark, args.model)
    )


def _drop_near_duplicates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(
        _read_input(spark, args), SimilarityConfig(percent=args.percent)
    )


def _drop_repeats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove long duplicate substrings from the documents."""
    return repeats.drop_repeats(_read_input(spark, args), args.min_bytes)


def _drop_contaminated(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep documents with less than 5 percent benchmark overlap."""
    return decontamination.drop_contaminated(
        _read_input(spark, args), spark.read.parquet(args.benchmark)
    )


def _mix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resample documents to match the given source weights. Sources without a weight are excluded."""
    docs = _read_input(spark, args)
    weights = spark.createDataFrame(args.weight, "source string, weight double")
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(docs, weights, args.share, args.max_repeats, seed=args.seed),
    )


def _format_chats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Render each conversation once per participant, with loss spans."""
    samples = chat.rotate_perspectives(spark.read.parquet(args.input), args.speaker)
    return chat.with_token_masks(samples, args.tokenizer) if args.tokenizer else samples


def _read_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return repartition_if_small(spark.read.parquet(args.input))


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "input": dict(help="the table to read, as Parquet, or the folder of archives"),
    "output": dict(help="a folder that does not exist yet"),
    "--model": dict(
        required=True, help="the folder that the matching fit command wrote"
    ),
    "--labels": dict(required=True, help="a table of doc_id and toxic"),
    "--benchmark": dict(required=True, help="a table of item_id and text"),
    "--pages": dict(
        action="store_true",
        help="give only the sound responses, as page_id, url and html",
    ),
    "--percent": dict(
        type=int,
        default=SimilarityConfig.percent,
        help="the least Jaccard similarity of near copies",
    ),
    "--min-bytes": dict(
        type=int, default=repeats.MIN_BYTES, help="the least length of a passage"
    ),
    "--weight": dict(
        type=_parse_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    ),
    "--share": dict(
        type=float, default=1.0, help="the words of the mix over those of the corpus"
    ),
    "--max-repeats": dict(type=int, default=3, help="how often a document may be used"),
    "--seed": dict(type=int, default=0),
    "--speaker": dict(default="role", help="the column that names the participants"),
    "--tokenizer": dict(help="a tokenizer.json, to add token ids and a loss mask"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake.llm", description="Prepare text corpora on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for option in ("input", "output", *options):
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("write-archives", _write_archives)
    add_command("read-archives", _read_archives, "--pages")
    add_command("fit-extractor", _fit_extractor)
    add_command("extract", _extract, "--model")
    add_command("fit-quality", _fit_quality)
    add_command("drop-low-quality", _drop_low_quality, "--model")
    add_command("fit-toxicity", _fit_toxicity, "--labels")
    add_command("score-toxicity", _score_toxicity, "--model")
    add_command("fit-language-model", _fit_language_model)
    add_command("score-likelihood", _score_likelihood, "--model")
    add_command("drop-near-duplicates", _drop_near_duplicates, "--percent")
    add_command("drop-repeats", _drop_repeats, "--min-bytes")
    add_command("drop-contaminated", _drop_contaminated, "--benchmark")
    add_command("mix", _mix, "--weight", "--share", "--max-repeats", "--seed")
    add_command("format-chats", _format_chats, "--speaker", "--tokenizer")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # Fail fast: Spark only checks the output path at write time, possibly after hours of processing.
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already.")
    result = args.command(spark, args)
    if result is not None:
        result.write.parquet(args.output)
