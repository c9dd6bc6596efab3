"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
dataset directory containing ``documents`` and ``benchmark``. Every stage returns the columns of ``documents``.

Extra columns pass through regardless of name, long texts are never truncated, empty input yields empty output, and
nulls outside ``text`` never cause a row to be dropped. Different texts that share an id are distinct documents.
Other edge cases are documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.corpus import repartition_if_small, read_corpus, cleanup_shuffle_files
from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from hirelake.llm.near_duplicates import drop_near_duplicates
from hirelake.llm.quality import drop_low_quality, fit_language_profiles
from hirelake.llm.repeats import PASSAGE_BYTES, PASSAGE_WORDS, drop_repeats
from hirelake.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match none of the corpus's language profiles.

    Null and empty texts count as too short. Rows are evaluated independently, including duplicates and null ids.
    """
    docs = repartition_if_small(docs)
    return drop_low_quality(docs, fit_language_profiles(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8).

    Null and empty texts never match. Duplicate rows are reduced to one, and null ids sort last within a cluster.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that become empty.

    Null and empty input texts are kept. Duplicate rows count as repeated occurrences.
    """
    return drop_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Rows are evaluated independently, including duplicates.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with weights cycling through 1, 2 and 3, emitting a row each time a document is sampled.

    Null and empty texts contribute no words. Duplicate rows and null ids get no special handling.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for a dataset, materializing each stage to shared storage for the next to read."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        cleanup_shuffle_files(spark)
    return docs
