"""Save and load fitted models so that later crawls are scored consistently with the first.

Models are stored as Parquet on any file system that Spark can access. Loading never executes code from the files,
and saving fails if the path already exists.
"""

import io
from collections.abc import Sequence
from dataclasses import astuple, replace

import numpy as np
from pyspark.sql import SparkSession

from hirelake.llm.language_model import LanguageModel, init_model_from_counts
from hirelake.llm.networks import Weights
from hirelake.llm.quality import LanguageProfile

WEIGHTS_SCHEMA = "name string, npy binary"
LANGUAGE_PROFILE_SCHEMA = "language string, words array<string>, character_shares array<double>, word_shares array<double>"


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Write the weights of the toxicity classifier or the block labeller, one row per array."""

    def serialize(array: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize(array)) for name, array in weights.items()]
    spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    rows = spark.read.parquet(path).select("name", "npy").collect()
    return {name: np.load(io.BytesIO(data), allow_pickle=False) for name, data in rows}


def save_language_profiles(
    spark: SparkSession, profiles: Sequence[LanguageProfile], path: str
) -> None:
    """Write the language profiles used by the quality rules, one row per language."""
    spark.createDataFrame(
        list(map(astuple, profiles)), LANGUAGE_PROFILE_SCHEMA
    ).coalesce(1).write.parquet(path)


def load_language_profiles(spark: SparkSession, path: str) -> list[LanguageProfile]:
    return [
        LanguageProfile(**row.asDict())
        for row in spark.read.parquet(path).orderBy("language").collect()
    ]


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the network weights and token counts. The counts grow with the corpus, so they stay distributed."""
    model.counts.write.parquet(f"{path}/counts")
    save_weights(spark, model.network.weights, f"{path}/weights")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model. Its token counts are read lazily, so ``path`` must remain available."""
    model = init_model_from_counts(spark.read.parquet(f"{path}/counts"))
    return replace(
        model,
        network=replace(model.network, weights=load_weights(spark, f"{path}/weights")),
    )
