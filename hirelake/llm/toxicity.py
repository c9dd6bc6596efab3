"""Score documents for toxicity over sliding windows, using a recurrent network trained on labelled documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, octet_length

from hirelake.llm.arrays import iter_shards
from hirelake.llm.corpus import in_fold, repartition_if_small, read_corpus
from hirelake.llm.fitting import bounded_sample, fit_on_executor
from hirelake.llm.networks import Weights, sigmoid
from hirelake.llm.toxicity_network import EncodedTexts, train

THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 1500,
    max_clean: int = 4500,
    max_text_bytes: int = 32_000,
    seed: int = 0,
) -> Weights:
    """Fit the classifier on a sample of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    The sample has at most ``max_toxic`` and ``max_clean`` texts of at most ``max_text_bytes`` each, with
    near-duplicates removed. The bias is then corrected to the class prior of all labels. Null labels, null texts and
    labels without a document are skipped. If either class has no texts, the model predicts from the prior alone.
    """
    labels = labels.select("doc_id", (col("toxic") == 1).alias("toxic")).dropna()
    n_toxic, n_labels = labels.agg(count_if("toxic"), count("*")).first()
    toxic = labels.filter("toxic")
    clean = labels.filter("NOT toxic")
    sampled_labels = bounded_sample(toxic, "doc_id", max_toxic).union(
        bounded_sample(clean, "doc_id", max_clean)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
    )
    sample = (
        sample.filter(octet_length("text") <= max_text_bytes)
        .distinct()
        .limit(max_toxic + max_clean)
    )

    def fit(table: pa.Table) -> Weights:
        texts = table["text"].combine_chunks()
        is_toxic = table["toxic"].to_numpy()
        return train(
            texts.filter(is_toxic), texts.filter(~is_toxic), seed, max_text_bytes
        )

    model = fit_on_executor(sample, fit)
    # Smooth the prior with pseudocounts (one toxic, nine clean) to keep the log-odds finite.
    return model | {
        "bias": model["bias"] + math.log((n_toxic + 1) / (n_labels - n_toxic + 9))
    }


def score_toxicity(docs: DataFrame, model: Weights) -> DataFrame:
    """Return each row's ``doc_id``, its highest window ``score``, and that window's word offset as ``window_start``.

    Windows overlap and cover the full text regardless of length, and ties go to the earliest window. A text that is
    null or has no words scores 0 and has no window. Rows are scored independently from their text, so duplicate rows
    and null IDs need no special handling, and other columns are ignored. No shuffle is needed.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text"):
            encoded = EncodedTexts(model, shard["text"])
            top_windows, logits = encoded.worst_windows()
            scores = np.zeros(shard.num_rows)
            starts = np.full(shard.num_rows, -1)
            scores[encoded.owners[top_windows]], starts[encoded.owners[top_windows]] = (
                sigmoid(logits),
                encoded.starts[top_windows],
            )
            starts = pa.array(starts, mask=starts < 0)
            yield pa.record_batch(
                {"doc_id": shard["doc_id"], "score": scores, "window_start": starts}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, window_start long"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a quarter of the documents for evaluation."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(repartition_if_small(docs), model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "window_start"
    )
