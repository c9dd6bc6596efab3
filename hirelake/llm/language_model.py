"""Score documents by their likelihood under a recurrent language model trained on the full corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network predicts units: each
of the most frequent tokens has its own unit, and all other words are bucketed by shape, a hash of their prefix and
suffix. Within a shape, a word's probability is proportional to its smoothed corpus count. The model therefore assigns
a probability to every word in the corpus, regardless of vocabulary size, and to one unseen word per shape.

Training makes a single pass over the documents, split into phases. In each phase, every task runs truncated
backpropagation on its partition, and the resulting weights are averaged with a tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from hirelake.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    flatten_to_bytes,
    iter_shards,
    split_words,
)
from hirelake.llm.corpus import in_fold, repartition_if_small, read_corpus
from hirelake.llm.language_network import LanguageNetwork
from hirelake.llm.networks import Adam
from hirelake.sources.scratch import materialize

END_TOKEN = ""
SMOOTHING = 0.1
WORD_UNITS, SHAPE_BITS = 2048, 10
# Counts are shipped to tasks for tokens that exceed a millionth of the corpus and fit the byte limit: at most 80 MB,
# and usually a few MB. Counts for all other tokens are looked up with a join.
MAX_FREQUENT_TOKENS = 1_000_000
MAX_FREQUENT_BYTES = 64
SHARD_BYTES = 12 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``tokens`` with their ``counts`` and ``units``, the unit per shape, and the smoothed count per unit."""

    tokens: pa.Array
    counts: np.ndarray
    units: np.ndarray
    shape_units: np.ndarray
    masses: np.ndarray
    end: int

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as one stream of unit ids, and each distinct word's corpus count (0 if not frequent)."""
        indices = pc.index_in(words.vocabulary, self.tokens).fill_null(-1).to_numpy()
        units = np.where(
            indices >= 0,
            self.units[indices],
            self.shape_units[_hash_word_shapes(words.vocabulary)],
        ).astype(np.int32)
        return np.insert(units[words.ids], words.bounds[1:], self.end), self.counts[
            indices
        ] * (indices >= 0)


@dataclass(frozen=True)
class LanguageModel:
    """A network and its vocabulary. ``counts`` holds ``token, shape, count`` for every token seen in training."""

    network: LanguageNetwork
    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, phases: int = 3, learning_rate: float = 0.02, seed: int = 0
) -> LanguageModel:
    """Count tokens and train on all of ``docs``. Null text is treated as empty, and rows are not deduplicated.

    For empty input, the model assigns equal probability to every shape and the end token.
    """
    texts = docs.select("text")
    model = init_model_from_counts(
        materialize(_count_tokens(texts), "token-counts"), seed
    )
    network = model.network
    for phase in range(phases):
        phase_texts = texts.filter(
            pmod(xxhash64(lit(seed), "text"), lit(phases)) == phase
        )
        network = _train_phase(
            phase_texts,
            network,
            model.vocabulary,
            learning_rate * (phases - phase) / phases,
        )
    return replace(model, network=network)


def init_model_from_counts(counts: DataFrame, seed: int = 0) -> LanguageModel:
    """Build an untrained model that predicts from unigram counts alone. Unit ids are deterministic given the counts."""
    shape_counts, distinct_per_shape = np.zeros((2, 1 << SHAPE_BITS), np.int64)
    for shape, count, n_distinct in (
        counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    ):
        shape_counts[shape], distinct_per_shape[shape] = count, n_distinct
    n_tokens = int(shape_counts.sum())
    is_frequent = (col("count") > n_tokens / MAX_FREQUENT_TOKENS) & (
        octet_length("token") <= MAX_FREQUENT_BYTES
    )
    frequent = counts.filter(is_frequent | (col("token") == END_TOKEN)).toArrow()
    vocabulary = _build_vocabulary(
        frequent, shape_counts + SMOOTHING * (distinct_per_shape + 1)
    )
    network = LanguageNetwork.initial(vocabulary.masses, vocabulary.end, seed)
    return LanguageModel(
        network, vocabulary, counts, n_tokens, int(distinct_per_shape.sum())
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text, with the hidden state carried across windows
    regardless of length. ``base_score`` is the smoothed unigram baseline, and ``n_known`` counts the tokens seen in
    training. Null or empty text is scored as a single end token. Rows are scored independently, so duplicate rows and
    null ids need no special handling. Empty input produces empty output, and other columns are ignored.
    """
    scored = _score_partitions(
        docs.select(col("doc_id").cast("long"), "text"), model.network, model.vocabulary
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_counts = scored.select("row", explode("rare").alias("token")).join(
        model.counts, "token"
    )
    correction = log10(col("count") / SMOOTHING + 1)
    corrections = rare_counts.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(correction).alias("gain")
    )
    joined = (
        scored.drop("rare")
        .join(corrections, "row", "left")
        .fillna(0, ["known", "gain"])
    )
    log_counts = col("log_counts") + col("gain")
    score = log_counts + col("log_rest")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + col("known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text", SHARD_BYTES):
            words = split_words(shard["text"])
            yield pa.record_batch(
                {
                    "token": pa.concat_arrays(
                        [words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
                    ),
                    "shape": np.append(_hash_word_shapes(words.vocabulary), 0),
                    "count": np.append(np.bincount(words.ids), shard.num_rows),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token string, shape long, count long"
    )
    return partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))


def _hash_word_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte, which are good indicators of its language, case and suffix."""
    data, offsets = flatten_to_bytes(tokens)
    first, last = offsets[:-1], offsets[1:] - 1
    key = (
        data[first].astype(np.int64) << 16
        | data[np.minimum(first + 1, last)].astype(np.int64) << 8
        | data[last]
    )
    return (key * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - SHAPE_BITS


def _build_vocabulary(frequent: pa.Table, shape_masses: np.ndarray) -> Vocabulary:
    """Move the end token and top tokens from shape buckets to their own units, and assign ids by descending mass."""
    is_end = pc.field("token") == END_TOKEN
    words = frequent.filter(~is_end).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = pa.concat_arrays(
        [
            pa.array([END_TOKEN], pa.large_string()),
            *words["token"].cast(pa.large_string()).chunks,
        ]
    )
    counts = np.append(
        sum(frequent.filter(is_end)["count"].to_pylist()), words["count"].to_numpy()
    )
    shapes = np.append(0, words["shape"].to_numpy())
    word_masses = counts[:WORD_UNITS] + SMOOTHING
    residual = shape_masses - np.bincount(
        shapes[:WORD_UNITS], word_masses * (counts[:WORD_UNITS] > 0), len(shape_masses)
    )
    masses = np.append(word_masses, residual)
    unit_ids = np.argsort(np.argsort(-masses, kind="stable"))
    word_units, shape_units = np.split(unit_ids, [len(word_masses)])
    units = np.append(word_units, shape_units[shapes[WORD_UNITS:]])
    return Vocabulary(
        tokens, counts, units, shape_units, -np.sort(-masses), int(units[0])
    )


def _train_phase(
    texts: DataFrame,
    network: LanguageNetwork,
    vocabulary: Vocabulary,
    learning_rate: float,
) -> LanguageNetwork:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(
            network,
            weights={name: values.copy() for name, values in network.weights.items()},
        )
        optimiser = Adam(replica.weights, epsilon=1e-5)
        n_tokens = 0
        for shard in iter_shards(batches, "text", SHARD_BYTES):
            stream, _ = vocabulary.encode(split_words(shard["text"]))
            replica.train(stream, optimiser, learning_rate)
            n_tokens += len(stream)
        weighted = n_tokens * np.concatenate(
            [[1.0], *(values.ravel() for values in replica.weights.values())]
        )
        yield pa.record_batch({"weighted": [weighted.tobytes()]})

    trained = texts.mapInArrow(train_partition, "weighted binary").rdd.map(
        lambda row: np.frombuffer(row.weighted)
    )
    sums = trained.treeAggregate(np.zeros(1), np.add, np.add, depth=3)
    if not sums[0]:
        return network
    means = np.split(
        sums[1:] / sums[0],
        np.cumsum([values.size for values in network.weights.values()]),
    )
    pairs = zip(network.weights.items(), means)
    return replace(
        network,
        weights={
            name: mean.reshape(old.shape).astype(old.dtype)
            for (name, old), mean in pairs
        },
    )


def _score_partitions(
    texts: DataFrame, network: LanguageNetwork, vocabulary: Vocabulary
) -> DataFrame:
    """Compute partial scores within each partition. ``rare`` words are scored as unseen until their counts are joined.

    A token's probability is ``smoothed count * (unit probability / unit mass)``. ``log_counts`` sums the logarithms
    of the first factor and ``log_rest`` those of the second.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_count = vocabulary.counts[0]
        log_masses = np.log10(vocabulary.masses)
        for shard in iter_shards(batches, "text", SHARD_BYTES):
            words = split_words(shard["text"])
            (stream, counts), offsets = vocabulary.encode(words), lengths_to_offsets(
                words.counts + 1
            )
            log_counts = np.bincount(
                words.owners, np.log10(counts + SMOOTHING)[words.ids], shard.num_rows
            )
            unit_log_probs = network.log_likelihoods(stream, offsets) / math.log(10)
            is_rare = (counts == 0)[words.ids]
            rare_offsets = lengths_to_offsets(is_rare)[words.bounds]
            rare_tokens = words.vocabulary.cast(pa.string()).take(words.ids[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_frequent": words.counts
                    - np.diff(rare_offsets)
                    + (end_count > 0),
                    "log_counts": log_counts + math.log10(end_count + SMOOTHING),
                    "log_rest": unit_log_probs
                    - np.add.reduceat(log_masses[stream], offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
                }
            )

    schema = "doc_id long, n_tokens long, n_frequent long, log_counts double, log_rest double, rare array<string>"
    return texts.mapInArrow(score_partition, schema)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood, holding 10% of the documents out of training for evaluation."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    is_held_out = in_fold(10, 0)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
