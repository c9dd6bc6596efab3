"""The toxicity classifier: a bidirectional GRU with attention pooling over windows of words.

Each word's input consists of a word embedding, the mean of its character n-gram embeddings, and two evidence features:
the label-derived probabilities that the word and its n-grams are toxicity markers. The evidence features let the
network generalise from a few hundred documents, where it would otherwise overfit to rare words.

Labels are document-level, and a document's score is the maximum over its windows. Training therefore scores all
windows of a document and backpropagates through the highest-scoring one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    run_start_mask,
    iter_shards,
    split_words,
)
from hirelake.llm.fingerprints import RollingHash
from hirelake.llm.minhash import build_shingle_sets
from hirelake.llm.networks import (
    GRU,
    Adam,
    Bidirectional,
    Weights,
    random_matrix,
    sigmoid,
    embedding_gradient,
)

WINDOW_WORDS, STRIDE_WORDS = 64, 48
NGRAM_BYTES = (7, 8)
TABLE_BITS, VECTOR_SIZE, STATE_SIZE = 13, 4, 8
WINDOWS_PER_BATCH = 512
STEPS = 100
DOCUMENTS_PER_CLASS = 16
LEARNING_RATE = 0.02
# Regularise embeddings with per-step weight decay and training noise to retain only signal shared by many documents.
VECTOR_DECAY, VECTOR_NOISE = 0.9, 0.3
# Assumed toxicity odds ratio of a marker, and the prior odds against a word or n-gram being a marker.
MARKER_ODDS, MARKER_RARITY = 60, 2000
# Maximum words per text counted towards an n-gram, so that a single long text cannot make it a marker.
WORDS_PER_TEXT = 3
EVIDENCE_SCALE = 4


class Spelled(NamedTuple):
    """Tokenized texts with the hashes of each distinct word and its character n-grams."""

    words: TokenizedTexts
    word_hashes: np.ndarray
    gram_hashes: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelled":
        words = split_words(texts, PUNCTUATION_TABLE)
        data, offsets = flatten_to_bytes(words.vocabulary)
        # Pad each word with spaces so that n-grams capture word boundaries.
        padded = np.insert(data, offsets, ord(" "))
        word_starts = lengths_to_offsets(np.diff(offsets) + 1)
        sizes = np.diff(offsets) + 2
        counts = np.maximum(sizes - min(NGRAM_BYTES) + 1, 1)
        starts = concat_ranges(word_starts[:-1], counts)
        word_ends = np.repeat(word_starts[:-1] + sizes, counts)
        hasher = RollingHash().load(padded)
        ngram_hashes = np.stack(
            [
                hasher.of(starts, np.minimum(starts + size, word_ends))
                for size in NGRAM_BYTES
            ],
            axis=1,
        )
        return cls(
            words, words.hashes(), ngram_hashes.ravel(), counts * len(NGRAM_BYTES)
        )


class EncodedTexts:
    """A batch of texts encoded as network input: one vector per distinct word, and sliding windows over each text."""

    def __init__(self, model: Weights, texts: pa.Array):
        self._model = model
        self._spelled = Spelled.of(texts)
        words, word_hashes, ngram_hashes, ngram_counts = self._spelled
        self._word_rows = _embedding_indices(word_hashes)
        self._gram_rows = _embedding_indices(ngram_hashes)
        ngram_offsets = lengths_to_offsets(ngram_counts)[:-1]
        ngram_embeddings = [
            np.add.reduceat(column[self._gram_rows], ngram_offsets) / ngram_counts
            for column in model["grams"].T
        ]
        evidence = [
            _lookup_evidence(model, word_hashes),
            np.maximum.reduceat(_lookup_evidence(model, ngram_hashes), ngram_offsets),
        ]
        word_embeddings = model["words"][self._word_rows]
        self._vectors = np.column_stack(
            [word_embeddings, *ngram_embeddings, *evidence]
        ).astype(word_embeddings.dtype)

        window_counts = _count_windows(words.counts)
        self.owners = np.repeat(np.arange(len(window_counts)), window_counts)
        self.starts = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS
        )
        # With many windows, some score high by chance, so divide the odds by the square root of the window count.
        # Cap this penalty at the maximum training length, since the network has not learned to offset a larger one.
        capped_counts = np.minimum(
            window_counts, model.get("most_windows", window_counts)
        )
        self._handicaps = np.log(capped_counts[self.owners], dtype=np.float32) / 2

    def blur(self, rng: np.random.Generator) -> None:
        embeddings = self._vectors[:, : 2 * VECTOR_SIZE]
        embeddings += VECTOR_NOISE * rng.standard_normal(embeddings.shape, np.float32)

    def worst_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring window and its logit for each text with words. Ties go to the earliest window."""
        windows = np.arange(len(self.owners))
        batch_logits = [
            self.logits(windows[start : start + WINDOWS_PER_BATCH])
            for start in windows[::WINDOWS_PER_BATCH]
        ]
        logits = np.concatenate([np.empty(0), *batch_logits])
        top_windows = np.lexsort((-logits, self.owners))[run_start_mask(self.owners)]
        return top_windows, logits[top_windows]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        model = self._model
        words = self._spelled.words
        text_indices = self.owners[windows]
        positions = (
            words.bounds[text_indices]
            + self.starts[windows]
            + np.arange(WINDOW_WORDS)[:, None]
        )
        token_mask = positions < words.bounds[text_indices + 1]
        self._ids = words.ids[positions * token_mask]
        self._run = Bidirectional(
            GRU,
            model,
            self._vectors.take(self._ids, axis=0).transpose(0, 2, 1),
            token_mask,
        )
        attention_scores = np.where(
            token_mask, model["attention"] @ self._run.states, -np.inf
        )
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = model["output"] @ self._run.states
        return (
            (self._attention * self._votes).sum(axis=0)
            + model["bias"]
            - self._handicaps[windows]
        )

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate ``d_logits`` through the most recent ``logits`` call and return all weight gradients."""
        model = self._model
        states = self._run.states
        ngram_counts = self._spelled.gram_counts
        d_token_logits = self._attention * d_logits
        d_attention_scores = d_token_logits * (
            self._votes - (self._attention * self._votes).sum(axis=0)
        )
        d_states = (
            model["output"][:, None] * d_token_logits[:, None]
            + model["attention"][:, None] * d_attention_scores[:, None]
        )
        d_inputs, gradients = self._run.backward(d_states)
        d_vectors = embedding_gradient(
            self._vectors, self._ids, d_inputs.transpose(1, 0, 2)
        ).T
        d_ngrams = np.repeat(
            d_vectors[VECTOR_SIZE : 2 * VECTOR_SIZE] / ngram_counts,
            ngram_counts,
            axis=1,
        )
        return gradients | {
            "words": embedding_gradient(
                model["words"], self._word_rows, d_vectors[:VECTOR_SIZE]
            ),
            "grams": embedding_gradient(model["grams"], self._gram_rows, d_ngrams),
            "attention": np.einsum("tl,tfl->f", d_attention_scores, states),
            "output": np.einsum("tl,tfl->f", d_token_logits, states),
            "bias": d_logits.sum(keepdims=True),
        }


def init_model(rng: np.random.Generator) -> Weights:
    """Return an untrained model with no markers and zero output weights."""
    return {
        **Bidirectional.initial(GRU, 2 * VECTOR_SIZE + 2, STATE_SIZE, rng),
        **{
            name: random_matrix(rng, 1 << TABLE_BITS, VECTOR_SIZE, 0.02)
            for name in ("words", "grams")
        },
        **{
            name: np.zeros(2 * STATE_SIZE, np.float32)
            for name in ("attention", "output")
        },
        "bias": np.zeros(1, np.float32),
        "markers": np.empty(0, np.uint64),
        "evidence": np.empty(0, np.float32),
    }


def train(toxic: pa.Array, clean: pa.Array, seed: int, max_text_bytes: int) -> Weights:
    """Train on class-balanced mini-batches. Return the untrained model if either class has no words.

    ``most_windows`` stores the window count of a ``max_text_bytes`` text, estimated from the training data's word density.
    """
    rng = np.random.default_rng(seed)
    model = init_model(rng)
    toxic = _drop_near_duplicates(toxic)
    clean = _drop_near_duplicates(clean)
    features, toxic_freqs, clean_freqs = _count_feature_frequencies(toxic, clean)
    if not (toxic_freqs.any() and clean_freqs.any()):
        return model

    def estimate_markers(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> Weights:
        toxic_fraction = toxic_freqs.sum() / (toxic_freqs.sum() + clean_freqs.sum())
        log_odds_penalty = (toxic_counts + clean_counts) * np.log1p(
            toxic_fraction * (MARKER_ODDS - 1)
        ) + np.log(MARKER_RARITY)
        posterior = sigmoid(
            toxic_counts * np.log(MARKER_ODDS) - log_odds_penalty
        ).astype(np.float32)
        return {
            "markers": features[posterior > 0.01],
            "evidence": posterior[posterior > 0.01],
        }

    # Use leave-one-out counts for each class so that a text's label does not leak into its own features.
    classes = [
        (toxic, 1, estimate_markers(toxic_freqs - 1, clean_freqs)),
        (clean, 0, estimate_markers(toxic_freqs, clean_freqs - 1)),
    ]
    optimiser = Adam(model)
    for step in range(STEPS):
        class_gradients = []
        for texts, label, markers in classes:
            encoded = EncodedTexts(
                model | markers,
                texts.take(rng.integers(len(texts), size=DOCUMENTS_PER_CLASS)),
            )
            if len(encoded.owners):
                top_windows, _ = encoded.worst_windows()
                encoded.blur(rng)
                class_gradients.append(
                    encoded.gradients(sigmoid(encoded.logits(top_windows)) - label)
                )
        gradients = {
            name: sum(grads[name] for grads in class_gradients)
            for name in set().union(*class_gradients)
        }
        optimiser.step(gradients, LEARNING_RATE * min(1, 2 - 2 * step / STEPS))
        model["words"] *= VECTOR_DECAY
        model["grams"] *= VECTOR_DECAY
    max_words = max_text_bytes * _words_per_byte(pa.concat_arrays([toxic, clean]))
    return (
        model
        | estimate_markers(toxic_freqs, clean_freqs)
        | {"most_windows": _count_windows(np.ceil([max_words]).astype(np.int64))}
    )


def _count_windows(n_words: np.ndarray) -> np.ndarray:
    return np.where(
        n_words, np.maximum(n_words - WINDOW_WORDS - 1, -1) // STRIDE_WORDS + 2, 0
    )


def _words_per_byte(texts: pa.Array) -> float:
    shards = iter_shards([pa.record_batch({"text": texts})], "text")
    n_words = sum(
        len(split_words(shard["text"], PUNCTUATION_TABLE).ids) for shard in shards
    )
    return n_words / pc.sum(pc.binary_length(texts)).as_py()


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Drop near-duplicate texts using bottom-k sketches of their shingles.

    Otherwise, many variants of one toxic text would turn all of its words into markers.
    """
    seen, keep_mask = set(), []
    for shard in iter_shards([pa.record_batch({"text": texts})], "text"):
        for shingles in build_shingle_sets(shard["text"], 3):
            sketch = shingles[:32].tolist()
            keep_mask.append(2 * len(seen.intersection(sketch)) <= len(sketch))
            seen.update(sketch)
    return texts.filter(pa.array(keep_mask, pa.bool_()))


def _count_feature_frequencies(
    toxic: pa.Array, clean: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and n-gram hashes with their toxic and clean counts, taken over each text's distinct words."""
    partial_counts = [(np.empty(0, np.uint64), np.empty(0), np.empty(0))]
    for texts, label in ((toxic, 1), (clean, 0)):
        for shard in iter_shards([pa.record_batch({"text": texts})], "text", 1 << 20):
            words, word_hashes, ngram_hashes, ngram_counts = Spelled.of(shard["text"])
            features = pa.array(
                np.concatenate([word_hashes, ngram_hashes])
            ).dictionary_encode()
            text_indices, word_ids = np.divmod(
                _deduplicate_sorted(words.owners << 32 | words.ids), 1 << 32
            )
            positions = np.append(
                word_ids,
                len(word_hashes)
                + concat_ranges(
                    lengths_to_offsets(ngram_counts)[word_ids], ngram_counts[word_ids]
                ),
            )
            text_indices = np.append(
                text_indices, np.repeat(text_indices, ngram_counts[word_ids])
            )
            pairs = np.sort(text_indices << 32 | features.indices.to_numpy()[positions])
            within_cap = (
                np.append(np.full(WORDS_PER_TEXT, -1), pairs)[: len(pairs)] != pairs
            )
            counts = np.bincount(pairs[within_cap] & 0xFFFFFFFF)
            partial_counts.append(
                (features.dictionary.to_numpy(), counts * label, counts * (1 - label))
            )
            hashes, *columns = map(np.concatenate, zip(*partial_counts))
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            partial_counts = [
                (unique_hashes, *(np.bincount(inverse, column) for column in columns))
            ]
    return partial_counts[0]


def _lookup_evidence(model: Weights, hashes: np.ndarray) -> np.ndarray:
    marker_indices = (
        pc.index_in(pa.array(hashes), pa.array(model["markers"]))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(EVIDENCE_SCALE * model["evidence"], np.float32(0))[marker_indices]


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
