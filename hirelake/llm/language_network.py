"""A GRU language model over unit ids, with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

Unit ids are assigned by descending frequency and split into classes of consecutive ids. The model predicts the next
unit's class and then the unit within it, which takes two small softmaxes instead of a large one. Texts are
concatenated into one array, each terminated by the ``end`` unit, which resets the hidden state.
"""

from dataclasses import dataclass

import numpy as np

from hirelake.llm.arrays import lengths_to_offsets
from hirelake.llm.networks import (
    GRU,
    Adam,
    Weights,
    sum_outer_products,
    random_matrix,
    embedding_gradient,
    append_bias_feature,
)

VECTOR_SIZE, STATE_SIZE, CLASSES = 12, 16, 40
# Backpropagation is truncated to this many steps. The hidden state is still carried through the whole text.
WINDOW_STEPS = 24
MAX_LANES = 512
# The batch size is reduced if a stream would otherwise yield fewer updates than this.
MIN_UPDATES = 32
UNITS_PER_BATCH = WINDOW_STEPS * MAX_LANES


@dataclass(frozen=True)
class LanguageNetwork:
    """A GRU network whose softmax class ``c`` covers unit ids in ``[class_bounds[c], class_bounds[c + 1])``."""

    weights: Weights
    class_bounds: np.ndarray
    end: int

    @classmethod
    def initial(cls, masses: np.ndarray, end: int, seed: int) -> "LanguageNetwork":
        """Create a network that predicts the unigram distribution of ``masses``, which must be sorted descending."""
        rng = np.random.default_rng(seed)
        cumulative_sqrt = np.cumsum(np.sqrt(masses))
        split_points = np.searchsorted(
            cumulative_sqrt, cumulative_sqrt[-1] * np.arange(CLASSES) / CLASSES
        )
        bounds = np.unique(np.append(split_points, len(masses)))

        def init_output_layer(prior: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.zeros((len(prior), STATE_SIZE)), np.log(prior / prior.mean())]
            ).astype(np.float32)

        weights = {
            "vectors": random_matrix(rng, len(masses), VECTOR_SIZE, 0.3),
            "input": random_matrix(rng, GRU.GATES * STATE_SIZE, VECTOR_SIZE + 1),
            "state": random_matrix(rng, GRU.GATES * STATE_SIZE, STATE_SIZE),
            "classes": init_output_layer(np.add.reduceat(masses, bounds[:-1])),
            "units": init_output_layer(masses),
        }
        # Vary the update gate biases so the hidden state retains information over different timescales.
        weights["input"][:, -1] = np.append(
            np.linspace(-1, 3, STATE_SIZE), np.zeros(2 * STATE_SIZE)
        )
        return cls(weights, bounds, end)

    def train(self, stream: np.ndarray, optimiser: Adam, learning_rate: float) -> None:
        """Run one pass of truncated backpropagation through time over every unit of ``stream``."""
        batch_size = int(
            np.clip(len(stream) // (WINDOW_STEPS * MIN_UPDATES), 1, MAX_LANES)
        )
        n_steps = -(-len(stream) // batch_size)
        inputs, targets = (
            np.resize(units, (batch_size, n_steps)).T.copy()
            for units in (np.roll(stream, 1), stream)
        )
        state = None
        for start in range(0, n_steps, WINDOW_STEPS):
            window = slice(start, start + WINDOW_STEPS)
            gradients, state = self.gradients(inputs[window], targets[window], state)
            optimiser.step(gradients, learning_rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's mean negative log-likelihood, and the final hidden state."""
        embeddings, gru = self._run(inputs, state)
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "units")
        }
        hidden = (
            append_bias_feature(gru.states).transpose(0, 2, 1).reshape(inputs.size, -1)
        )
        _, d_hidden = self._predict(hidden, targets.ravel(), gradients)
        d_states = d_hidden.reshape(*inputs.shape, -1).transpose(0, 2, 1)[:, :-1].copy()
        d_gates, gradients["state"] = gru.backward(d_states)
        gradients["input"] = sum_outer_products(d_gates, embeddings)
        d_embeddings = self.weights["input"][:, :-1].T.copy() @ d_gates
        gradients["vectors"] = embedding_gradient(
            self.weights["vectors"], inputs, d_embeddings.transpose(1, 0, 2)
        )
        return {
            name: gradient / inputs.size for name, gradient in gradients.items()
        }, gru.states[-1]

    def log_likelihoods(
        self, stream: np.ndarray, offsets: np.ndarray, at_a_time: int = UNITS_PER_BATCH
    ) -> np.ndarray:
        """Return each text's natural log probability. Texts are batched by length and processed in windows."""
        lengths = np.diff(offsets)
        inputs = np.roll(stream, 1)
        by_length = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for start in range(0, len(lengths), MAX_LANES):
            active = by_length[start : start + MAX_LANES]
            cursor = 0
            state = None
            while len(active):
                steps = np.arange(
                    cursor,
                    min(cursor + max(1, at_a_time // len(active)), lengths[active[0]]),
                )[:, None]
                mask = steps < lengths[active]
                positions = (offsets[active] + steps) * mask
                _, gru = self._run(inputs[positions], state)
                log_probs, _ = self._predict(
                    append_bias_feature(gru.states).transpose(0, 2, 1)[mask],
                    stream[positions[mask]],
                )
                totals[active] += np.bincount(
                    np.nonzero(mask)[1], log_probs, len(active)
                )
                cursor += len(steps)
                active = active[lengths[active] > cursor]
                state = gru.states[-1, :, : len(active)]
        return totals

    def _run(
        self, inputs: np.ndarray, state: np.ndarray | None
    ) -> tuple[np.ndarray, GRU]:
        embeddings = (
            append_bias_feature(self.weights["vectors"])
            .take(inputs, axis=0)
            .transpose(0, 2, 1)
        )
        state_mask = (inputs != self.end).astype(embeddings.dtype)
        return embeddings, GRU(
            self.weights["state"], self.weights["input"] @ embeddings, state_mask, state
        )

    def _predict(
        self, hidden: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability. Given ``gradients``, fill it and also return the hidden gradient."""
        sizes = np.diff(self.class_bounds)
        classes = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[targets]
        by_class = np.argsort(classes, kind="stable")
        inverse_order = np.empty(len(targets), np.int64)
        inverse_order[by_class] = np.arange(len(targets))
        hidden, targets, classes = (
            hidden.take(by_class, axis=0),
            targets[by_class],
            classes[by_class],
        )
        log_probs = np.zeros(len(targets), hidden.dtype)
        d_hidden = np.zeros_like(hidden)

        def apply_softmax(
            name: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            layer = self.weights[name][outputs]
            label_index = (labels, np.arange(len(labels)))
            logits = layer @ hidden[rows].T
            logits -= logits.max(axis=0)
            log_probs[rows] += logits[label_index]
            probs = np.exp(logits, out=logits)
            total = probs.sum(axis=0)
            log_probs[rows] -= np.log(total)
            if gradients:
                probs *= 1 / total
                probs[label_index] -= 1
                gradients[name][outputs] = probs @ hidden[rows]
                d_hidden[rows] += probs.T @ layer

        apply_softmax("classes", slice(None), slice(None), classes)
        row_bounds = lengths_to_offsets(np.bincount(classes)).tolist()
        unit_bounds = self.class_bounds.tolist()
        for start, stop, low, high in zip(
            row_bounds, row_bounds[1:], unit_bounds, unit_bounds[1:]
        ):
            if stop > start and high - low > 1:
                apply_softmax(
                    "units",
                    slice(low, high),
                    slice(start, stop),
                    targets[start:stop] - low,
                )
        return log_probs[inverse_order], (
            d_hidden.take(inverse_order, axis=0) if gradients else None
        )
