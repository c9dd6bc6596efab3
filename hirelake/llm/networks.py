"""NumPy implementations of recurrent layers, their backward passes and the Adam optimizer.

Sequences are arrays of shape (step, feature, batch). ``keep`` is a (step, batch) mask: 1 carries the previous state
into that step, and 0 resets it.
"""

import numpy as np

Weights = dict[str, np.ndarray]


class GRU:
    """A gated recurrent unit forward pass. ``gates`` holds the input projections and is overwritten in place."""

    GATES = 3

    def __init__(
        self,
        recurrent: np.ndarray,
        gates: np.ndarray,
        keep: np.ndarray,
        state: np.ndarray | None = None,
    ):
        size = recurrent.shape[1]
        self.states = np.empty((len(gates), size, gates.shape[2]), gates.dtype)
        self._first = state = np.zeros_like(self.states[0]) if state is None else state
        self._recurrent = recurrent
        self._gates = gates
        self._keep = keep
        for step, keep_all in enumerate(keep.all(axis=1).tolist()):
            state = state if keep_all else state * keep[step]
            hidden_proj = recurrent @ state
            sigmoid_gates = gates[step, :-size]
            candidate = gates[step, -size:]
            sigmoid_gates += hidden_proj[:-size]
            sigmoid(sigmoid_gates, out=sigmoid_gates)
            candidate += sigmoid_gates[size:] * hidden_proj[-size:]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:size] * (state - candidate),
                out=self.states[step],
            )

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``d_states`` and return the gradients of ``gates`` and the recurrent weights."""
        prev_states = (
            np.concatenate([self._first[None], self.states[:-1]]) * self._keep[:, None]
        )
        update, reset, candidate = np.split(self._gates, self.GATES, axis=1)
        size = prev_states.shape[1]
        d_gates = np.empty_like(self._gates)
        d_hidden_proj = np.empty_like(self._gates)
        d_prev_state = 0
        for step in reversed(range(len(prev_states))):
            d_state = d_states[step] + d_prev_state
            d_skip = d_state * update[step]
            d_candidate = d_state - d_skip
            d_preactivation = np.multiply(
                d_candidate, 1 - candidate[step] ** 2, out=d_gates[step, -size:]
            )
            d_candidate_proj = np.multiply(
                d_preactivation, reset[step], out=d_hidden_proj[step, -size:]
            )
            d_hidden_proj[step, :size] = (
                d_candidate * update[step] * (prev_states[step] - candidate[step])
            )
            d_hidden_proj[step, size:-size] = (
                d_candidate_proj
                * (1 - reset[step])
                * (self._recurrent[-size:] @ prev_states[step])
            )
            d_prev_state = (
                self._recurrent.T @ d_hidden_proj[step] + d_skip
            ) * self._keep[step]
        d_gates[:, :-size] = d_hidden_proj[:, :-size]
        return d_gates, sum_outer_products(d_hidden_proj, prev_states)


class LSTM:
    """A long short-term memory forward pass. ``gates`` holds the input projections and is overwritten in place."""

    GATES = 4

    def __init__(self, recurrent: np.ndarray, gates: np.ndarray, keep: np.ndarray):
        size = recurrent.shape[1]
        self.states, self._cells = np.empty(
            (2, len(gates), size, gates.shape[2]), gates.dtype
        )
        self._recurrent = recurrent
        self._gates = gates
        self._keep = keep
        state = cell = np.zeros_like(self.states[0])
        for step, step_gates in enumerate(gates):
            step_gates += recurrent @ (state * keep[step])
            sigmoid(step_gates[:-size], out=step_gates[:-size])
            np.tanh(step_gates[-size:], out=step_gates[-size:])
            input_gate, forget_gate, output_gate, candidate = step_gates.reshape(
                self.GATES, size, -1
            )
            cell = self._cells[step] = (
                forget_gate * cell * keep[step] + input_gate * candidate
            )
            state = self.states[step] = output_gate * np.tanh(cell)

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``d_states`` and return the gradients of ``gates`` and the recurrent weights."""
        prev_states, prev_cells = (
            _shift_one_step(values) * self._keep[:, None]
            for values in (self.states, self._cells)
        )
        tanh_cells = np.tanh(self._cells)
        d_gates = np.empty_like(self._gates)
        d_state = 0
        d_cell = 0
        for step in reversed(range(len(d_states))):
            input_gate, forget_gate, output_gate, candidate = self._gates[step].reshape(
                self.GATES, *tanh_cells.shape[1:]
            )
            d_state = d_states[step] + d_state
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cells[step] ** 2)
            gate_gradients = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cells[step] * forget_gate * (1 - forget_gate),
                d_state * tanh_cells[step] * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            np.concatenate(gate_gradients, out=d_gates[step])
            d_state = (self._recurrent.T @ d_gates[step]) * self._keep[step]
            d_cell = d_cell * forget_gate * self._keep[step]
        return d_gates, sum_outer_products(d_gates, prev_states)


class Bidirectional:
    """A bidirectional RNN pass over padded sequences. Padding does not affect the states of non-padding steps."""

    DIRECTIONS = {"forward": 1, "backward": -1}

    def __init__(
        self,
        cell: type[GRU | LSTM],
        weights: Weights,
        inputs: np.ndarray,
        valid_mask: np.ndarray,
    ):
        self._weights = weights
        self._inputs = append_bias_feature(inputs)
        self._runs = {}
        for name, stride in self.DIRECTIONS.items():
            keep = _shift_one_step(valid_mask[::stride].astype(inputs.dtype))
            self._runs[name] = cell(
                weights[f"{name}_state"],
                weights[f"{name}_input"] @ self._inputs[::stride],
                keep,
            )
        self.states = np.concatenate(
            [
                self._runs[name].states[::stride]
                for name, stride in self.DIRECTIONS.items()
            ],
            axis=1,
        )

    @classmethod
    def initial(
        cls,
        cell: type[GRU | LSTM],
        inputs: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> Weights:
        shapes = {
            "input": (cell.GATES * hidden_size, inputs + 1),
            "state": (cell.GATES * hidden_size, hidden_size),
        }
        return {
            f"{name}_{part}": random_matrix(rng, *shapes[part])
            for name in cls.DIRECTIONS
            for part in shapes
        }

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Backpropagate ``d_states`` and return the gradients of the inputs and the weights."""
        d_inputs, gradients = 0, {}
        for (name, stride), d_direction in zip(
            self.DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_gates, gradients[f"{name}_state"] = self._runs[name].backward(
                d_direction[::stride]
            )
            gradients[f"{name}_input"] = sum_outer_products(
                d_gates, self._inputs[::stride]
            )
            d_inputs = (
                d_inputs + (self._weights[f"{name}_input"].T @ d_gates)[::stride, :-1]
            )
        return d_inputs, gradients


class Adam:
    """The Adam optimizer (Kingma and Ba) with the default decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5
        learning_rate *= bias_correction / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            # The 1e-20 term keeps the first moment of zero-gradient weights from decaying into slow denormal floats.
            exp_avg += 0.1 * (gradient + 1e-20 - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            self._weights[name] -= (
                learning_rate
                * exp_avg
                / (np.sqrt(exp_avg_sq) + self._epsilon * bias_correction)
            )


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    out = np.tanh(values * 0.5, out=out)
    out *= 0.5
    out += 0.5
    return out


def append_bias_feature(values: np.ndarray) -> np.ndarray:
    """Append a constant feature of 1, whose weight acts as the layer's bias."""
    return np.concatenate([values, np.ones_like(values[:, :1])], axis=1)


def sum_outer_products(d_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the gradient of a weight matrix shared across all time steps and batch elements."""
    return (d_outputs @ inputs.transpose(0, 2, 1)).sum(axis=0)


def embedding_gradient(
    table: np.ndarray, indices: np.ndarray, d_embeddings: np.ndarray
) -> np.ndarray:
    """Return the embedding table gradient for a lookup of ``indices``. ``d_embeddings`` has a row per table column."""
    return np.stack(
        [
            np.bincount(indices.ravel(), d_column.ravel(), len(table))
            for d_column in d_embeddings
        ],
        axis=1,
    ).astype(table.dtype)


def random_matrix(
    rng: np.random.Generator, n_rows: int, n_columns: int, scale: float = 1.0
) -> np.ndarray:
    return rng.normal(0, scale / n_columns**0.5, (n_rows, n_columns)).astype(np.float32)


def _shift_one_step(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:1]), values[:-1]])
