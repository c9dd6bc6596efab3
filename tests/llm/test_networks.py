"""Check analytic gradients against finite differences and test the invariants the models rely on."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.language_network import LanguageNetwork
from hirelake.llm.networks import GRU, LSTM, Adam, Bidirectional
from hirelake.llm.toxicity_network import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    EncodedTexts,
    init_model,
)
from tests.llm.texts import generate_prose


@pytest.fixture
def random():
    return np.random.default_rng(0)


def perturb_weights(weights, rng):
    return {
        name: weight + rng.normal(0, 0.3, weight.shape) if weight.size else weight
        for name, weight in weights.items()
    }


def assert_gradients(loss_fn, weights, gradients, rng):
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss_fn(weights | {name: weights[name] + step}) - loss_fn(
            weights | {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def small_language_network(rng):
    network = LanguageNetwork.initial(1000 / np.arange(1, 201), end=3, seed=0)
    return replace(network, weights=perturb_weights(network.weights, rng))


@pytest.mark.parametrize("cell", [GRU, LSTM])
def test_bidirectional_gradients_match_finite_differences(cell, random):
    weights = perturb_weights(Bidirectional.initial(cell, 3, 4, random), random) | {
        "inputs": random.normal(size=(6, 3, 2))
    }
    sequence_mask = np.arange(6)[:, None] < [6, 3]
    d_states = random.normal(size=(6, 8, 2)) * sequence_mask[:, None]
    forward = lambda params: Bidirectional(
        cell, params, params["inputs"], sequence_mask
    )
    d_inputs, gradients = forward(weights).backward(d_states)
    assert_gradients(
        lambda params: (forward(params).states * d_states).sum(),
        weights,
        gradients | {"inputs": d_inputs},
        random,
    )


@pytest.mark.parametrize("cell", [GRU, LSTM])
def test_hidden_states_use_bidirectional_context_and_ignore_padding(cell, random):
    weights = perturb_weights(Bidirectional.initial(cell, 3, 4, random), random)
    inputs = random.normal(size=(9, 3, 1))
    compute_states = lambda padded_len, seq_len: Bidirectional(
        cell, weights, inputs[:padded_len], np.arange(padded_len)[:, None] < seq_len
    ).states
    assert np.allclose(compute_states(9, 4)[:4], compute_states(4, 4))
    assert not np.allclose(compute_states(9, 9)[0], compute_states(4, 4)[0])


def test_toxicity_network_gradients_match_finite_differences(random):
    model = perturb_weights(init_model(random), random)
    texts = pa.array([generate_prose(100, 1), "a"])
    windows = np.arange(3)
    encoded = EncodedTexts(model, texts)
    d_logits = random.normal(size=3)
    encoded.logits(windows)
    assert_gradients(
        lambda params: EncodedTexts(params, texts).logits(windows) @ d_logits,
        model,
        encoded.gradients(d_logits),
        random,
    )


def test_overlapping_windows_cover_every_word(random):
    encoded = EncodedTexts(
        init_model(random), pa.array(["a " * size for size in range(300)])
    )
    assert STRIDE_WORDS < WINDOW_WORDS
    for size in range(300):
        starts = encoded.starts[encoded.owners == size]
        assert {
            position
            for start in starts
            for position in range(start, min(start + WINDOW_WORDS, size))
        } == set(range(size))
        assert all(starts < size)


def test_language_network_gradients_match_finite_differences(random):
    network = small_language_network(random)
    token_ids = np.array([0, 150, 7, 3, 199, 40, 41, 3])
    gradients, _ = network.gradients(
        np.roll(token_ids, 1)[:, None], token_ids[:, None], None
    )
    loss_fn = lambda params: -replace(network, weights=params).log_likelihoods(
        token_ids, np.array([0, 4, 8])
    ).sum() / len(token_ids)
    assert_gradients(loss_fn, network.weights, gradients, random)


def test_factored_softmax_sums_to_one(random):
    network = small_language_network(random)
    sequences = (np.array([9, token_id, network.end]) for token_id in range(200))
    marginal_prob = sum(
        np.exp(network.log_likelihoods(token_ids, np.array([0, 2])))
        for token_ids in sequences
    )
    assert marginal_prob == pytest.approx(
        np.exp(network.log_likelihoods(np.array([9, network.end]), np.array([0, 1])))
    )


def test_log_likelihood_is_independent_of_window_size(random):
    network = small_language_network(random)
    doc_offsets = np.array([0, 1, 300, 340, 345])
    token_ids = random.integers(4, 200, 345)
    token_ids[doc_offsets[1:] - 1] = network.end
    assert np.allclose(
        network.log_likelihoods(token_ids, doc_offsets, at_a_time=7),
        network.log_likelihoods(token_ids, doc_offsets, 10_000),
    )


def test_language_network_learns_long_range_dependency(random):
    # Each sequence repeats its first token after filler tokens, so predicting the repeat requires the hidden state.
    network = LanguageNetwork.initial(np.ones(4), end=3, seed=0)
    first_tokens = random.integers(0, 2, 4000)
    optimiser = Adam(network.weights)
    for _ in range(8):
        network.train(
            np.concatenate([[token, 2, 2, 2, token, 3] for token in first_tokens]),
            optimiser,
            0.02,
        )
    match_log_prob, mismatch_log_prob = network.log_likelihoods(
        np.array([0, 2, 2, 2, 0, 3, 0, 2, 2, 2, 1, 3]), np.array([0, 6, 12])
    )
    assert np.exp(match_log_prob) > 0.4 > 0.05 > np.exp(mismatch_log_prob)
