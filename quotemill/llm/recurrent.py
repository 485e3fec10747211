"""Forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays are laid out as (step, direction, feature, window), so both directions advance in one operation and
the longest axis is innermost.
"""

from typing import NamedTuple

import numpy as np

from quotemill.llm.additive_model import sigmoid

Weights = dict[str, np.ndarray]


class ForwardResult(NamedTuple):
    """The `log_odds` for a batch of windows, plus the activations needed for backpropagation."""

    log_odds: np.ndarray
    inputs: np.ndarray
    present: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def init_weights(
    n_features: int, n_hidden: int, max_length: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Rows of `input` and `recurrent` are ordered: update gate, reset gate, candidate.

    Update gate biases use chrono initialisation (Tallec and Ollivier, 2018), giving the units memory
    timescales from a few steps up to `max_length`.
    """

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    input_weights = sample_weights(2, 3 * n_hidden, n_features + 1)
    input_weights[:, :n_hidden, -1] = -np.linspace(0, np.log(max_length), n_hidden)
    return {
        "input": input_weights,
        "recurrent": sample_weights(2, 3 * n_hidden, n_hidden),
        "attention": sample_weights(2 * n_hidden),
        "output": sample_weights(2 * n_hidden),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, remember: bool = False
) -> ForwardResult:
    """Run the forward pass on `inputs` of shape (step, window, feature). Unpadded `lengths` must be at least 1.

    Padding is masked out of state updates and attention. Set `remember` to cache activations for `backward`.
    """
    n_steps, n_windows, n_features = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    bidir_inputs = np.ones((n_steps, 2, n_features + 1, n_windows), inputs.dtype)
    bidir_inputs[:, 0, :-1] = inputs.transpose(0, 2, 1)
    bidir_inputs[:, 1] = bidir_inputs[::-1, 0]
    is_word = np.arange(n_steps)[:, None] < lengths
    mask = np.stack([is_word, is_word[::-1]], axis=1)[:, :, None].astype(inputs.dtype)

    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    cache = []
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[step]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate_proj = hidden_proj[:, 2 * n_hidden :]
        candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
        if remember:
            cache.append((state, update, reset, candidate_proj, candidate))
        state = state + mask[step] * update * (candidate - state)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state

    scores = np.where(is_word, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ states
    return ForwardResult(
        (attention * values).sum(axis=0) + weights["bias"],
        bidir_inputs,
        mask,
        states,
        attention,
        values,
        cache,
    )


def backward(
    weights: Weights, result: ForwardResult, d_log_odds: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients, given the loss gradient with respect to each window's log-odds."""
    n_hidden = weights["recurrent"].shape[-1]
    d_values = d_log_odds * result.attention
    d_scores = d_values * (result.values - (result.log_odds - weights["bias"]))
    d_concat_states = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        [d_concat_states[:, :n_hidden], d_concat_states[::-1, n_hidden:]], axis=1
    )

    d_input_proj = np.empty(
        (len(d_states), 2, 3 * n_hidden, len(d_log_odds)), d_states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_hidden = np.zeros_like(d_states[0])
    for step in reversed(range(len(d_states))):
        prev_state, update, reset, candidate_proj, candidate = result.steps[step]
        d_hidden = d_hidden + d_states[step]
        d_candidate = d_hidden * result.present[step] * update
        d_pre_tanh = d_candidate * (1 - candidate**2)
        d_gates = [
            d_candidate * (candidate - prev_state) * (1 - update),
            d_pre_tanh * candidate_proj * reset * (1 - reset),
        ]
        np.concatenate([*d_gates, d_pre_tanh], axis=1, out=d_input_proj[step])
        np.concatenate([*d_gates, d_pre_tanh * reset], axis=1, out=d_hidden_proj[step])
        d_hidden = (
            d_hidden - d_candidate + weights["recurrent"].mT @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ result.inputs.mT).sum(axis=0),
        "recurrent": (
            d_hidden_proj @ np.array([step[0] for step in result.steps]).mT
        ).sum(axis=0),
        "attention": np.einsum("sfw,sw->f", result.states, d_scores),
        "output": np.einsum("sfw,sw->f", result.states, d_values),
        "bias": d_log_odds.sum(keepdims=True),
    }
    d_inputs = (weights["input"].mT @ d_input_proj)[:, :, :-1]
    return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(0, 2, 1)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient descent update to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / scale
            )
