"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

The gates follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays are time-major
with the batch axis last, which keeps each gate's rows contiguous. Both directions are computed in a
single batched matrix multiplication.
"""

from collections.abc import Callable

import numpy as np

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, BackwardFn]:
    """Return one logit per sequence in `inputs` (time, feature, batch), and a backward function.

    `mask` is false at padded positions. The backward function requires `training=True`. It maps the
    loss gradient with respect to the logits to the gradients for the weights and the inputs.
    """
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidir_inputs = _stack_bidirectional(inputs)
    bidir_mask = _stack_bidirectional(mask[:, None].astype(inputs.dtype))
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    cache = []
    for step in range(seq_len):
        input_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset, update = (
            gates[:, :hidden_size],
            gates[:, hidden_size:] * bidir_mask[step],
        )
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        states[step + 1] = states[step] + update * (candidate - states[step])
        if training:
            cache.append((reset, update, candidate, hidden_proj[:, 2 * hidden_size :]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ outputs)
    scores = np.where(mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so applying it before pooling is equivalent to applying it after.
    values = weights["output"] @ outputs
    pooled = (attention * values).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_values = grad_logits * attention
        grad_scores = grad_values * (values - pooled)
        grad_keys = grad_scores[:, None] * weights["query"][:, None] * (1 - keys**2)
        grad_outputs = (
            weights["attention"].T @ grad_keys
            + grad_values[:, None] * weights["output"][:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty(
            (seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_recurrent = 0
        for step in reversed(range(seq_len)):
            reset, update, candidate, candidate_hidden_proj = cache[step]
            grad_state = grad_states[step] + grad_recurrent
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (candidate - states[step]) * update * (1 - update)
            )
            grad_input_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_hidden_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_recurrent = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[step]
            )

        gradients = {
            "input": (grad_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (grad_keys @ outputs.mT).sum(axis=0),
            "query": np.einsum("tb,thb->h", grad_scores, keys),
            "output": np.einsum("tb,thb->h", grad_values, outputs),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._moments = {name: (0.0, 0.0) for name in weights}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_lr = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self._moments[name] = exp_avg, exp_avg_sq
            self._weights[name] -= (
                bias_corrected_lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)
