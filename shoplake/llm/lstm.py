"""A NumPy long short-term memory (LSTM) layer for batches of variable-length sequences."""

from collections.abc import Callable

import numpy as np

from shoplake.llm.arrays import sort_by_length_desc

BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize the weights. Rows: inputs, hidden state, bias. Columns: input, forget and output gates, candidate."""
    weights = rng.normal(
        0,
        (input_size + hidden_size) ** -0.5,
        (input_size + hidden_size + 1, 4 * hidden_size),
    )
    weights[-1] = np.repeat([0, 1, 0, 0], hidden_size)
    return weights


def lstm(
    inputs: np.ndarray, offsets: np.ndarray, weights: np.ndarray, reverse: bool
) -> tuple[np.ndarray, BackwardFn]:
    """Return the hidden state for each row of ``inputs``, whose sequences are delimited by ``offsets``.

    Also returns a backward function that maps hidden state gradients to input and weight gradients.
    """
    hidden_size = weights.shape[1] // 4
    input_weights = weights[: -hidden_size - 1]
    recurrent_weights = weights[-hidden_size - 1 : -1]
    order, batch_sizes = sort_by_length_desc(np.diff(offsets))
    starts, stride = (offsets[order + 1] - 1, -1) if reverse else (offsets[order], 1)
    gates = inputs @ input_weights + weights[-1]
    # The extra last row stays zero and serves as the initial state of every sequence.
    hidden, cells = np.zeros((2, len(inputs) + 1, hidden_size), gates.dtype)
    previous = np.arange(len(inputs)) - stride
    previous[starts[: batch_sizes[0] if batch_sizes else 0]] = -1

    for step, batch_size in enumerate(batch_sizes):
        rows = starts[:batch_size] + stride * step
        logits = gates[rows] + hidden[previous[rows]] @ recurrent_weights
        gates[rows] = activations = np.hstack(
            [sigmoid(logits[:, :-hidden_size]), np.tanh(logits[:, -hidden_size:])]
        )
        in_gate, forget_gate, out_gate, candidate = activations.reshape(
            batch_size, 4, hidden_size
        ).swapaxes(0, 1)
        cells[rows] = cell = forget_gate * cells[previous[rows]] + in_gate * candidate
        hidden[rows] = out_gate * np.tanh(cell)

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_gates, (d_hidden, d_cells) = np.zeros_like(gates), np.zeros(
            (2, *hidden.shape), gates.dtype
        )
        for step, batch_size in reversed(list(enumerate(batch_sizes))):
            rows = starts[:batch_size] + stride * step
            in_gate, forget_gate, out_gate, candidate = (
                gates[rows].reshape(batch_size, 4, hidden_size).swapaxes(0, 1)
            )
            tanh_cell = np.tanh(cells[rows])
            d_state = d_states[rows] + d_hidden[rows]
            d_cell = d_cells[rows] + d_state * out_gate * (1 - tanh_cell**2)
            d_gates[rows] = np.hstack(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell * cells[previous[rows]] * forget_gate * (1 - forget_gate),
                    d_state * tanh_cell * out_gate * (1 - out_gate),
                    d_cell * in_gate * (1 - candidate**2),
                ]
            )
            d_hidden[previous[rows]], d_cells[previous[rows]] = (
                d_gates[rows] @ recurrent_weights.T,
                d_cell * forget_gate,
            )
        return d_gates @ input_weights.T, np.vstack(
            [inputs.T @ d_gates, hidden[previous].T @ d_gates, d_gates.sum(0)]
        )

    return hidden[:-1], backward
