"""A small bidirectional LSTM for batched sequence labeling.

Sequences are concatenated into a single matrix. Time step ``t`` processes item ``t`` of every sequence
that is long enough, so no padding or truncation is needed.
"""

import numpy as np

from gridspark.llm.batches import lengths_to_offsets
from gridspark.llm.optimise import Parameters, sigmoid

DIRECTIONS = ("forward", "backward")


def initial_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize an input projection to ``hidden_size``, one LSTM per direction, and an output layer over all three."""
    shapes = {"projection": (input_size, hidden_size), "read_out": (3 * hidden_size,)}
    for direction in DIRECTIONS:
        shapes |= {
            f"{direction}_input": (hidden_size, 4 * hidden_size),
            f"{direction}_state": (hidden_size, 4 * hidden_size),
        }
    parameters = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    # Gate order is input, forget, output, candidate. A forget bias of 1 makes the cell retain its state initially.
    parameters |= {
        f"{direction}_bias": np.repeat([0, 1, 0, 0], hidden_size)
        for direction in DIRECTIONS
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def logits(
    parameters: Parameters, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (
        _forward_layers(parameters, features, lengths, tapes=None)
        @ parameters["read_out"]
    )


def gradient(
    parameters: Parameters,
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    """Compute the mean cross-entropy gradients for the parameters and features using backpropagation through time."""
    tapes = {direction: [] for direction in DIRECTIONS}
    activations = _forward_layers(parameters, features, lengths, tapes)
    d_logits = (sigmoid(activations @ parameters["read_out"]) - labels) / len(labels)
    projected = np.hsplit(activations, 3)[0]
    d_projected, *d_outputs = np.hsplit(np.outer(d_logits, parameters["read_out"]), 3)
    grads = {"read_out": activations.T @ d_logits}
    for direction, d_output in zip(DIRECTIONS, d_outputs, strict=True):
        d_gates, prev_states = _backprop_through_time(
            tapes[direction], d_output, parameters[f"{direction}_state"]
        )
        grads[f"{direction}_input"], grads[f"{direction}_state"] = (
            projected.T @ d_gates,
            prev_states.T @ d_gates,
        )
        grads[f"{direction}_bias"] = d_gates.sum(axis=0)
        d_projected = d_projected + d_gates @ parameters[f"{direction}_input"].T
    d_preactivation = d_projected * (1 - projected**2)
    return (
        grads | {"projection": features.T @ d_preactivation},
        d_preactivation @ parameters["projection"].T,
    )


def _forward_layers(
    parameters: Parameters,
    features: np.ndarray,
    lengths: np.ndarray,
    tapes: dict | None,
) -> np.ndarray:
    projected = np.tanh(features @ parameters["projection"])
    hidden_size = projected.shape[1]
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, stable=True)
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    activations = [projected]
    for direction, starts, stride in zip(
        DIRECTIONS, (offsets[:-1], offsets[1:] - 1), (1, -1), strict=True
    ):
        gate_inputs = (
            projected @ parameters[f"{direction}_input"]
            + parameters[f"{direction}_bias"]
        )
        outputs = np.empty_like(projected)
        state = cell = np.zeros((len(lengths), hidden_size), projected.dtype)
        for step, batch_size in enumerate(batch_sizes):
            indices = starts[longest_first[:batch_size]] + stride * step
            prev_state = state[:batch_size]
            prev_cell = cell[:batch_size]
            preactivation = (
                gate_inputs[indices] + prev_state @ parameters[f"{direction}_state"]
            )
            input_gate, forget_gate, output_gate = (
                sigmoid(preactivation[:, :-hidden_size])
                .reshape(batch_size, 3, hidden_size)
                .swapaxes(0, 1)
            )
            candidate = np.tanh(preactivation[:, -hidden_size:])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            outputs[indices] = state = output_gate * tanh_cell
            if tapes:
                tapes[direction].append(
                    (
                        indices,
                        prev_state,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        tanh_cell,
                    )
                )
        activations.append(outputs)
    return np.hstack(activations)


def _backprop_through_time(
    tape: list[tuple], d_outputs: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gate pre-activation gradients and the previous hidden state for every item."""
    d_gates = np.empty((len(d_outputs), recurrent_weights.shape[1]), d_outputs.dtype)
    prev_states = np.empty_like(d_outputs)
    d_state_next = np.zeros_like(tape[0][1])
    d_cell_next = np.zeros_like(tape[0][1])
    for (
        indices,
        prev_state,
        prev_cell,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        tanh_cell,
    ) in reversed(tape):
        batch_size = len(indices)
        d_state = d_outputs[indices] + d_state_next[:batch_size]
        d_cell = d_cell_next[:batch_size] + d_state * output_gate * (1 - tanh_cell**2)
        d_gates[indices] = np.hstack(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
        )
        prev_states[indices] = prev_state
        d_state_next[:batch_size], d_cell_next[:batch_size] = (
            d_gates[indices] @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return d_gates, prev_states
