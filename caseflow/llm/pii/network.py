"""A NumPy implementation of a character-level BiLSTM with a linear-chain CRF (Lample et al., 2016).

The input and forget gates are coupled (Greff et al., 2017). This bounds each cell state to [-1, 1], so a
network trained on short windows behaves consistently on long ones. Arrays are time-major, with the batch (window)
axis last. Training stores the states of all steps; inference stores only the latest, which fits in the CPU cache.
"""

import string
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from caseflow.llm.pii.patterns import KINDS

# Tag 0 marks non-PII text. The remaining tags follow the order of KINDS.
OUTSIDE = 0
N_TAGS = 1 + len(KINDS)

_EMBEDDING_SIZE = 8
_SHARED_INIT_GROUPS = (string.ascii_lowercase.encode(), string.ascii_uppercase.encode())
# All digits share one embedding, because the specific digits in a value do not indicate its kind.
_SYMBOL_NORMALIZATION = np.frombuffer(
    bytes.maketrans(b"123456789", b"000000000"), np.uint8
)


class _Trace(NamedTuple):
    states: np.ndarray
    gates: list[np.ndarray]
    cells: list[np.ndarray]


class Network(NamedTuple):
    """Model weights. Per direction, ``recurrent`` maps [previous output, symbol embedding, 1] to the gates."""

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, hidden_size: int, rng: np.random.Generator) -> "Network":
        """Initialize random weights. Letters of the same case start with the same embedding."""
        embedding = rng.normal(0, 1, (_EMBEDDING_SIZE, 256))
        for group in _SHARED_INIT_GROUPS:
            embedding[:, list(group)] = embedding[:, [group[0]]]
        embedding[:, 128:] = embedding[:, [ord("a")]]
        recurrent = rng.normal(
            0, 0.2, (2, 3 * hidden_size, hidden_size + _EMBEDDING_SIZE + 1)
        )
        readout = rng.normal(0, 0.2, (2, N_TAGS, hidden_size))
        weights = (embedding, recurrent, readout, 3 * np.eye(N_TAGS, 1), np.eye(N_TAGS))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return emission scores shaped (time, tag, window) for ``symbols`` shaped (time, window).

        The first and last ``margin`` symbols are context only. They are not scored, so each direction stops early.
        """
        n_steps, n_windows = symbols.shape
        scores = np.empty((n_steps - 2 * margin, N_TAGS, n_windows), self.readout.dtype)
        for score, output in zip(
            scores, islice(self._outputs(0, symbols), margin, None)
        ):
            np.matmul(self.readout[0], output, out=score)
        for score, output in zip(
            scores[::-1], islice(self._outputs(1, symbols[::-1]), margin, None)
        ):
            score += self.readout[1] @ output
            score += self.bias
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean loss per symbol (CRF negative log-likelihood plus tag cross-entropy) and its gradient.

        The cross-entropy term makes the emissions discriminative on their own, so decoding can prune most text early.
        """
        trace = self._run(symbols)
        emissions = self._read_out(trace.states)
        loss, d_emissions, d_transitions = _tagging_loss(
            emissions, self.transitions, tags
        )
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        outputs = trace.states[1:, :, : self._hidden]
        d_gates = self._back_through_time(trace, self.readout.swapaxes(1, 2) @ d_scores)
        d_inputs = self.recurrent[:, :, self._hidden : -1].swapaxes(1, 2) @ d_gates
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        symbol_ids = _SYMBOL_NORMALIZATION[symbols].ravel()
        gradients = (
            np.array(
                [np.bincount(symbol_ids, row.ravel(), 256) for row in d_embedded],
                emissions.dtype,
            ),
            (d_gates @ trace.states[:-1].swapaxes(2, 3)).sum(axis=0),
            (d_scores @ outputs.swapaxes(2, 3)).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        )
        return loss / tags.size, Network(*(grad / tags.size for grad in gradients))

    @property
    def _hidden(self) -> int:
        return self.readout.shape[2]

    def _outputs(self, direction: int, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one direction's output per step, shaped (unit, window). Each step overwrites the same buffer."""
        hidden_size = self._hidden
        weights = self.recurrent[direction]
        embedding = self.embedding.take(_SYMBOL_NORMALIZATION, axis=1)
        gates, state = (
            np.zeros((size, symbols.shape[1]), weights.dtype) for size in weights.shape
        )
        output = state[:hidden_size]
        embedded = state[hidden_size:-1]
        sigmoids = gates[: 2 * hidden_size]
        input_gate, output_gate, candidate = np.split(gates, 3)
        cell, state[-1] = np.zeros_like(output), 1
        for step_symbols in symbols:
            # Byte indices are always in range, and mode="wrap" avoids the extra copy NumPy makes by default.
            embedding.take(step_symbols, axis=1, out=embedded, mode="wrap")
            np.tanh(np.matmul(weights, state, out=gates), out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate -= cell
            candidate *= input_gate
            cell += candidate
            np.tanh(cell, out=output)
            output *= output_gate
            yield output

    def _run(self, symbols: np.ndarray) -> _Trace:
        """Run the forward pass for both directions together, saving the activations for backpropagation."""
        (n_steps, n_windows), hidden_size = symbols.shape, self._hidden
        states = np.empty(
            (n_steps + 1, 2, self.recurrent.shape[2], n_windows), self.recurrent.dtype
        )
        embedded = (
            self.embedding.T[_SYMBOL_NORMALIZATION].take(symbols, axis=0).swapaxes(1, 2)
        )
        states[:-1, 0, hidden_size:-1] = embedded
        states[:-1, 1, hidden_size:-1] = states[-2::-1, 0, hidden_size:-1]
        states[:, :, -1], states[0, :, :hidden_size] = 1, 0
        cell = np.zeros_like(states[0, :, :hidden_size])
        trace = _Trace(states, [], [cell])
        for step in range(n_steps):
            gates = self.recurrent @ states[step]
            np.tanh(gates, out=gates)
            # Scale and shift tanh to get a sigmoid for the input and output gates.
            gates[:, : 2 * hidden_size] *= 0.5
            gates[:, : 2 * hidden_size] += 0.5
            input_gate = gates[:, :hidden_size]
            output_gate = gates[:, hidden_size : 2 * hidden_size]
            candidate = gates[:, 2 * hidden_size :]
            cell = cell + input_gate * (candidate - cell)
            np.multiply(
                output_gate, np.tanh(cell), out=states[step + 1, :, :hidden_size]
            )
            trace.gates.append(gates)
            trace.cells.append(cell)
        return trace

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        scores = self.readout[0] @ states[1:, 0, : self._hidden]
        scores += (self.readout[1] @ states[1:, 1, : self._hidden])[::-1]
        scores += self.bias
        return scores

    def _back_through_time(self, trace: _Trace, d_outputs: np.ndarray) -> np.ndarray:
        """Backpropagate the output gradients through time and return the gradients of the gate pre-activations."""
        input_gate, output_gate, candidate = np.split(np.array(trace.gates), 3, axis=2)
        cells = np.array(trace.cells)
        tanh_cells = np.tanh(cells[1:])
        output_wrt_cell = output_gate * (1 - tanh_cells**2)
        cell_wrt_input_gate = (
            (candidate - cells[:-1]) * 2 * input_gate * (1 - input_gate)
        )
        output_wrt_output_gate = tanh_cells * 2 * output_gate * (1 - output_gate)
        cell_wrt_candidate = input_gate * (1 - candidate**2)
        hidden_weights_t = self.recurrent[:, :, : self._hidden].swapaxes(1, 2).copy()
        d_gates, d_cell, d_recurrent_output = [], 0, 0
        for step in reversed(range(len(d_outputs))):
            d_output = d_outputs[step] + d_recurrent_output
            d_cell = d_cell + d_output * output_wrt_cell[step]
            gate_grads = (
                d_cell * cell_wrt_input_gate[step],
                d_output * output_wrt_output_gate[step],
                d_cell * cell_wrt_candidate[step],
            )
            d_gates.append(np.concatenate(gate_grads, axis=1))
            d_cell = d_cell * (1 - input_gate[step])
            d_recurrent_output = hidden_weights_t @ d_gates[-1]
        return np.array(d_gates[::-1])


def fit(
    symbols: np.ndarray,
    tags: np.ndarray,
    hidden_size: int,
    n_steps: int,
    seed: int,
    batch_size: int = 32,
) -> Network:
    """Train with Adam on inputs shaped (window, time). The learning rate decays linearly to zero."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, gradients = network.loss_and_gradient(
            symbols[batch_indices].T, tags[batch_indices].T
        )
        learning_rate = (
            0.05
            * (1 - step / (n_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
    return network


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for ``emissions`` shaped (time, tag), assuming ``OUTSIDE`` tags before and after."""
    trellis = np.empty_like(emissions, float)
    scores = transitions[OUTSIDE]
    for step, emission in enumerate(emissions):
        trellis[step] = scores + emission
        scores = (trellis[step, :, None] + transitions).max(axis=0)
    tags = np.empty(len(emissions), int)
    next_tag = OUTSIDE
    for step in reversed(range(len(emissions))):
        tags[step] = next_tag = (trellis[step] + transitions[:, next_tag]).argmax()
    return tags


def _tagging_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total loss and its gradients with the forward-backward algorithm, scaling each step to sum to 1."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    rescaled = exp_emissions / scales
    for step in range(len(tags) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (rescaled[step] * backward[step])
    one_hot = (tags[:, None] == np.arange(N_TAGS)[:, None]).astype(exp_emissions.dtype)
    observed_transitions = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (rescaled * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    normalizers = exp_emissions.sum(axis=1, keepdims=True)
    loss = (
        np.log(scales * normalizers).sum()
        - 2 * (emissions * one_hot).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        forward * backward + exp_emissions / normalizers - 2 * one_hot,
        expected_transitions - observed_transitions,
    )
