"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

``tokens`` is a time-major batch with one window of bytes per column, so each time step is a single vectorized
operation over all windows. A window's initial states are the two hidden states, one per direction, passed in from
its neighbouring windows.

The gates use the softsign activation, which is much cheaper than tanh.
"""

from dataclasses import dataclass

import numpy as np

from farebox.llm.adam import minimize

# Padding token for short windows. Its update gate is closed, so the hidden state passes through unchanged.
PAD = 256
_CLOSED_GATE_LOGIT = -1e30
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
# Small enough for a chunk's hidden states to fit in the CPU cache.
_STEPS_PER_CHUNK = 8


@dataclass(frozen=True)
class BiGRU:
    inputs: np.ndarray  # shape: (direction, gate, token, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label,)

    @classmethod
    def random(
        cls,
        n_labels: int,
        n_units: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiGRU":
        inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, n_units))
        # Stagger the update gate biases so the units start with memory timescales from short to long.
        inputs[:, _UPDATE] -= np.linspace(0, 8, n_units)
        inputs[:, _UPDATE, PAD] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, n_units**-0.5, (2, 3, n_units, n_units))
        outputs = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
        return cls(
            *(
                param.astype(dtype)
                for param in (inputs, recurrent, outputs, np.zeros(n_labels))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, time, window). Padded positions are zero."""
        return self.read(tokens, self.no_entries(tokens.shape[1]))[0]

    def no_entries(self, n_windows: int) -> np.ndarray:
        return np.zeros((2, n_windows, self.inputs.shape[-1]), self.inputs.dtype)

    def read(
        self, tokens: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass. Return the probabilities and each window's final hidden state in both directions."""
        logits = np.zeros((len(self.bias), *tokens.shape), self.bias.dtype)
        final_states = initial_states.copy()
        for direction, order in enumerate(_DIRECTIONS):
            for start in range(0, len(tokens), _STEPS_PER_CHUNK):
                chunk = slice(start, start + _STEPS_PER_CHUNK)
                states = self._states(
                    direction, tokens[order][chunk], final_states[direction]
                )
                logits[:, order][:, chunk] += self._scores(direction, states)
                final_states[direction] = states[-1]
        return self._softmax(tokens, logits), final_states

    def guess_exits(self, tokens: np.ndarray, steps: int) -> np.ndarray:
        """Approximate the final states of ``read`` using only the last ``steps`` time steps in each direction."""
        zero_state = self.no_entries(tokens.shape[1])[0]
        return np.stack(
            [
                self._states(direction, tokens[order][-steps:], zero_state)[-1]
                for direction, order in enumerate(_DIRECTIONS)
            ]
        )

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray, hidden: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean per-byte cross-entropy, where each byte takes its window's label.

        ``hidden`` supplies the initial states and is overwritten in place with the final states.
        """
        caches, hidden = ([], []), (
            self.no_entries(len(labels)) if hidden is None else hidden
        )
        states = [
            self._states(direction, tokens[order], hidden[direction], caches[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        hidden[:] = [sequence[-1] for sequence in states]
        grad_logits = self._softmax(
            tokens, self._scores(0, states[0]) + self._scores(1, states[1])[:, ::-1]
        )
        grad_logits[labels, :, np.arange(len(labels))] -= (tokens != PAD).T
        grad_logits /= np.count_nonzero(tokens != PAD)

        grad_inputs, grad_recurrent, grad_outputs = (
            np.empty_like(param) for param in self.weights[:3]
        )
        for direction, order in enumerate(_DIRECTIONS):
            grad_outputs[direction] = np.einsum(
                "ltw,twu->lu", grad_logits[:, order], states[direction][1:]
            )
            grad_states = np.einsum(
                "ltw,lu->twu", grad_logits[:, order], self.outputs[direction]
            )
            grad_inputs[direction], grad_recurrent[direction] = self._backward(
                direction,
                tokens[order],
                states[direction],
                caches[direction],
                grad_states,
            )
        return grad_inputs, grad_recurrent, grad_outputs, grad_logits.sum((1, 2))

    def _states(
        self,
        direction: int,
        tokens: np.ndarray,
        initial_state: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return the initial hidden state followed by the hidden state after each time step."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty((len(tokens) + 1, *initial_state.shape), inputs.dtype)
        states[0] = initial_state
        for t, step_tokens in enumerate(tokens):
            state, next_state = states[t], states[t + 1]
            input_proj = inputs.take(step_tokens, axis=1)
            hidden_proj = state @ recurrent
            gates, (update, reset, candidate) = input_proj[:_CANDIDATE], input_proj
            gates += hidden_proj[:_CANDIDATE]
            _softsign_inplace(gates)
            gates *= 0.5
            gates += 0.5
            candidate += reset * hidden_proj[_CANDIDATE]
            _softsign_inplace(candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _scores(self, direction: int, states: np.ndarray) -> np.ndarray:
        flat_states = states[1:].reshape(-1, states.shape[-1])
        return (self.outputs[direction] @ flat_states.T).reshape(
            -1, len(states) - 1, states.shape[1]
        )

    def _softmax(self, tokens: np.ndarray, logits: np.ndarray) -> np.ndarray:
        logits += self.bias[:, None, None]
        logits -= logits.max(0)
        np.exp(logits, out=logits)
        logits *= (tokens != PAD) / logits.sum(0)
        return logits

    def _backward(
        self,
        direction: int,
        tokens: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients through time to the input and recurrent weights."""
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        grad_input_proj = np.empty((len(tokens), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_from_next = 0
        for t in reversed(range(len(tokens))):
            (update, reset, candidate, hidden_proj), state = cache[t], states[t]
            grad_state = grad_states[t] + grad_from_next
            grad_candidate = grad_state * update
            grad_input_proj[t, _CANDIDATE] = grad_candidate * _softsign_derivative(
                candidate
            )
            grad_input_proj[t, _UPDATE] = (
                grad_state
                * (candidate - state)
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            grad_input_proj[t, _RESET] = (
                grad_input_proj[t, _CANDIDATE]
                * hidden_proj
                * _softsign_derivative(2 * reset - 1)
                / 2
            )
            grad_hidden_proj = grad_input_proj[t].copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += state.T @ grad_hidden_proj
            grad_from_next = (
                grad_state
                - grad_candidate
                + (grad_hidden_proj @ recurrent_transposed).sum(0)
            )

        shape = self.inputs[direction].shape
        flat_indices = (
            np.arange(3)[:, None, None] * shape[1] + tokens[:, None, :, None]
        ) * shape[2] + np.arange(shape[2])
        return (
            np.bincount(
                flat_indices.ravel(), grad_input_proj.ravel(), np.prod(shape)
            ).reshape(shape),
            grad_recurrent,
        )


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply the softsign activation in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


def train(
    examples: list[list[bytes]],
    n_units: int,
    window_size: int,
    steps: int,
    batch_size: int,
    seed: int,
) -> BiGRU:
    """Train a network on ``examples[label]``. Labels are sampled uniformly, and a quarter of the windows are truncated.

    Half of the windows start from the final states of an unrelated window, so the model learns to handle language
    switches.
    """
    rng = np.random.default_rng(seed)
    network = BiGRU.random(len(examples), n_units, rng)
    hidden = network.no_entries(batch_size)

    def compute_batch_gradients() -> tuple[np.ndarray, ...]:
        tokens = np.full((window_size, batch_size), PAD)
        labels = rng.integers(len(examples), size=batch_size)
        lengths = np.minimum(rng.integers(1, 4 * window_size, batch_size), window_size)
        for i, (label, length) in enumerate(zip(labels, lengths)):
            text = examples[label][rng.integers(len(examples[label]))]
            start = rng.integers(max(len(text) - length, 0) + 1)
            crop = np.frombuffer(text[start : start + length], np.uint8)
            tokens[: len(crop), i] = crop
        hidden[rng.random((2, batch_size)) < 0.5] = 0
        return network.gradients(tokens, labels, hidden)

    minimize(network.weights, compute_batch_gradients, steps, rate=0.05)
    return network
