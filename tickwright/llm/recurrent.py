"""A bidirectional gated recurrent unit (GRU) network in NumPy that labels each byte of a window.

Windows are processed in batches: byte arrays indexed by position and window. The zero byte is
padding and leaves the hidden state unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _TimeStep(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def _forward_pass(
    input_weights: np.ndarray, recurrent_weights: np.ndarray, batch: np.ndarray
) -> Iterator[_TimeStep]:
    """Run the GRU in one direction. Gates use ``(1 + tanh(x)) / 2``, the sigmoid of ``2x``."""
    state = np.zeros(
        (batch.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_bytes in batch:
        gates = input_weights.take(step_bytes, axis=1)
        recurrent_proj = state @ recurrent_weights
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += recurrent_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _TimeStep(state, gates, recurrent_proj[_CANDIDATE])


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    batch: np.ndarray,
    steps: list[_TimeStep],
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from its state gradients."""
    states, gates, recurrent_proj = map(np.array, zip(*steps))
    update, reset, candidate = gates.swapaxes(0, 1)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    # Derivatives of each state with respect to the gate pre-activations and their recurrent terms.
    d_candidate = (1 - update) * (1 - candidate**2)
    d_update = (prev_states - candidate) * 2 * update * (1 - update)
    d_reset = d_candidate * recurrent_proj * 2 * reset * (1 - reset)
    grad_input_proj = np.array([d_update, d_reset, d_candidate])
    grad_recurrent_proj = np.array([d_update, d_reset, d_candidate * reset])

    grad_from_next = 0
    transposed_weights = recurrent_weights.swapaxes(1, 2).copy()
    for position in reversed(range(len(steps))):
        grad_total = grad_states[position] + grad_from_next
        grad_input_proj[:, position] *= grad_total
        grad_recurrent_proj[:, position] *= grad_total
        grad_from_next = grad_total * update[position] + (
            grad_recurrent_proj[:, position] @ transposed_weights
        ).sum(axis=0)

    flat_shape = (3, batch.size, -1)
    one_hot = (np.arange(256, dtype=np.uint8)[:, None] == batch.ravel()).astype(
        states.dtype
    )
    return one_hot @ grad_input_proj.reshape(flat_shape), prev_states.reshape(
        batch.size, -1
    ).T @ grad_recurrent_proj.reshape(flat_shape)


class ByteTagger(NamedTuple):
    """The network weights. The first axis of every array except ``bias`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteTagger:
        input_weights = rng.normal(0, 0.3, (2, 3, 256, hidden_size))
        input_weights[:, _UPDATE] += np.linspace(-1, 2, hidden_size)
        input_weights[:, _UPDATE, 0] = 100
        recurrent_weights = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, 0.1, (2, num_labels, hidden_size))
        return cls(
            *(
                w.astype(np.float32)
                for w in (
                    input_weights,
                    recurrent_weights,
                    output_weights,
                    np.zeros(num_labels),
                )
            )
        )

    @classmethod
    def train(
        cls,
        windows: list[np.ndarray],
        hidden_size: int,
        num_steps: int,
        learning_rate: float = 0.03,
        batch_size: int = 64,
    ) -> ByteTagger:
        """Train with Adam on each label's ``windows`` (rows of bytes), sampling labels evenly."""
        rng = np.random.default_rng(0)
        tagger = cls.random(len(windows), hidden_size, rng)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in tagger
        ]
        for step in range(1, num_steps + 1):
            labels = np.arange(step * batch_size, (step + 1) * batch_size) % len(
                windows
            )
            batch = np.array([rng.choice(windows[label]) for label in labels]).T
            gradients = tagger.gradients(batch, labels)
            clip_divisor = max(
                sum(float(np.sum(gradient**2)) for gradient in gradients) ** 0.5, 1
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                tagger, gradients, moments
            ):
                first_moment += 0.1 * (gradient / clip_divisor - first_moment)
                second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return tagger

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return label probabilities, indexed by label, position and window."""
        state_sequences = (
            [step.state for step in self._run(direction, batch)]
            for direction in range(2)
        )
        return self._softmax(
            [
                np.array(sequence[order])
                for sequence, order in zip(state_sequences, _DIRECTIONS)
            ]
        )

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> ByteTagger:
        """Compute the gradients of the mean per-byte cross-entropy, given each window's label."""
        step_sequences = [list(self._run(direction, batch)) for direction in range(2)]
        states = [
            np.array([s.state for s in sequence[order]])
            for sequence, order in zip(step_sequences, _DIRECTIONS)
        ]
        grad_logits = self._softmax(states)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= (batch != 0) / max(np.count_nonzero(batch), 1)

        grads_by_direction = []
        for direction, order in enumerate(_DIRECTIONS):
            grad_states = np.tensordot(grad_logits, self.outputs[direction], (0, 0))[
                order
            ]
            gru_grads = _backprop_through_time(
                self.recurrent[direction],
                batch[order],
                step_sequences[direction],
                grad_states,
            )
            grads_by_direction.append(
                (*gru_grads, np.tensordot(grad_logits, states[direction], 2))
            )
        return ByteTagger(
            *map(np.array, zip(*grads_by_direction)), grad_logits.sum(axis=(1, 2))
        )

    def _run(self, direction: int, batch: np.ndarray) -> Iterator[_TimeStep]:
        return _forward_pass(
            self.inputs[direction],
            self.recurrent[direction],
            batch[_DIRECTIONS[direction]],
        )

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        seq_len, batch_size, hidden_size = states[0].shape
        scores = self.bias[:, None] + sum(
            weights @ sequence.reshape(-1, hidden_size).T
            for weights, sequence in zip(self.outputs, states)
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, seq_len, batch_size)
