"""The forward-backward algorithm for a hidden Markov model, vectorised over a batch of texts.

Every text ends with the symbol ``END``, which only state 0 emits. This resets the chain, so
concatenated texts stay independent. The stream is reshaped into equal-length lanes, which NumPy
processes in lockstep. Lane boundaries lose no accuracy: each lane starts from an estimate and is
recomputed until its initial vector matches its neighbour's final one. The chain mixes quickly, so a
short warm-up usually gives the right estimate. Very long texts are processed one slice at a time.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from fundwatch.llm.arrays import BufferPool

END = 0

_LANE_LENGTH = 256
_LANES_PER_SLICE = 1000
_RUN_UP = 64
_ROUNDING = 1e-12
_STEPS_BETWEEN_RESCALING = 4
_RESCALED = slice(_STEPS_BETWEEN_RESCALING - 1, None, _STEPS_BETWEEN_RESCALING)
_TRANSITION_PRIOR = 0.1
_PAIR_STARTS = 3
_PAIR_ROUNDS = 150


@dataclass(frozen=True)
class HiddenMarkov:
    """``transition[i, j]`` is P(state j | state i); ``emission[s, j]`` is P(symbol s | state j)."""

    transition: np.ndarray
    emission: np.ndarray
    room: BufferPool = field(default_factory=BufferPool)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkov":
        """Run the M-step on counts in the layout returned by ``expected_counts``.

        Each symbol gets a pseudocount of one, split across states according to their total counts.
        """
        transition_counts, emission_counts = np.split(counts, [counts.shape[1]])
        emission = estimate_emission_probs(
            emission_counts, emission_counts[1:].sum(axis=0), len(emission_counts) - 1
        )
        emission[END] = np.eye(len(transition_counts))[0]
        return cls(estimate_transition_probs(transition_counts), emission)

    def for_symbols(
        self, symbols: np.ndarray, buffer_pool: BufferPool
    ) -> "HiddenMarkov":
        """Return the model restricted to ``symbols``, reindexed in the given order."""
        emission = buffer_pool.array("emission", len(self.transition), len(symbols))
        self._by_state.take(symbols, axis=1, out=emission, mode="clip")
        return HiddenMarkov(self.transition, emission.T, buffer_pool)

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return log10 P(symbol | preceding symbols of its text) for each symbol in a stream."""
        initial = np.eye(len(self.transition))[0]
        probabilities = []
        for chunk in _split_stream(symbols):
            forward, scales = self._recursion(
                self._likelihood(_reshape_to_lanes(chunk)), initial
            )
            initial = forward[-1, :, -1].copy()
            sums = forward.sum(axis=1)
            probabilities.append(
                (scales * sums[1:] / sums[:-1]).T.ravel()[: len(chunk)]
            )
        return np.log10(np.concatenate(probabilities))

    def expected_counts(self, symbols: np.ndarray) -> tuple[np.ndarray, float]:
        """Run the E-step and return the expected counts and the stream's log10 probability.

        The counts have one transition row per state, followed by one emission row per symbol. They
        are backed by a pooled buffer, so the next call overwrites them.
        """
        n_states = len(self.transition)
        slices = _split_stream(symbols)
        final_betas = [np.ones(n_states) for _ in slices]
        for i in reversed(range(1, len(slices))):
            if slices[i - 1][-1] != END:
                reversed_likelihood = self._likelihood(_reshape_to_lanes(slices[i]))[
                    ::-1
                ]
                final_betas[i - 1][:] = self._recursion(
                    reversed_likelihood, final_betas[i], -1
                )[0][-1, :, 0]

        counts = self.room.array("counts", n_states, n_states + len(self.emission)).T
        counts.fill(0)
        transition_weights = np.zeros((n_states, n_states))
        initial = np.eye(n_states)[0]
        log_probability = 0.0
        for chunk, next_beta in zip(slices, final_betas):
            lanes = _reshape_to_lanes(chunk)
            likelihood = self._likelihood(lanes)
            forward, scales = self._recursion(likelihood, initial)
            chunk_weights, occupancy = self._smoothed(
                lanes, likelihood, forward, scales, next_beta
            )
            counts[n_states + END, 0] += np.count_nonzero(lanes == END)
            for state in range(1, n_states):
                np.add.at(
                    counts[n_states:, state], lanes.ravel(), occupancy[:, state].ravel()
                )
            transition_weights = transition_weights + chunk_weights
            initial = forward[-1, :, -1].copy()
            log_probability += np.log10(scales[_RESCALED]).sum()

        # Exclude the empty texts that pad the last lane of each slice.
        n_padding = sum(-len(chunk) % _LANE_LENGTH for chunk in slices)
        counts[:n_states] = transition_weights * self.transition
        counts[[0, n_states + END], 0] -= n_padding
        return counts, log_probability - n_padding * np.log10(self.transition[0, 0])

    @cached_property
    def _by_state(self) -> np.ndarray:
        return np.ascontiguousarray(self.emission.T)

    def _likelihood(self, lanes: np.ndarray, name: str = "likelihood") -> np.ndarray:
        """Return emission probabilities indexed by step, state and lane."""
        likelihood = self.room.array(name, len(self.transition), *lanes.shape)
        return self._by_state.take(lanes, axis=1, out=likelihood, mode="clip").swapaxes(
            0, 1
        )

    def _smoothed(
        self,
        lanes: np.ndarray,
        likelihood: np.ndarray,
        forward: np.ndarray,
        scales: np.ndarray,
        next_beta: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``_backward_pass`` transition weights and P(state | text) by step, state and lane.

        The backward recursion is linear in its starting vector, so a lane with an inaccurate
        estimate is corrected by rerunning it on the residual and adding the result. The posteriors
        overwrite ``likelihood`` in place.
        """
        _, n_states, n_lanes = likelihood.shape

        def propagate_backward(weighted_betas: np.ndarray) -> np.ndarray:
            final_betas = self.transition @ np.column_stack(
                [weighted_betas[:, 1:], next_beta]
            )
            return final_betas / (final_betas * forward[-1]).sum(axis=0)

        warmup = self.room.array("again", _RUN_UP + 1, n_states, n_lanes)
        _forward_pass(self.transition, likelihood[_RUN_UP - 1 :: -1], 1, warmup)
        final_betas = propagate_backward(warmup[-1])
        occupancy = likelihood
        transition_weights, weighted_betas = _backward_pass(
            self.transition, occupancy, forward, scales, final_betas
        )
        while True:
            residual = propagate_backward(weighted_betas) - final_betas
            unconverged = np.flatnonzero(
                (abs(residual) > _ROUNDING * abs(final_betas)).any(axis=0)
            )
            if not len(unconverged):
                return transition_weights, occupancy
            correction = self._likelihood(lanes[:, unconverged], "way -1")
            residual = residual[:, unconverged]
            forward_subset = self.room.array(
                "again", len(forward), n_states, len(unconverged)
            )
            forward.take(unconverged, axis=2, out=forward_subset, mode="clip")
            weight_delta, beta_delta = _backward_pass(
                self.transition,
                correction,
                forward_subset,
                scales[:, unconverged],
                residual,
            )
            transition_weights += weight_delta
            final_betas[:, unconverged] += residual
            weighted_betas[:, unconverged] += beta_delta
            for state in range(1, n_states):
                occupancy[:, state, unconverged] += correction[:, state]

    def _recursion(
        self, likelihood: np.ndarray, initial: np.ndarray, direction: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors before and after each step, and their scaling factors.

        Runs backwards if ``direction`` is -1.
        """
        matrix = self.transition.T if direction > 0 else self.transition
        vectors = self.room.array(
            f"way {direction}", _LANE_LENGTH + 1, *likelihood.shape[1:]
        )

        def propagate_boundaries(end_vectors: np.ndarray) -> np.ndarray:
            start_vectors = np.roll(end_vectors, direction, axis=1)
            start_vectors[:, min(direction, 0)] = initial
            return start_vectors

        _forward_pass(matrix, likelihood[-_RUN_UP:], 1, vectors)
        scales = _forward_pass(
            matrix, likelihood, propagate_boundaries(vectors[_RUN_UP]), vectors
        )
        while True:
            start_vectors = propagate_boundaries(vectors[-1])
            unconverged = np.flatnonzero(
                (abs(vectors[0] - start_vectors) > _ROUNDING * start_vectors).any(
                    axis=0
                )
            )
            if not len(unconverged):
                return vectors, scales
            recomputed = self.room.array(
                "again", _LANE_LENGTH + 1, len(matrix), len(unconverged)
            )
            emission_probs = (step[:, unconverged] for step in likelihood)
            scales[:, unconverged] = _forward_pass(
                matrix, emission_probs, start_vectors[:, unconverged], recomputed
            )
            for current, updated in zip(vectors, recomputed):
                current[:, unconverged] = updated


def estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition probabilities from transition counts."""
    counts = counts + _TRANSITION_PRIOR
    return counts / counts.sum(axis=1, keepdims=True)


def estimate_emission_probs(
    counts: np.ndarray, totals: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Estimate smoothed emission probabilities from emission counts.

    ``totals`` holds each state's total count over all ``n_symbols`` symbols other than ``END``.
    """
    prior = (totals + 1) / (totals + 1).sum()
    emission = (counts + prior) / (totals + n_symbols * prior)
    emission[:, 0] = 0
    return emission


def fit_to_bigrams(bigram_counts: np.ndarray, n_states: int) -> HiddenMarkov:
    """Fit an initial model to bigram counts, with ``n_states`` states in addition to state 0.

    Keeps the best of several expectation-maximisation restarts on the bigrams alone. This requires
    no pass over the texts, and separates states by both topic and position within a phrase.
    """
    total_states = n_states + 1
    counts = bigram_counts + 1 / bigram_counts.size
    emission_mask = np.equal.outer(
        np.arange(len(bigram_counts)) == END, np.arange(total_states) == 0
    )

    def fit(seed: int) -> tuple[float, np.ndarray]:
        emission_counts = (
            np.random.default_rng(seed).exponential(size=emission_mask.shape)
            * emission_mask
        )
        transition_counts = np.ones((total_states, total_states))
        for _ in range(_PAIR_ROUNDS):
            emission = emission_counts / emission_counts.sum(axis=0)
            ratio = counts / (emission @ transition_counts @ emission.T)
            next_weights = ratio @ emission
            prev_weights = ratio.T @ emission
            emission_counts = (
                emission
                * (
                    next_weights @ transition_counts.T
                    + prev_weights @ transition_counts
                )
                / 2
                + 1e-12 * emission_mask
            )
            transition_counts = transition_counts * (emission.T @ next_weights) + 1e-12
        return (counts * np.log(ratio)).sum(), np.vstack(
            [transition_counts, emission_counts]
        )

    _, best_counts = min(map(fit, range(_PAIR_STARTS)), key=lambda result: result[0])
    return HiddenMarkov.from_counts(best_counts)


def _reshape_to_lanes(stream: np.ndarray) -> np.ndarray:
    """Reshape a stream to (step, lane), padding the last lane with zeros (empty texts)."""
    return (
        np.pad(stream, (0, -len(stream) % _LANE_LENGTH))
        .reshape(-1, _LANE_LENGTH)
        .T.copy()
    )


def _split_stream(stream: np.ndarray) -> list[np.ndarray]:
    """Split a stream into slices of bounded size. A text is split only if it exceeds that size."""
    slices = []
    while len(stream):
        chunk = stream[: _LANE_LENGTH * _LANES_PER_SLICE]
        slices.append(chunk[: len(chunk) - np.argmax(chunk[::-1] == END)])
        stream = stream[len(slices[-1]) :]
    return slices


def _forward_pass(
    matrix: np.ndarray,
    likelihood: Iterable[np.ndarray],
    start_vectors: np.ndarray | int,
    out: np.ndarray,
) -> np.ndarray:
    """Run the scaled recursion per lane, write the vectors to ``out`` and return the scales."""
    out[0], scales = start_vectors, np.ones((_LANE_LENGTH, out.shape[2]))
    for step, emission_probs in enumerate(likelihood, 1):
        joint = np.matmul(matrix, out[step - 1], out=out[step])
        joint *= emission_probs
        if step % _STEPS_BETWEEN_RESCALING == 0:
            joint /= joint.sum(axis=0, out=scales[step - 1])
    return scales


def _backward_pass(
    transition: np.ndarray,
    likelihood: np.ndarray,
    forward: np.ndarray,
    scales: np.ndarray,
    final_betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the backward recursion per lane, reusing the forward pass's scaling factors.

    With shared scaling, ``forward * backward`` has the same sum at every step. The product
    overwrites the step's ``likelihood`` while it is still in the CPU cache, because tasks compete
    for memory bandwidth. Returns the expected transition counts divided by ``transition`` and, for
    each lane's first step, P(current and subsequent symbols | state) up to a constant factor.
    """
    transition_weights = np.zeros(transition.shape)
    backward = final_betas.copy()
    weighted_betas = np.empty(final_betas.shape)
    for step in reversed(range(len(likelihood))):
        np.multiply(likelihood[step], backward, out=weighted_betas)
        np.multiply(forward[step + 1], backward, out=likelihood[step])
        if (step + 1) % _STEPS_BETWEEN_RESCALING == 0:
            weighted_betas *= 1 / scales[step]
        np.matmul(transition, weighted_betas, out=backward)
        transition_weights += forward[step] @ weighted_betas.T
    return transition_weights, weighted_betas
