"""Weighted word shingles, ProbMinHash signatures and exact similarity.

A text is represented as a frequency distribution over its shingles. Texts are compared by the
probability Jaccard index (Moulton and Jiang, 2018), which equals the standard Jaccard index when no
shingle repeats. Signatures follow Ertl, "ProbMinHash" (2020): two signatures match at each
position with a probability equal to that index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from fundwatch.llm.words import WHITE_SPACE, split_words


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text, with weights that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` words. A shorter or empty text yields a single shingle."""
        words = split_words(texts, WHITE_SPACE, unspaced=True)
        n_words = np.diff(words.bounds)
        padded_offsets = sizes_to_offsets(np.maximum(n_words, width))
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded_hashes[offset : offset + len(rolling_hashes)]
            )

        counts = np.diff(padded_offsets) - width + 1
        hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
        bounds = sizes_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_offsets = np.flatnonzero(is_run_start)
        bounds = np.searchsorted(run_offsets, bounds)
        return cls(
            hashes[run_offsets[:-1]],
            np.diff(run_offsets) / counts[offsets_to_segment_ids(bounds)],
            bounds,
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` shingle hashes for each text.

        Each shingle's hash seeds a Poisson process with a rate equal to its weight, and assigns
        each arrival a random signature position. A position keeps the shingle that arrives first.
        A process stops once it passes the text's largest per-position minimum, since later
        arrivals cannot change the signature.
        """
        n_texts = len(self.bounds) - 1
        min_times = np.full(n_texts * size, np.inf)
        signatures = np.zeros(n_texts * size, np.uint64)
        text_idx = offsets_to_segment_ids(self.bounds)
        hashes = self.hashes
        weights = self.weights
        elapsed, n_drawn = np.zeros(len(text_idx)), 0
        while len(text_idx):
            draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
            random_bits = mix64(hashes + draws[:, None] * GOLDEN_GAMMA)
            wait_times = -np.log(((random_bits >> 20).view(np.int64) + 0.5) * 2.0**-44)
            wait_times[0] += elapsed
            cumulative_waits = (
                np.cumsum(wait_times, axis=0) if len(draws) > 1 else wait_times
            )
            arrival_times = cumulative_waits / weights
            positions = text_idx * size + (
                (random_bits & 2**20 - 1).view(np.int64) * size >> 20
            )

            np.minimum.at(min_times, positions.ravel(), arrival_times.ravel())
            draw_idx, shingle_idx = np.nonzero(arrival_times == min_times[positions])
            signatures[positions[draw_idx, shingle_idx]] = hashes[shingle_idx]

            active = np.flatnonzero(
                arrival_times[-1]
                < min_times.reshape(n_texts, size).max(axis=1)[text_idx]
            )
            text_idx = text_idx[active]
            hashes = hashes[active]
            weights = weights[active]
            elapsed = cumulative_waits[-1, active]
            n_drawn = n_drawn + len(draws)
        return signatures.reshape(n_texts, size)

    def band_keys(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return a signed LSH key per text and band, hashing the band index and signature rows."""
        signatures = self.signatures(n_bands * rows_per_band).reshape(
            -1, n_bands, rows_per_band
        )
        keys = mix64(np.arange(n_bands))
        for row in range(rows_per_band):
            keys = mix64(keys ^ signatures[:, :, row])
        return keys.view(np.int64)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard index of two texts.

        This is the sum of 1 / sum_j max(xj/xi, yj/yi) over the shared shingles i.
        """
        left, right = (
            slice(*self.bounds[idx : idx + 2]) for idx in (left_idx, right_idx)
        )
        positions = np.searchsorted(self.hashes[right][:-1], self.hashes[left])
        is_shared = self.hashes[right][positions] == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]

        # When sorted by x / y, the maximum is the y term for j <= i and the x term for j > i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - x.cumsum()
        y_prefix_sum = 1 - y.sum() + y.cumsum()
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
