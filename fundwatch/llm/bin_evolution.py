"""One island of a grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): genes are bins
rather than items. A *packing* is an array mapping each item to a contiguous, zero-based bin ID.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 8
_MAX_EMPTIED_BINS = 12
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """A bin-packing instance with a per-island random number generator."""

    sizes: np.ndarray
    capacity: int
    chance: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: fewer bins, then uneven loads, which help empty a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasing order noise."""
        empty_packing = np.full(len(self.sizes), _UNPLACED)
        return [self._best_fit(empty_packing, _ORDER_NOISE * i) for i in range(count)]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the top ``size`` packings, best first. Stops at the bin-count lower bound."""
        min_bins = -(-int(self.sizes.sum()) // self.capacity)
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            ranked = sorted(population)[:size]
            if ranked[0][0] == min_bins:
                break
            population = {cost: population[cost] for cost in ranked}
            first, second = sorted(self.chance.integers(len(ranked), size=2))
            child = self.crossover(
                population[ranked[first]], population[ranked[second]]
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins into the receiver.

        Receiver bins that would duplicate an item are removed. As a mutation, a few of its
        least-loaded bins are removed too. Displaced items are reinserted using best fit.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        genes = self.chance.choice(
            well_filled, self.chance.integers(1, _MAX_INJECTED_BINS + 1)
        )
        injected = np.isin(donor, genes)
        emptiest = np.argsort(receiver_loads, kind="stable")[
            : self.chance.integers(1, _MAX_EMPTIED_BINS + 1)
        ]
        displaced = np.isin(receiver, np.concatenate([receiver[injected], emptiest]))
        child = np.where(
            injected,
            donor + len(receiver_loads),
            np.where(displaced, _UNPLACED, receiver),
        )
        return self._best_fit(child, _ORDER_NOISE * self.chance.integers(8))

    def _best_fit(self, partial: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly largest first, to the fullest bin it fits in."""
        packing = partial.copy()
        loads = self._fills(partial)
        unplaced = np.flatnonzero(partial == _UNPLACED)
        priority = self.sizes[unplaced] * (
            1 + noise * self.chance.standard_normal(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]

        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins, assignments = len(loads), []
        for size in self.sizes[unplaced].tolist():
            best_idx = bisect_left(free_space, (size, 0))
            if best_idx < len(free_space):
                remaining, bin_id = free_space.pop(best_idx)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if remaining > size:
                insort(free_space, (remaining - size, bin_id))
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)
