"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics, 1996).

A packing is an array that maps each item to its bin. Bins are numbered in descending order of load.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4


@dataclass
class Island:
    """Evolves a population of packings. Item ``lengths`` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    @property
    def fewest_bins(self) -> int:
        """The L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        ascending = self.lengths[::-1].astype(np.int64)
        prefix_sums = np.append(0, np.cumsum(ascending))
        thresholds = np.unique(np.append(0, ascending[2 * ascending <= self.capacity]))
        # Items below a threshold are ignored; items that leave less free space than the threshold count as full bins.
        low = np.searchsorted(ascending, thresholds)
        high = np.searchsorted(ascending, self.capacity - thresholds, "right")
        volume_bounds = (
            len(ascending)
            - high
            - (prefix_sums[low] - prefix_sums[high]) // self.capacity
        )
        return int(max(volume_bounds.max(), (2 * ascending > self.capacity).sum(), 1))

    def rank(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the fitness of a packing as a sort key, where lower is better.

        Prefers fewer bins, then free space concentrated in few bins, which makes it easier to eliminate one.
        """
        loads = np.bincount(packing, self.lengths)
        return len(loads), -float(loads @ loads)

    def settle(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with progressively more noise in the item order."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        noises = (
            self.random.normal(1, stddev, len(empty_packing))
            for stddev in np.linspace(0, 0.3, population_size)
        )
        return [
            self.best_fit(
                empty_packing, np.argsort(-self.lengths * noise, kind="stable")
            )
            for noise in noises
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top ``population_size`` packings, best first.

        Each generation produces one child, which competes with the worst packing.
        """
        by_fitness = {self.rank(packing): packing for packing in population}
        for _ in range(generations):
            order = sorted(by_fitness)
            # Choose each parent by binary tournament selection.
            receiver, donor = (
                by_fitness[order[i]]
                for i in self.random.integers(len(order), size=(2, 2)).min(axis=1)
            )
            child = self.cross(receiver, donor)
            by_fitness[self.rank(child)] = child
            by_fitness = {
                fitness: by_fitness[fitness]
                for fitness in sorted(by_fitness)[:population_size]
            }
        return [by_fitness[fitness] for fitness in sorted(by_fitness)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins intact into the receiver.

        Receiver bins that share an item with an injected bin are removed. As a mutation, its least-loaded bins
        are removed too. Displaced items are reinserted using best-fit decreasing.
        """
        num_candidates = donor.max() // 2 + 1
        num_bins = receiver.max() + 1
        selected_bins = self.random.integers(
            num_candidates, size=self.random.integers(_MAX_INJECTED_BINS) + 1
        )
        is_injected = np.isin(donor, selected_bins)
        mutation_mask = receiver >= num_bins - self.random.integers(
            _MAX_REMOVED_BINS + 1
        )
        is_displaced = (
            np.isin(receiver, receiver[is_injected]) | mutation_mask
        ) & ~is_injected
        child = np.select(
            [is_injected, is_displaced], [donor + num_bins, _UNASSIGNED], receiver
        )
        return self.best_fit(child, np.flatnonzero(is_displaced))

    def best_fit(self, partial_packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Complete a partial packing by assigning each item, in order, to the fullest bin that can hold it."""
        is_assigned = partial_packing != _UNASSIGNED
        min_length = int(self.lengths[-1])
        loads = np.bincount(
            partial_packing[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        open_bin_ids = np.flatnonzero(
            (loads > 0) & (loads + min_length <= self.capacity)
        )
        open_bins = sorted(
            zip((self.capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        assignments, num_bins = [], len(loads)
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if free_space - length >= min_length:
                insort(open_bins, (free_space - length, bin_id))
        packing = partial_packing.copy()
        packing[items] = assignments
        return self._renumbered(packing)

    def _renumbered(self, packing: np.ndarray) -> np.ndarray:
        loads = np.where(
            np.bincount(packing) > 0, np.bincount(packing, self.lengths), -1
        )
        new_bin_ids = np.empty(len(loads), np.int32)
        new_bin_ids[np.argsort(-loads, kind="stable")] = np.arange(len(loads))
        return new_bin_ids[packing]
