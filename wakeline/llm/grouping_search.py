"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to its bin id, with ids numbered consecutively from 0.
Genes are whole bins: a child inherits well-filled bins intact, and only displaced items are
reinserted.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 6
MAX_DISSOLVED_BINS = 3
MAX_SWAPS = 24


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins.

    For each length threshold, shorter items are ignored, and items too long to share a bin with an
    item of that length each count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    cumulative_counts = np.cumsum(counts)
    cumulative_sizes = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, capacity // 2 + 1)
    n_large = len(lengths) - cumulative_counts[capacity - thresholds]
    medium_total_size = (
        cumulative_sizes[capacity - thresholds] - cumulative_sizes[thresholds - 1]
    )
    n_over_half = len(lengths) - cumulative_counts[capacity // 2]
    return int(
        np.max(n_large - (-medium_total_size // capacity), initial=max(n_over_half, 1))
    )


class Island:
    """Evolves a population of packings for a fixed set of items. Deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]) -> None:
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest = bin_count_lower_bound(self.lengths, capacity)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that rewards concentrating free space in few bins."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2)) / 2

    def populate(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population, stopping early if a packing is optimal.

        The first packing uses best-fit decreasing. The rest start from random, exactly filled bins.
        """
        population = [self._best_fit(np.full(len(self.lengths), UNPLACED))]
        while len(population) < population_size and not self._is_optimal(
            population[-1]
        ):
            population.append(self._best_fit(self._full_bins()))
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, patience: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best ``population_size`` packings, best first.

        Stops at an optimal packing or after ``patience`` consecutive children fail to reduce the
        bin count, so the run time scales with the room for improvement.
        """
        ranked = sorted(
            {self.cost(packing): packing for packing in population}.items()
        )[:population_size]
        n_stalled = 0
        while n_stalled < patience and not self._is_optimal(ranked[0][1]):
            previous_max_bin = ranked[0][1].max()
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.crossover(
                ranked[min(rank_a, rank_b)][1], ranked[donor_rank][1]
            )
            ranked = sorted((dict(ranked) | {self.cost(child): child}).items())[
                :population_size
            ]
            n_stalled = 0 if ranked[0][1].max() < previous_max_bin else n_stalled + 1
        return [packing for _, packing in ranked]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting donor bins that pack their items better than the receiver does.

        Receiver bins that would duplicate an item are removed, along with a few underfilled bins as
        a mutation. Displaced items are swapped with shorter ones, and the items left unplaced are
        reinserted with best-fit decreasing.
        """
        loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        gains = np.bincount(donor, donor_loads[donor] - loads[receiver])
        well_filled = donor_loads >= np.median(donor_loads)
        injected = self._draw(np.where(well_filled, gains, 0), MAX_INJECTED_BINS)[donor]
        removed = self._draw(self.capacity - loads, MAX_DISSOLVED_BINS)
        removed[receiver[injected]] = True
        child = np.where(removed[receiver], UNPLACED, receiver)
        child[injected] = len(loads) + donor[injected]
        return self._best_fit(self._trade(child))

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to their positive weights."""
        selected = np.zeros(len(weights), dtype=bool)
        cumulative_weights = np.cumsum(np.maximum(weights, 0))
        if cumulative_weights[-1] > 0:
            samples = (
                self._random.random(self._random.integers(1, max_bins + 1))
                * cumulative_weights[-1]
            )
            selected[np.searchsorted(cumulative_weights, samples, side="right")] = True
        return selected

    def _trade(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with shorter placed items to increase the load of their bins."""
        free_space = np.append(self.capacity - self._loads(packing), 0)
        movable = np.flatnonzero(free_space[packing] > 0)
        bin_ids = packing[movable]
        movable_lengths = self.lengths[movable]
        unplaced = self._random.permutation(
            np.flatnonzero(packing == UNPLACED)
        ).tolist()
        for _ in range(MAX_SWAPS):
            if not unplaced or not len(movable):
                break
            item = unplaced.pop(0)
            gains = self.lengths[item] - movable_lengths
            gains[gains > free_space[bin_ids]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                unplaced.append(movable[best])
                packing[item], packing[movable[best]] = bin_ids[best], UNPLACED
                free_space[bin_ids[best]] -= gains[best]
                movable[best], movable_lengths[best] = item, self.lengths[item]
        return packing

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits (best-fit decreasing)."""
        items = np.flatnonzero(packing == UNPLACED)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        loads = self._loads(packing)
        min_length = self.lengths[items].min(initial=self.capacity)
        usable = np.flatnonzero((loads > 0) & (loads + min_length <= self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[usable]).tolist(), usable.tolist())
        )
        n_bins, assigned_bins = len(loads), []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assigned_bins.append(bin_id)
            if free_space - length >= min_length:
                insort(open_bins, (free_space - length, bin_id))
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _full_bins(self) -> np.ndarray:
        """Group each item, longest first, with one or two others that fill its bin exactly.

        Items with no exact fit are left unplaced.
        """
        packing = np.full(len(self.lengths), UNPLACED)
        n_bins = 0
        items_by_length: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        shuffled = self._random.permutation(len(self.lengths))
        for item, length in zip(shuffled.tolist(), self.lengths[shuffled].tolist()):
            items_by_length[length].append(item)
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                fill_lengths = self._partners(counts, self.capacity - length)
                if fill_lengths is None:
                    counts[length] += 1
                    break
                packing[items_by_length[length].pop()] = n_bins
                for fill_length in fill_lengths:
                    counts[fill_length] -= 1
                    packing[items_by_length[fill_length].pop()] = n_bins
                n_bins += 1
        return packing

    def _partners(self, counts: np.ndarray, free_space: int) -> tuple[int, ...] | None:
        """Pick one or two available lengths that sum to ``free_space``, favouring frequent lengths."""
        if counts[free_space]:
            return (free_space,)
        pair_counts = counts[: free_space + 1] * counts[free_space::-1]
        if free_space % 2 == 0:
            pair_counts[free_space // 2] -= counts[free_space // 2]
        cumulative_weights = pair_counts[: free_space // 2 + 1].cumsum()
        if not cumulative_weights[-1]:
            return None
        shorter = int(
            cumulative_weights.searchsorted(
                self._random.random() * cumulative_weights[-1], side="right"
            )
        )
        return shorter, free_space - shorter
