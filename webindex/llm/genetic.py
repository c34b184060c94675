"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin index. Each gene is a whole bin.
"""

import heapq
from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1
CROSSOVER_BINS = 6
MUTATION_BINS = 3


class Island:
    """Evolves a population of packings. Item ``lengths`` must be in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        volume_bound = -(-int(self._lengths.sum()) // capacity)
        self._fewest_possible = max(
            volume_bound, np.count_nonzero(2 * self._lengths > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost that favours fewer bins, then free space concentrated in few bins."""
        loads = self._loads(packing)
        return len(loads), -float(np.square(loads).sum())

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population by best-fit decreasing and best fit on perturbed orders."""
        empty_packing = np.full(len(self._lengths), UNASSIGNED, np.int32)
        perturbed_lengths = self._lengths * self._random.normal(
            1, 0.02, (size - 1, len(empty_packing))
        )
        orders = np.argsort(
            -np.vstack([self._lengths, perturbed_lengths]), kind="stable"
        )
        return [self._best_fit(empty_packing.copy(), order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``n_offspring`` children and return the top ``size`` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            costs = sorted(by_cost)[:size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if costs[0][0] <= self._fewest_possible:
                break
            tournament_winners = self._random.integers(len(costs), size=(2, 2)).min(
                axis=1
            )
            child = self.crossover(
                *(by_cost[costs[winner]] for winner in tournament_winners)
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the receiver and reinsert displaced items by best fit.

        Receiver bins that contain an injected item are removed so that no item appears twice. As a
        mutation, a few more receiver bins are removed, favouring those with the most free space.
        """
        loads = self._loads(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled_bins, CROSSOVER_BINS)
        )
        weights = np.square(self._capacity + 1.0 - self._loads(receiver))
        mutated_bins = self._random.choice(
            len(weights), MUTATION_BINS, p=weights / weights.sum()
        )
        is_displaced = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        child = np.where(
            is_injected,
            donor + len(weights),
            np.where(is_displaced, UNASSIGNED, receiver),
        )
        is_assigned = child != UNASSIGNED
        child[is_assigned] = (np.cumsum(np.bincount(child[is_assigned]) > 0) - 1)[
            child[is_assigned]
        ]
        self._trade_up(child)
        return self._best_fit(child, np.flatnonzero(child == UNASSIGNED))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with shorter assigned items wherever that fills a bin exactly."""
        free_space = np.append(self._capacity - self._loads(packing), 0)
        exact_fit_lengths = np.where(
            free_space[packing] > 0, self._lengths + free_space[packing], -1
        )
        unassigned_heap = np.flatnonzero(packing == UNASSIGNED).tolist()
        while unassigned_heap:
            item = heapq.heappop(unassigned_heap)
            candidates = np.flatnonzero(exact_fit_lengths == self._lengths[item])
            if len(candidates):
                evicted = int(candidates[-1])
                exact_fit_lengths[packing == packing[evicted]] = -1
                packing[item], packing[evicted] = packing[evicted], UNASSIGNED
                heapq.heappush(unassigned_heap, evicted)

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the tightest bin that fits it, or to a new bin."""
        free_space = self._capacity - self._loads(packing)
        stride = len(packing)
        # Encode (free space, bin index) as a single integer key that sorts by free space.
        bin_keys = np.sort(
            (free_space * stride + np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        n_bins, assignments = len(free_space), []
        for scaled_length in (self._lengths[items] * stride).tolist():
            index = bisect_left(bin_keys, scaled_length)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index) - scaled_length
            else:
                bin_key = self._capacity * stride + n_bins - scaled_length
                n_bins = n_bins + 1
            assignments.append(bin_key % stride)
            if bin_key >= stride:
                insort(bin_keys, bin_key)
        packing[items] = assignments
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED, self._lengths)[1:].astype(np.int64)
