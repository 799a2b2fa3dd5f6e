"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* is an array that maps each item to a bin id, numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1

# Maximum number of bins injected by a crossover and removed by a mutation.
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 48


class Island:
    """Evolves packings for items of the given ``sizes``. No item may exceed the bin ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-int(sizes.sum()) // capacity), np.count_nonzero(2 * sizes > capacity)
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Create the initial population by best-fit decreasing, perturbing the item order for all but the first."""
        noise_scales = [0.0] + [0.05] * (count - 1)
        sort_keys = [
            self._sizes * self._random.normal(1, scale, len(self._sizes))
            for scale in noise_scales
        ]
        packings = [np.full(len(self._sizes), _UNPLACED) for _ in sort_keys]
        for packing, sort_key in zip(packings, sort_keys):
            self._best_fit(
                packing, np.argsort(-sort_key, kind="stable"), open_bins=True
            )
        return packings

    def evolve(
        self, population: list[np.ndarray], survivors: int, children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution for up to ``children`` offspring and return the fittest packings, best first."""
        ranked = sorted(
            {self.cost(packing): packing for packing in population}.items(),
            key=lambda entry: entry[0],
        )
        for _ in range(children):
            del ranked[survivors:]
            if ranked[0][0][0] == self._fewest_bins:
                break
            recipient_idx, donor_idx = np.sort(
                self._random.integers(len(ranked), size=2)
            )
            child = self.mutate(
                self.cross(ranked[recipient_idx][1], ranked[donor_idx][1])
            )
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
        return [packing for _, packing in ranked[:survivors]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, where the lightest bin is easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, remove recipient bins that share their items, and repair."""
        loads = self._fills(donor)
        # Score each donor bin by how much fuller it is than its items' recipient bins, with noise to break ties.
        scores = np.bincount(
            donor, loads[donor] - self._fills(recipient)[recipient]
        ) * self._random.random(len(loads))
        scores = np.where(
            loads >= np.median(loads), scores + self._random.random(len(loads)), -np.inf
        )
        count = self._random.integers(
            1, min(_MAX_INJECTED_BINS, (len(loads) + 1) // 2) + 1
        )
        is_injected = np.isin(donor, np.argsort(-scores)[:count])
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove random bins, favouring those with more free space, and repair the packing."""
        free_space = self._capacity - self._fills(packing)
        priority = (
            free_space + free_space.mean() / 4 + 1e-9
        ) / self._random.exponential(size=len(free_space))
        count = self._random.integers(1, min(_MAX_REMOVED_BINS, len(free_space)) + 1)
        return self._repair(
            np.where(
                np.isin(packing, np.argsort(-priority)[:count]), _UNPLACED, packing
            )
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unplaced items by best-fit decreasing, then pack any that do not fit into new bins."""
        bin_id_map = np.append(np.cumsum(self._fills(packing) > 0) - 1, _UNPLACED)
        packing = bin_id_map[packing]
        unplaced = np.flatnonzero(packing == _UNPLACED)
        self._best_fit(
            packing,
            unplaced[np.argsort(-self._sizes[unplaced], kind="stable")],
            open_bins=False,
        )
        self._open_bins(packing)
        return packing

    def _best_fit(
        self, packing: np.ndarray, items: np.ndarray, open_bins: bool
    ) -> None:
        free_by_bin = self._capacity - self._fills(packing)
        usable_ids = np.flatnonzero(
            free_by_bin >= self._sizes[items].min(initial=self._capacity)
        )
        available_bins = sorted(
            zip(free_by_bin[usable_ids].tolist(), usable_ids.tolist())
        )
        n_bins = len(free_by_bin)
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            best_idx = bisect_left(available_bins, (size, 0))
            if best_idx < len(available_bins):
                free_space, bin_id = available_bins.pop(best_idx)
            elif open_bins:
                free_space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            else:
                continue
            packing[item] = bin_id
            if free_space > size:
                insort(available_bins, (free_space - size, bin_id))

    def _open_bins(self, packing: np.ndarray) -> None:
        """Start each new bin with the largest unplaced item, then keep adding the best-fitting item or pair."""
        unplaced = np.flatnonzero(packing == _UNPLACED)
        unplaced = unplaced[np.argsort(self._sizes[unplaced], kind="stable")].tolist()
        sizes = self._sizes[unplaced].tolist()
        bin_id = packing.max()
        while unplaced:
            free_space = self._capacity
            bin_id = bin_id + 1
            selected = [len(unplaced) - 1]
            while selected:
                for idx in selected:
                    packing[unplaced.pop(idx)] = bin_id
                    free_space -= sizes.pop(idx)
                selected = _find_best_fit_items(sizes, free_space)


def _find_best_fit_items(sizes: list[int], free_space: int) -> list[int]:
    """Return the descending indices of up to two items in ascending ``sizes`` that best fill ``free_space``."""
    low = 0
    high = bisect_left(sizes, free_space + 1) - 1
    if high < 0:
        return []
    best_indices, best_size = [high], sizes[high]
    if (
        high > 1
        and best_size + sizes[high - 1] < free_space
        and best_size + sizes[0] + sizes[1] <= free_space
    ):
        return best_indices
    while low < high and best_size < free_space:
        pair_size = sizes[low] + sizes[high]
        if best_size < pair_size <= free_space:
            best_indices, best_size = [high, low], pair_size
        low, high = (low + 1, high) if pair_size < free_space else (low, high - 1)
    return best_indices
