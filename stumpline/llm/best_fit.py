"""Best-fit-decreasing bin packing, with a segment tree over the free capacities (Ding et al., 2024)."""

import numpy as np


class FreeCapacities:
    """Max segment tree that indexes open bins by remaining capacity.

    Each leaf represents one capacity and stores that value if any bin has it, otherwise 0.
    Internal nodes store the maximum of their children. Lookups therefore take
    O(log capacity) time, regardless of the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_capacity: int) -> None:
        """Register an open bin with its remaining capacity."""
        self._bins.setdefault(free_capacity, []).append(bin_id)
        self._set_leaf(free_capacity, free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its ID and free capacity, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_capacity = node - self._leaves
        if len(self._bins[free_capacity]) == 1:
            self._set_leaf(free_capacity, 0)
        return self._bins[free_capacity].pop(), free_capacity

    def _set_leaf(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID. Sizes must be from 1 to ``capacity``; ties are packed in input order."""
    open_bins = FreeCapacities(capacity)
    assignments = np.empty(len(sizes), np.int64)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_capacity = open_bins.take_tightest(size) or (num_bins, capacity)
        assignments[item_index], num_bins = bin_id, max(num_bins, bin_id + 1)
        if free_capacity > size:
            open_bins.add(bin_id, free_capacity - size)
    return assignments
