"""Best-fit decreasing bin packing with a segment tree over the bins' remaining capacities.

The tree has one leaf per possible remaining capacity rather than per bin, so finding the best fit
takes O(log capacity) time regardless of the number of open bins (Ding et al., "Fewer truncations
improve language modeling", 2024).
"""

import numpy as np


class OpenBins:
    """Open bins indexed by remaining capacity. Each tree node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity, unless it is full."""
        if remaining:
            self._with_room[remaining].append(bin_id)
            self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, remaining)``, or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._first_leaf
        bin_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset in the bin. Equal sizes keep input order."""
    if not np.all((sizes >= 1) & (sizes <= capacity)):
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - remaining
        open_bins.put(bin_id, remaining - size)
    return bins, offsets
