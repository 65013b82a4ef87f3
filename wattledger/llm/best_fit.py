"""Best-fit decreasing bin packing for the chunks of one pool (Ding et al., 2024)."""

from collections import defaultdict

import numpy as np


class CapacityTree:
    """Segment tree of open windows by remaining capacity. Inner nodes flag non-empty subtrees."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows = defaultdict(list)

    def add(self, window: int, remaining: int) -> None:
        """Insert a window, keyed by its remaining capacity."""
        self._windows[remaining].append(window)
        node = self._leaves + remaining
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and its remaining capacity; None if none fits."""
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not occupied[2 * node])
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        occupied[node] = bool(self._windows[remaining])
        while node > 1 and not occupied[node] and not occupied[node ^ 1]:
            node //= 2
            occupied[node] = False
        return window, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a window and an offset. Equal-length chunks are placed in input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    tree, num_windows = CapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        window, remaining = tree.pop_tightest(length) or (num_windows, capacity)
        num_windows = max(num_windows, window + 1)
        windows[chunk_index], offsets[chunk_index] = window, capacity - remaining
        if remaining > length:
            tree.add(window, remaining - length)
    return windows, offsets
