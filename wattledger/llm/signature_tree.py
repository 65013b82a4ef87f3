"""Signature tree for the set similarity join within one tile.

Leaves are sets, sorted by size. Each node stores the bitwise OR of its sets' hashed bitmaps and
their size range. The tree is traversed against itself, and a node pair is pruned as soon as the
upper bound on its sets' overlap is too low, or all its sets are in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wattledger.llm.components import merge_labels

_FAN_OUT = 4
_BITS_PER_TOKEN = 32
# Node pairs are tested in batches of about this many bitmap words.
_RUN_WORDS = 2**18


@dataclass(frozen=True)
class Level:
    """One level of nodes. `hidden` is the most tokens a node's set loses to hash collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level."""
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def promising(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the candidate node pairs that pass the size filter and then the bitmap filter."""
        pairs = pairs[self._suffices(self.largest[pairs].min(axis=1), pairs, threshold)]
        shared_bits = np.bitwise_count(
            self.bitmaps[pairs[:, 0]] & self.bitmaps[pairs[:, 1]]
        )
        max_overlap = shared_bits.sum(axis=1, dtype=np.int64) + self.hidden[pairs].min(
            axis=1
        )
        return pairs[self._suffices(max_overlap, pairs, threshold)]

    def _suffices(
        self, overlap: np.ndarray, pairs: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        return _is_similar(overlap, self.smallest[pairs].sum(axis=1), threshold)


def build_levels(sets: list[np.ndarray]) -> list[Level]:
    """Build the tree over non-empty `sets` and return its levels from the leaves to the root."""
    sizes = np.array([len(tokens) for tokens in sets])
    num_bits = 1 << int(_BITS_PER_TOKEN * sizes.mean()).bit_length()
    bitmaps = np.empty((len(sets), num_bits // 64), np.uint64)
    for bitmap, tokens in zip(bitmaps, sets):
        flags = np.zeros(num_bits, bool)
        flags[tokens & (num_bits - 1)] = True
        bitmap[:] = np.packbits(flags).view(np.uint64)
    collisions = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    levels = [Level(bitmaps, sizes, sizes, collisions)]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    return levels


def merge_similar_labels(
    sets: list[np.ndarray],
    labels: np.ndarray,
    join_sides: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a copy of `labels` with the labels of all `similar_pairs` merged."""
    labels = labels.copy()
    for pair in similar_pairs(sets, labels, join_sides, threshold):
        merge_labels(labels, np.array(pair))
    return labels


def similar_pairs(
    sets: list[np.ndarray],
    labels: np.ndarray,
    join_sides: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield pairs with different labels and join sides and a Jaccard index >= `threshold`.

    Each set must be a sorted array. Pruning works best if the sets are ordered by size. Labels that
    the caller merges during iteration are used to prune the rest of the traversal.
    """
    levels = build_levels(sets)
    batch_size = max(_RUN_WORDS // levels[0].bitmaps.shape[1], 1)
    stack = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    while stack:
        height, pairs = stack.pop()
        pairs = pairs[
            _has_mixed_values(labels, pairs, height)
            & _has_mixed_values(join_sides, pairs, height)
        ]
        pairs = levels[height].promising(pairs, threshold)
        if height:
            children = _child_pairs(pairs, len(levels[height - 1].bitmaps))
            stack += [
                (height - 1, children[i : i + batch_size])
                for i in range(0, len(children), batch_size)
            ]
            continue
        for a, b in pairs.tolist():
            if labels[a] != labels[b] and _verify(sets[a], sets[b], threshold):
                yield a, b


def _is_similar(overlap, total_size, threshold: Fraction):
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _verify(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    overlap = np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
    return _is_similar(overlap, len(a) + len(b), threshold)


def _has_mixed_values(values: np.ndarray, pairs: np.ndarray, height: int) -> np.ndarray:
    """Return whether the leaves under each node pair have more than one distinct value."""
    starts = np.arange(0, len(values), _FAN_OUT**height)
    mins = np.minimum.reduceat(values, starts)
    maxs = np.maximum.reduceat(values, starts)
    a, b = pairs.T
    return (mins[a] != maxs[b]) | (maxs[a] != mins[b])


def _child_pairs(pairs: np.ndarray, num_children: int) -> np.ndarray:
    offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, -1).T
    children = (pairs[:, None] * _FAN_OUT + offsets).reshape(-1, 2)
    return children[
        (children[:, 0] <= children[:, 1]) & (children[:, 1] < num_children)
    ]
