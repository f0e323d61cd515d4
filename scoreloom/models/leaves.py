"""Represent tree ensembles as lookup tables, for vectorized scoring of row batches inside a task.

A row reaches a leaf when each feature on the leaf's path lies in a given interval. A feature's split thresholds divide
its values into a few *bins*, so the reachable leaves can be looked up by bin without traversing any tree.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from scoreloom.models.model import Model

# Process rows in blocks of about this many table entries to keep temporary arrays in the CPU cache.
_BLOCK_ENTRIES = 1 << 17


class ThresholdBins:
    """Bins feature values by the model's split thresholds. Each feature's last bin holds missing values."""

    def __init__(self, model: Model) -> None:
        thresholds = {name: {np.inf} for name in model.feature_names}
        for node in model.nodes:
            if node.feature is not None:
                thresholds[node.feature].add(node.threshold)
        self.upper_edges = [np.array(sorted(edges)) for edges in thresholds.values()]

    def of(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value. NaN sorts after infinity, so it falls in the last bin."""
        return np.searchsorted(self.upper_edges[feature], values)


class Leaves(NamedTuple):
    """A model's leaves as arrays, ordered by tree.

    The last four arrays have one column per feature and describe each leaf's decision path. A path accepts values with
    ``above < x <= up_to``, and missing values if ``takes_missing``. ``share`` is the fraction of training rows that
    pass the path's splits on the feature, so it is 1 exactly when the path does not split on that feature.
    """

    tree: np.ndarray
    margin: np.ndarray
    value: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    takes_missing: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, model: Model) -> "Leaves":
        """Build the arrays by propagating split conditions from parents to children, breadth-first across all trees."""
        nodes = [node for tree in model.trees() for node in tree.values()]
        row_by_node = {
            (node.margin, node.tree, node.node): row for row, node in enumerate(nodes)
        }
        low, high, missing = (
            np.array(
                [
                    row_by_node.get(
                        (node.margin, node.tree, getattr(node, child_attr)), -1
                    )
                    for node in nodes
                ]
            )
            for child_attr in ("low_node", "high_node", "missing_node")
        )
        column_by_feature = {
            name: column for column, name in enumerate(model.feature_names)
        }
        feature, margin, node_id = np.array(
            [
                (column_by_feature.get(node.feature, -1), node.margin, node.node)
                for node in nodes
            ]
        ).T
        threshold, value, cover = np.array(
            [(node.threshold, node.leaf, node.cover) for node in nodes], dtype=float
        ).T

        path_arrays = [
            np.full((len(nodes), len(column_by_feature)), fill)
            for fill in (-np.inf, np.inf, True, 1.0)
        ]
        lower_bound, upper_bound, accepts_missing, cover_fraction = path_arrays
        frontier = np.flatnonzero(node_id == 0)
        while len(splits := frontier[feature[frontier] >= 0]):
            split_feature = feature[splits]
            for children in (low[splits], high[splits]):
                for array in path_arrays:
                    array[children] = array[splits]
                accepts_missing[children, split_feature] &= missing[splits] == children
                cover_fraction[children, split_feature] *= (
                    cover[children] / cover[splits]
                )
            upper_bound[low[splits], split_feature] = np.minimum(
                upper_bound[splits, split_feature], threshold[splits]
            )
            lower_bound[high[splits], split_feature] = np.maximum(
                lower_bound[splits, split_feature], threshold[splits]
            )
            frontier = np.concatenate([low[splits], high[splits]])
        tree = np.repeat(
            np.arange((node_id == 0).sum()), [len(tree) for tree in model.trees()]
        )
        return cls(tree, margin, value, *path_arrays).where(feature < 0)

    def where(self, mask: np.ndarray) -> "Leaves":
        return Leaves(*(array[mask] for array in self))

    def passing(self, bins: ThresholdBins, feature: int) -> np.ndarray:
        """Return a boolean (bin, leaf) matrix marking which of the feature's bins satisfy each leaf's path."""
        edges = bins.upper_edges[feature][:, None]
        in_interval = (self.above[:, feature] < edges) & (
            edges <= self.up_to[:, feature]
        )
        return np.vstack([in_interval, self.takes_missing[:, feature]])


def iter_row_blocks(n_rows: int, entries_per_row: int) -> Iterator[slice]:
    block_size = max(16, _BLOCK_ENTRIES // max(entries_per_row, 1))
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


class LeafMasks:
    """Finds each tree's exit leaf with bitwise ANDs, based on QuickScorer (Lucchese et al., 2015).

    Each tree has a bitmask with one bit per leaf, stored in one machine word, or several if it has over 64 leaves. A
    feature's bin selects a mask of reachable leaves, and ANDing the masks of all features leaves one bit set per tree.
    """

    def __init__(self, model: Model) -> None:
        self._cells = ThresholdBins(model)
        leaves = Leaves.of(model)
        leaf_index = np.arange(len(leaves.tree)) - np.searchsorted(
            leaves.tree, leaves.tree
        )
        word_bits = next((size for size in (8, 16, 32) if leaf_index.max() < size), 64)
        bit_index = leaf_index % word_bits
        word_index = np.cumsum(bit_index == 0) - 1
        n_words = (bit_index == 0).sum()

        self._masks = []
        for feature in range(len(model.features)):
            reachable = leaves.passing(self._cells, feature)
            mask_bits = np.zeros((len(reachable), n_words, word_bits), bool)
            mask_bits[:, word_index, bit_index] = reachable
            self._masks.append(
                np.packbits(mask_bits, axis=2, bitorder="little").view(
                    f"<u{word_bits // 8}"
                )[:, :, 0]
            )
        # Slot 0 of each word stays zero. It is selected when the exit leaf is in another word of the same tree.
        self._values = np.zeros((n_words, word_bits + 1))
        self._values[word_index, bit_index + 1] = leaves.value
        self._first_slots = np.arange(n_words) * (word_bits + 1)
        self._margin_of_word = np.eye(len(model.intercepts))[
            leaves.margin[bit_index == 0]
        ]
        self._intercepts = np.array(model.intercepts)

    def margins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the margins for each row of the feature columns. NaN represents a missing value."""
        bin_cols = [
            self._cells.of(index, values) for index, values in enumerate(features)
        ]
        margins = np.empty((len(bin_cols[0]), len(self._intercepts)))
        for block in iter_row_blocks(len(margins), len(self._values)):
            margins[block] = self._margins_at(
                self._allowed(enumerate(bins[block] for bins in bin_cols))
            )
        return margins

    def holding(
        self, fixed: Mapping[int, np.ndarray], n_rows: int
    ) -> Callable[[Mapping[int, np.ndarray]], np.ndarray]:
        """Precompute the masks for the ``fixed`` features and return a function from the other features to margins."""

        def compute_masks(features: Mapping[int, np.ndarray]) -> np.ndarray:
            masks = self._allowed(
                (index, self._cells.of(index, values))
                for index, values in features.items()
            )
            return np.broadcast_to(masks, (n_rows, masks.shape[1]))

        def compute_margins(varying: Mapping[int, np.ndarray]) -> np.ndarray:
            masks = fixed_masks & compute_masks(varying)
            return np.vstack(
                [
                    self._margins_at(masks[block])
                    for block in iter_row_blocks(n_rows, len(self._values))
                ]
            )

        fixed_masks = compute_masks(fixed)
        return compute_margins

    def _allowed(self, feature_bins: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        """Return per-row bitmasks of the leaves still reachable given the bins of a subset of features."""
        masks = ~np.zeros_like(self._masks[0][:1])
        for feature, bins in feature_bins:
            masks = masks & self._masks[feature].take(bins, axis=0)
        return masks

    def _margins_at(self, masks: np.ndarray) -> np.ndarray:
        """Compute margins from masks with one bit set per tree. A word's binary exponent gives its leaf's slot."""
        slots = np.frexp(masks.astype(np.float32))[1] + self._first_slots
        return self._values.take(slots) @ self._margin_of_word + self._intercepts
