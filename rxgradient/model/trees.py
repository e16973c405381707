"""Vectorised NumPy evaluation of regression trees, for use on executors.

Inputs are batches of feature vectors that Spark has already deduplicated.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import combinations, product

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Tree = Sequence[Mapping]

# Keeps the (rows, leaves) arrays small enough to fit in the CPU cache.
_MAX_ROW_LEAF_PAIRS = 500_000


class TreeEnsemble:
    """A tree ensemble flattened into arrays of leaves.

    For each feature, a leaf stores its bounds, ``low < value <= high``, and its cover fraction:
    the fraction of training rows that pass its splits on that feature.
    """

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]):
        self.features = list(features)
        self.size = len(trees)
        leaves = [leaf for tree in trees for leaf in self._leaves(tree)]
        self._value = np.array([value for value, _ in leaves])
        regions = np.array([region for _, region in leaves]).reshape(
            len(leaves), 3, len(features)
        )
        self._low, self._high, self._share = np.ascontiguousarray(
            regions.transpose(1, 2, 0)
        )
        self.base_value = float(self._value @ self._share.prod(axis=0))

    def leaf_values(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf value in each tree, with shape (rows, trees)."""
        _, leaf_indices = np.nonzero(self._inside(vectors).all(axis=0))
        return self._value[leaf_indices].reshape(len(vectors), self.size)

    def predictions(self, vectors: np.ndarray) -> np.ndarray:
        return self.leaf_values(vectors).sum(axis=1)

    def attributions(self, vectors: np.ndarray) -> np.ndarray:
        """Return exact SHAP values (Lundberg, Erion and Lee, 2018), with shape (rows, features).

        The value of a feature subset is the expected prediction when splits on the other features
        are averaged by cover. There are few enough features to enumerate every subset.
        """
        in_bounds = self._inside(vectors)
        all_features = set(range(len(self.features)))

        @cache
        def evaluate(subset: frozenset[int]) -> np.ndarray:
            weighted_values = self._value * self._share[
                sorted(all_features - subset)
            ].prod(axis=0)
            return np.einsum(
                "rl,l->r", in_bounds[sorted(subset)].all(axis=0), weighted_values
            )

        shap_values = np.zeros(vectors.shape)
        for feature, subset_size in product(all_features, range(len(all_features))):
            weight = 1 / (
                len(all_features) * math.comb(len(all_features) - 1, subset_size)
            )
            for subset in map(
                frozenset, combinations(all_features - {feature}, subset_size)
            ):
                shap_values[:, feature] += weight * (
                    evaluate(subset | {feature}) - evaluate(subset)
                )
        return shap_values

    def slices(self, num_rows: int) -> Iterator[slice]:
        """Return slices that split ``num_rows`` rows into batches small enough to evaluate at once."""
        batch_size = max(1, _MAX_ROW_LEAF_PAIRS // max(1, len(self._value)))
        return (
            slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
        )

    def _inside(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (features, rows, leaves) mask of the values that are within each leaf's bounds."""
        values = vectors.T[:, :, None]
        return (values > self._low[:, None, :]) & (values <= self._high[:, None, :])

    def _leaves(self, tree: Tree) -> Iterator[tuple[float, np.ndarray]]:
        nodes_by_id = {node["node"]: node for node in tree}
        root_region = np.repeat(
            [[-np.inf], [np.inf], [1.0]], len(self.features), axis=1
        )
        stack = [(nodes_by_id[0], root_region)]
        while stack:
            node, region = stack.pop()
            if node["feature"] is None:
                yield node["leaf_value"], region
                continue
            feature_idx = self.features.index(node["feature"])
            low, high, cover_fraction = region[:, feature_idx]
            for child, bounds in (
                (nodes_by_id[node["left_node"]], (low, min(high, node["threshold"]))),
                (nodes_by_id[node["right_node"]], (max(low, node["threshold"]), high)),
            ):
                child_region = region.copy()
                child_region[:, feature_idx] = (
                    *bounds,
                    cover_fraction * child["cover"] / node["cover"],
                )
                stack.append((child, child_region))
