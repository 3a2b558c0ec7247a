"""Vectorized tree ensemble scoring: batches of rows traverse flattened trees one level at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from lendscope.functions.sql import quoted
from lendscope.models import Leaf, StoredModel

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Forest:
    """A model's trees as flat arrays, which Spark broadcasts as part of the UDF closure."""

    def __init__(self, model: StoredModel):
        self._columns = [col(quoted(name)).cast("double") for name in model.features]
        self._trees = []
        feature_indices = {
            name: index for index, name in enumerate(model.features, start=1)
        }
        for root in model.trees.values():
            # The right child is stored directly after the left child, and each leaf points to itself.
            nodes, rows = [(root, 0)], []
            for node_index, (node, depth) in enumerate(nodes):
                if isinstance(node, Leaf):
                    rows.append((0, np.nan, False, node_index, node.value))
                else:
                    rows.append(
                        (
                            feature_indices[node.feature],
                            node.threshold,
                            not node.missing_left,
                            len(nodes),
                            0.0,
                        )
                    )
                    nodes += [(node.left, depth + 1), (node.right, depth + 1)]
            self._trees.append((depth, *map(np.array, zip(*rows))))
        self.n_nodes = sum(len(tree[-1]) for tree in self._trees)

    def margin(self, base_margin: Column) -> Column:
        """Return ``base_margin`` plus one leaf value per tree, summed pairwise to match :func:`balanced_sum`."""
        trees = self._trees

        def predict_margin(*columns: pa.Array) -> pa.Array:
            return pa.array(
                _pairwise_sum(_iter_margin_terms(trees, columns), 1 + len(trees))
            )

        return arrow_udf(predict_margin, "double")(base_margin, *self._columns)

    def running_margins(self, base_margin: Column) -> Column:
        """Return an array of the cumulative margin after each tree, starting from ``base_margin``."""
        trees = self._trees

        def predict_running_margins(*columns: pa.Array) -> pa.Array:
            sums = np.cumsum(list(_iter_margin_terms(trees, columns)), axis=0)[1:].T
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1, dtype=np.int32) * len(trees), sums.ravel()
            )

        return arrow_udf(predict_running_margins, "array<double>")(
            base_margin, *self._columns
        )


def _iter_margin_terms(
    trees: list[tuple], columns: tuple[pa.Array, ...]
) -> Iterator[np.ndarray]:
    """Yield the base margin (the first column), then each tree's leaf values for the batch."""
    values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
    row_indices = np.arange(values.shape[1])
    yield values[0]
    for depth, feature, threshold, missing_right, left, leaf_value in trees:
        node = np.zeros(len(row_indices), np.intp)
        for _ in range(depth):
            value = values[feature[node], row_indices]
            node = left[node] + np.where(
                np.isnan(value), missing_right[node], value >= threshold[node]
            )
        yield leaf_value[node]


def _pairwise_sum(terms: Iterator[np.ndarray], count: int) -> np.ndarray:
    return (
        next(terms)
        if count == 1
        else _pairwise_sum(terms, count // 2) + _pairwise_sum(terms, count - count // 2)
    )
