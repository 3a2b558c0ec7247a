"""Gradient boosting with one pass over the data per tree, instead of one per tree level.

Training is pipelined: several trees grow at once, each a level behind the previous one, and a single Spark job
aggregates all their histograms. A tree's splits therefore use the residuals from when it was started, at most
``depth`` trees earlier. Its leaf values are computed last, from the residuals after all earlier trees. Loss, gain
and leaf values are defined as in Spark ML: the trees sum to half the log-odds, and the first has no shrinkage.
"""

import math
import pickle
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, xxhash64

from lendscope import storage
from lendscope.functions.blocks import to_feature_matrix, rebatch, sum_over_blocks
from lendscope.settings import Backend

# Serialize this module's functions with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for computing candidate split thresholds, as in Spark ML. All rows are then binned by them.
THRESHOLD_SAMPLE_ROWS = 10_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000
# How often to update the cached margins, and how often to checkpoint them to truncate their lineage.
TREES_PER_UPDATE = 10
UPDATES_PER_CHECKPOINT = 10

# Residuals are summed as integer multiples of 1 / FIXED_POINT_SCALE, so sums do not depend on partitioning.
# Each row also adds ROW_COUNT_INCREMENT. Within a block, one double then holds both the count and the sum exactly.
BLOCK_ROWS = 2**16
FIXED_POINT_SCALE = 2.0**18
ROW_COUNT_INCREMENT = 2.0**36


class Tree:
    """A regression tree whose nodes are numbered from 0, level by level.

    ``forks`` maps each split node to its feature, the last bin that goes left, and its left child; the right child
    is the next node. A finished tree has per-node ``rows``, ``weights`` and ``values``; predictions scale the
    values by the learning ``rate``.
    """

    def __init__(self, index: int, n_finished: int, backend: Backend, seed: int):
        self.backend = backend
        self.known = n_finished
        self.random = np.random.default_rng([seed % 2**64, index])
        self.scale, self.rate = (4.0, backend.learning_rate) if index else (2.0, 1.0)
        self.salt = int(self.random.integers(2**32)) | 1
        self.forks: dict[int, tuple[int, int, int]] = {}
        self.gains: dict[int, float] = {}
        self.level = 0
        self.counted = [0]
        self.siblings = []
        self.parents = None

    def split(self, node_hists: np.ndarray) -> None:
        """Grow one level from the ``counted`` nodes' histograms, deriving siblings by subtraction from the parent."""
        self.level += 1
        nodes = self.counted + self.siblings
        histograms = (
            np.concatenate([node_hists, self.parents - node_hists], axis=1)
            if self.siblings
            else node_hists
        )
        left = histograms.cumsum(axis=-1)
        right = left[..., -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled_mean_diff = (
                self.scale
                * (left[1] / left[2] - right[1] / right[2])
                / (left[2] + right[2])
            )
        width = histograms.shape[2]
        feature_mask = self.random.random((len(nodes), width)).argsort() < math.ceil(
            self.backend.feature_share * width
        )
        valid_splits = feature_mask[..., None] & (
            np.minimum(left[0], right[0]) >= self.backend.min_leaf_rows
        )
        gains = (
            np.where(valid_splits & np.isfinite(scaled_mean_diff), scaled_mean_diff, 0)
            ** 2
            * left[2]
            * right[2]
        )

        self.counted, self.siblings, split_indices = [], [], []
        for i, node in enumerate(nodes):
            feature, split_bin = divmod(int(gains[i].argmax()), gains.shape[-1])
            if gains[i, feature, split_bin] > 0:
                child = 2 * len(self.forks) + 1
                self.forks[node], self.gains[node] = (feature, split_bin, child), float(
                    gains[i, feature, split_bin]
                )
                right_is_smaller = int(
                    right[0, i, feature, split_bin] < left[0, i, feature, split_bin]
                )
                self.counted.append(child + right_is_smaller)
                self.siblings.append(child + 1 - right_is_smaller)
                split_indices.append(i)
        self.parents = histograms[:, split_indices]

    def finish(self, sums: np.ndarray) -> None:
        """Compute each node's row count, weight and value from the per-leaf sums."""
        for node, (_, _, child) in sorted(self.forks.items(), reverse=True):
            sums[:, node] = sums[:, child] + sums[:, child + 1]
        self.rows, self.weights, self.parents = (
            sums[0].astype(int),
            sums[2] / FIXED_POINT_SCALE,
            None,
        )
        self.values = self.scale * sums[1] / np.maximum(sums[2], 1)


def grow_trees(
    rows: DataFrame, width: int, backend: Backend, seed: int
) -> tuple[list[Tree], list[np.ndarray]]:
    """Train the trees configured by ``backend`` and return them with each feature's upper bin thresholds."""
    size, min_weight, max_weight = rows.agg(
        count("*"), F.min("weight"), F.max("weight")
    ).first()
    sample_df = rows.sample(
        min(1.0, max(THRESHOLD_SAMPLE_ROWS, backend.split_bins**2) / size), seed=seed
    ).select("features")
    thresholds = [
        _compute_bin_thresholds(values, backend.split_bins)
        for values in to_feature_matrix(sample_df.toArrow(), width).T
    ]
    n_bins = 1 + max(map(len, thresholds))
    storage.configure_checkpoint_dir(rows.sparkSession)
    blocks = _build_binned_blocks(
        rows, size, thresholds, max_weight if min_weight < max_weight else None
    )
    cached_rdds, finished, growing, n_applied = (
        [blocks.persist(StorageLevel.MEMORY_AND_DISK)],
        [],
        [],
        0,
    )

    def get_boosting_steps(start: int, end: int | None = None) -> list[tuple]:
        return [(tree.forks, tree.rate * tree.values) for tree in finished[start:end]]

    try:
        while len(finished) < backend.trees:
            # The first tree changes the residuals too much to grow another concurrently.
            if len(finished) + len(growing) < backend.trees and (
                finished or not growing
            ):
                growing.append(
                    Tree(len(finished) + len(growing), len(finished), backend, seed)
                )
            if growing[0].known >= n_applied + TREES_PER_UPDATE:
                blocks = blocks.map(
                    partial(
                        _update_margins,
                        get_boosting_steps(n_applied, n_applied + TREES_PER_UPDATE),
                    )
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                n_applied += TREES_PER_UPDATE
                if n_applied % (TREES_PER_UPDATE * UPDATES_PER_CHECKPOINT) == 0:
                    blocks.checkpoint()

            tree_to_finish = (
                growing.pop(0) if growing[0].level == backend.depth else None
            )
            histogram_requests = [
                (tree.known - n_applied, tree.salt, tree.forks, tree.counted)
                for tree in growing
            ]
            leaf_request = tree_to_finish and (
                tree_to_finish.salt,
                tree_to_finish.forks,
            )
            sum_block = partial(
                _sums,
                get_boosting_steps(n_applied),
                histogram_requests,
                leaf_request,
                backend.row_share,
                n_bins,
            )
            histograms, leaf_sums = map(
                _with_weights, sum_over_blocks(blocks, sum_block)
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()

            for tree in growing:
                node_hists, histograms = np.split(
                    histograms, [len(tree.counted)], axis=1
                )
                tree.split(node_hists)
            if tree_to_finish:
                tree_to_finish.finish(leaf_sums)
                finished.append(tree_to_finish)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return finished, thresholds


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, reduced to roughly equal-frequency bins if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    indices = (
        np.searchsorted(
            counts.cumsum() - counts / 2, np.arange(1, bins) * len(values) / bins
        )
        - 1
    )
    return np.unique(midpoints.take(indices, mode="clip"))


def _build_binned_blocks(
    rows: DataFrame, size: int, thresholds: list[np.ndarray], max_weight: float | None
) -> RDD:
    """Build an RDD of blocks: binned features, labels, weights (``None`` if uniform), sampling hashes and margins."""
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, BLOCK_ROWS):
            columns = zip(thresholds, to_feature_matrix(table, len(thresholds)).T)
            bins = np.array(
                [
                    edges.searchsorted(values).astype(bin_dtype)
                    for edges, values in columns
                ]
            )
            label = table["label"].to_numpy().astype(np.int8)
            row_hash = table["draw"].to_numpy().astype(np.uint32)
            weight = max_weight and table["weight"].to_numpy() / max_weight
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            (bins, label, weight, row_hash, np.zeros(len(label)))
                        )
                    ]
                }
            )

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(min(size / MIN_ROWS_PER_TASK, n_cores), size / MAX_ROWS_PER_TASK)
    )
    hashed_df = rows.withColumn(
        "draw", xxhash64(monotonically_increasing_id())
    ).coalesce(n_partitions)
    return hashed_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _with_weights(sums: np.ndarray) -> np.ndarray:
    """Return counts, residuals and weights along axis 0, deriving weights from counts for uniformly weighted rows."""
    return (
        sums if len(sums) == 3 else np.concatenate([sums, FIXED_POINT_SCALE * sums[:1]])
    )


def _assign_nodes(splits: dict, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf node ID. One vectorized byte scan per split is faster than row-by-row traversal."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for parent, (feature, split_bin, child) in splits.items():
        child_offsets = (bins[feature] > split_bin).view(
            np.uint8
        ) + node_ids.dtype.type(child - parent)
        node_ids += child_offsets * (node_ids == parent).view(np.uint8)
    return node_ids


def _staged_margins(steps: list[tuple], block: tuple) -> list[np.ndarray]:
    """Return a block's cached margins, followed by its margins after each boosting step."""
    margins = [block[-1]]
    for splits, values in steps:
        margins.append(margins[-1] + values.take(_assign_nodes(splits, block[0])))
    return margins


def _update_margins(steps: list[tuple], block: tuple) -> tuple:
    return *block[:-1], _staged_margins(steps, block)[-1]


def _sums(
    steps: list[tuple],
    wanted: list[tuple],
    last: tuple | None,
    row_share: float,
    n_bins: int,
    block: tuple,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a block by node, feature and bin for the ``wanted`` nodes, and by leaf for the ``last`` tree."""
    bins, label, weight, row_hash, _ = block
    margins = _staged_margins(steps, block)

    def get_sample_mask(salt: int) -> np.ndarray:
        return row_hash * np.uint32(salt) <= np.uint32(row_share * (2**32 - 1))

    def compute_row_stats(margin: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
        scale = (
            FIXED_POINT_SCALE
            if weight is None
            else np.ceil(FIXED_POINT_SCALE * weight[indices])
        )
        packed_residual = (
            np.rint(scale * (label[indices] - 0.5 - np.tanh(margin[indices]) / 2))
            + ROW_COUNT_INCREMENT
        )
        return [packed_residual] if weight is None else [packed_residual, scale]

    def unpack_sums(sums: np.ndarray) -> np.ndarray:
        counts = np.rint(sums[0] / ROW_COUNT_INCREMENT)
        return np.array([counts, sums[0] - counts * ROW_COUNT_INCREMENT, *sums[1:]])

    leaf_sums = np.zeros((1 if weight is None else 2, 0))
    histograms = [np.zeros((len(leaf_sums), 0, len(bins), n_bins))]
    for stage, salt, splits, nodes in wanted:
        node_offsets = np.full(2 * len(splits) + 1, -1)
        node_offsets[nodes] = n_bins * np.arange(len(nodes))
        row_offsets = node_offsets.take(_assign_nodes(splits, bins))
        indices = np.flatnonzero((row_offsets >= 0) & get_sample_mask(salt))
        row_offsets, row_stats = row_offsets[indices], compute_row_stats(
            margins[stage], indices
        )
        cells = (row_offsets + column.take(indices) for column in bins)
        sums = [
            [np.bincount(cell, stat, len(nodes) * n_bins) for stat in row_stats]
            for cell in cells
        ]
        histograms.append(
            np.reshape(sums, (len(bins), len(row_stats), len(nodes), n_bins)).transpose(
                1, 2, 0, 3
            )
        )
    if last:
        salt, splits = last
        indices = np.flatnonzero(get_sample_mask(salt))
        node_ids = _assign_nodes(splits, bins)[indices]
        leaf_sums = np.array(
            [
                np.bincount(node_ids, stat, 2 * len(splits) + 1)
                for stat in compute_row_stats(margins[-1], indices)
            ]
        )
    return unpack_sums(np.concatenate(histograms, axis=1)), unpack_sums(leaf_sums)
