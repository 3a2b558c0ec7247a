"""Helpers for processing blocks of rows as NumPy arrays on the executors."""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate treeReduce fan-in limit: the number of task results merged by a single process.
MAX_MERGED_TASKS = 64


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def to_feature_matrix(table: pa.Table, num_features: int) -> np.ndarray:
    """Convert the ``features`` array column to a matrix with one row per record."""
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, num_features)
    )


def sum_over_blocks(blocks: RDD, map_func: Callable[[tuple], tuple]) -> tuple:
    """Map each block to a tuple of arrays and sum the results element-wise in a single job."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), MAX_MERGED_TASKS)))
    return blocks.map(map_func).treeReduce(
        lambda left, right: tuple(map(np.add, left, right)), depth
    )
