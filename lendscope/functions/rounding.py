"""Value counts with rounding, which keeps the output small even for high-cardinality columns."""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendscope.functions.blocks import rebatch
from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.sql import quoted

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep 8 of a double's 52 mantissa bits, so that values in the same bucket differ by less than 0.4%.
TRUNCATION_MASK = -1 << 44
ROWS_PER_COUNT = 2**17


def count_rounded_values(
    df: DataFrame, features: Sequence[str], exact_buckets: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Count finite values by ``feature`` and ``value`` (rounded towards zero), with the count in ``values``.

    Values that fall into one of their feature's ``exact_buckets`` are not rounded.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, ROWS_PER_COUNT):
            for name, column in zip(features, table.columns):
                values = column.to_numpy()
                values = values[np.isfinite(values)]
                buckets = (values.view(np.int64) & TRUNCATION_MASK).view(np.float64)
                group_keys = np.where(
                    np.isin(buckets, exact_buckets.get(name, ())), values, buckets
                )
                distinct, counts = np.unique(group_keys + 0.0, return_counts=True)
                yield pa.record_batch(
                    {
                        "feature": pa.repeat(name, len(counts)),
                        "value": distinct,
                        "values": counts,
                    }
                )

    first_col, *other_cols = (col(quoted(name)).cast("double") for name in features)
    features_df = df.select(split_codegen_methods(first_col), *other_cols).toDF(
        *(f"_{i}" for i in range(len(features)))
    )
    partial_counts_df = features_df.mapInArrow(
        count_partition, "feature string, value double, values bigint"
    )
    return partial_counts_df.groupBy("feature", "value").agg(
        F.sum("values").alias("values")
    )
