"""Exact ranking and running totals over groups of any size.

A window partitioned by model or feature would sort each group in a single task. These operators split each
group into range partitions of bounded size, process them in parallel, and propagate only one subtotal per
range across the group. The input is materialized first; inputs of only a few megabytes fall back to a
regular window.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_first,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from lendscope import storage
from lendscope.functions.sql import quoted
from lendscope.operators.joins import lookup_join

# On-disk size of a range. It grows from the minimum to the maximum once all cores are in use.
MIN_RANGE_BYTES = 256 << 10
MAX_RANGE_BYTES = 64 << 20
# Number of ranges. Below the minimum, the extra passes to compute the boundaries cost more than they save.
MIN_RANGES = 8
MAX_RANGES = 20_000
# Approximate number of values sampled per range to estimate the boundaries.
SAMPLES_PER_BOUNDARY = 200

_RANGE_COLUMN = "_range"


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, according to ``order``.

    Map-side partial aggregation reduces a skewed key to one row per task before the shuffle.
    The sort is fastest when the highest-cardinality key comes first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_last"))
    return latest_df.select(*keys, "_last.*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the column named by ``rank``.

    Spark pushes a row number limit below the shuffle, so a large group shuffles at most ``n`` rows per
    task. If ``n`` exceeds the threshold for that optimization, rows are numbered using range partitioning.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked_df.filter(col(rank) <= n)
    top_df = with_row_numbers(df, by, order).filter(col("position") <= n)
    return top_df.select(*df.columns, col("position").cast("int").alias(rank))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    count_cols: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add a running total ``cum_<col>``, ordered by ``value``, and a group total ``total_<col>`` per count column.

    ``df`` must be materialized, with one row per group and ``value``, which must be numeric and non-null.
    """
    sort_order = desc_nulls_first if descending else asc_nulls_first
    num_ranges = range_count(df)
    boundaries = compute_range_boundaries(df, value, num_ranges)
    if not boundaries:
        group_window = Window.partitionBy(*by).orderBy(sort_order(value))
        return _repartition_by_group(df, by).withColumns(
            _sums(
                count_cols,
                "cum_",
                group_window.rowsBetween(Window.unboundedPreceding, 0),
            )
            | _sums(count_cols, "total_", whole(group_window))
        )

    bucketed_df = with_range_ids(df, {_RANGE_COLUMN: (value, boundaries)})
    subtotals_df = bucketed_df.groupBy(*by, _RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    cross_range_window = Window.partitionBy(*by).orderBy(sort_order(_RANGE_COLUMN))
    offsets_df = subtotals_df.withColumns(
        _sums(
            count_cols,
            "",
            cross_range_window.rowsBetween(Window.unboundedPreceding, -1),
        )
        | _sums(count_cols, "total_", whole(cross_range_window))
    )
    # Prepend the total of all preceding ranges to each range as an extra row, to avoid a join.
    combined_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
    # Boundaries coincide when many groups share a value; also partition by group to split the skewed range.
    is_balanced = len(boundaries) + 1 == num_ranges
    partitioned_df = (
        combined_df.repartitionById(num_ranges, _RANGE_COLUMN)
        if is_balanced
        else combined_df.repartition(num_ranges, *by, _RANGE_COLUMN)
    )
    range_window = (
        Window.partitionBy(*by, _RANGE_COLUMN)
        .orderBy(sort_order(value))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"total_{name}": first(f"total_{name}").over(range_window)
        for name in count_cols
    }
    return (
        partitioned_df.withColumns(_sums(count_cols, "cum_", range_window) | totals)
        .filter(col(value).isNotNull())
        .drop(_RANGE_COLUMN)
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``.

    ``order`` must uniquely identify each row within a group. Its tie-breaking columns also allow long runs
    of ties in the first column to be split across ranges.
    """
    return with_row_numbers_materialized(storage.materialize(df), by, order)


def with_row_numbers_materialized(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Same as :func:`with_row_numbers`, for a DataFrame that is already materialized."""
    num_ranges = range_count(df)
    if num_ranges == 1:
        group_window = Window.partitionBy(*by).orderBy(*order)
        position = row_number().over(group_window).cast("bigint")
        group_size = count("*").over(whole(group_window))
        return _repartition_by_group(df, by).withColumns(
            {"position": position, "group_size": group_size}
        )

    # Spark resamples the range boundaries for every plan, so materialize the rows to keep their IDs stable.
    numbered_df = storage.materialize(
        df.repartitionByRange(num_ranges, *by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {_RANGE_COLUMN: spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    range_stats_df = numbered_df.groupBy(*by, _RANGE_COLUMN).agg(
        F.max("_row").alias("_last"), count("*").alias("_rows")
    )
    cross_range_window = Window.partitionBy(*by).orderBy(_RANGE_COLUMN)
    offsets_df = range_stats_df.select(
        *by,
        _RANGE_COLUMN,
        (F.sum("_rows").over(cross_range_window) - col("_last")).alias("_shift"),
        F.sum("_rows").over(whole(cross_range_window)).alias("group_size"),
    )
    joined_df = lookup_join(
        numbered_df, storage.materialize(offsets_df), [*by, _RANGE_COLUMN]
    )
    return joined_df.select(
        *df.columns, expr("_row + _shift AS position"), "group_size"
    )


def compute_range_boundaries(df: DataFrame, value: str, num_ranges: int) -> list[float]:
    """Estimate boundaries for ranges with similar row counts. They affect only partitioning, never results."""
    if num_ranges < 2:
        return []
    fraction = min(1.0, SAMPLES_PER_BOUNDARY * num_ranges / max(df.count(), 1))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.select(value)
        .sample(fraction, seed=0)
        .approxQuantile(value, probabilities, 0.1 / num_ranges)
    )
    return sorted(
        {boundary + 0.0 for boundary in boundaries if math.isfinite(boundary)}
    )


def with_range_ids(
    df: DataFrame, range_specs: Mapping[str, tuple[str, Sequence[float]]]
) -> DataFrame:
    """Add a range ID column per spec: the number of ascending boundaries at or below the input column's value.

    Uses binary search, so it stays cheap even with thousands of boundaries. Nulls are preserved.
    """
    input_cols = {
        f"_sought_{name}": expr(f"{quoted(value)} + 0D")
        for name, (value, _) in range_specs.items()
    }
    # Bucketizer requires at least one inner boundary; fall back to the largest double if there is none.
    splits = [
        [-math.inf, *(boundaries or [sys.float_info.max]), math.inf]
        for _, boundaries in range_specs.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(input_cols),
        outputCols=list(range_specs),
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(df.withColumns(input_cols).drop(*range_specs))
    passthrough_cols = [quoted(name) for name in df.columns if name not in range_specs]
    return bucketed_df.selectExpr(
        *passthrough_cols,
        *(f"int({name}) AS {name}" for name in map(quoted, range_specs)),
    )


def whole(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition, keeping its ordering so it shares a sort with running sums."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def range_count(df: DataFrame) -> int:
    """Return the number of ranges for a materialized DataFrame, or 1 if it is small enough for a regular window."""
    size_bytes = storage.get_size_in_bytes(df)
    if size_bytes < MIN_RANGES * MIN_RANGE_BYTES:
        return 1
    target_parallelism = min(
        size_bytes / MIN_RANGE_BYTES,
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return min(
        math.ceil(max(MIN_RANGES, target_parallelism, size_bytes / MAX_RANGE_BYTES)),
        MAX_RANGES,
    )


def _repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Make the window's shuffle explicit, with a fixed partition count that Spark will not coalesce into one."""
    if not by or storage.get_size_in_bytes(df) < MIN_RANGE_BYTES:
        return df
    return df.repartition(MIN_RANGES, *by)


def _sums(count_cols: Sequence[str], prefix: str, window) -> dict[str, Column]:
    return {prefix + name: F.sum(name).over(window) for name in count_cols}
