"""An exact stratified train/test split that never shuffles the dataset.

Each row gets a 64-bit hash of its key and the seed, and the rows with the lowest hashes in each class
form the test set. Each class's cutoff is found by bucketing hashes on their leading bits and refining
the bucket that contains the cutoff: two passes over key and target for millions of rows, three for
billions and four for trillions. The split itself is then a per-row comparison.

With too many classes to collect these counts, the hashes are ranked using range partitioning instead, and
test counts and cutoffs stay in DataFrames. Both strategies select the same rows.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnan,
    lit,
    shiftright,
    when,
    xxhash64,
)

from lendscope import storage
from lendscope.functions.sql import widen_count, quoted, unused_column_name
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import with_row_numbers
from lendscope.schema import EmptyDatasetError, require_columns

MAX_COUNTED_CLASSES = 50
BITS_PER_PASS = 10
# A bucket with at most this many rows is resolved to individual hashes in the next pass.
LAST_CELL_ROWS = 16_384


@dataclass(frozen=True)
class Split:
    """The labelled ``rows``, with a ``split`` column set to 'train' or 'test', and the row counts."""

    rows: DataFrame
    n_train: int
    n_test: int
    n_unlabelled: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'").drop("split")


def stratified_split(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    *,
    test_size: float = 0.2,
    seed: int = 42,
    classes: Sequence[Hashable] | None = None,
) -> Split:
    """Split into train and test sets with the same class proportions, regardless of row order or partitioning.

    ``keys`` must uniquely identify a row. Rows whose target is null, NaN or not in ``classes`` are excluded.

    Raises:
        ValueError: for missing columns, no labelled rows, a single-row class or an empty training set.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"the test size must lie between 0 and 1, not {test_size}")
    require_columns(df.columns, [target, *keys])
    label = _label(df, target, classes)
    row_hash = xxhash64(lit(seed).cast("bigint"), *map(quoted, keys))
    hashes_df = df.select(label.alias("label"), row_hash.alias("draw"))

    bucket_counts = _count_buckets(hashes_df, 64 - BITS_PER_PASS)
    n_unlabelled = sum(bucket_counts.pop(None, {}).values())
    if len(bucket_counts) > MAX_COUNTED_CLASSES:
        return _split_many_classes(df, label, row_hash, test_size)
    sizes = {value: sum(counts.values()) for value, counts in bucket_counts.items()}
    test_counts = allocate_test_counts(sizes, test_size)
    cutoffs = _find_class_cutoffs(
        hashes_df, bucket_counts, {value: n for value, n in test_counts.items() if n}
    )

    split_expr = when(row_hash <= _lookup_by_class(label, cutoffs), "test").otherwise(
        "train"
    )
    n_test = sum(test_counts.values())
    split_df = df.filter(label.isNotNull()).withColumn("split", split_expr)
    return Split(split_df, sum(sizes.values()) - n_test, n_test, n_unlabelled)


def allocate_test_counts(
    sizes: Mapping[Hashable, int], test_size: float
) -> dict[Hashable, int]:
    """Return test row counts per class. Training rows are allocated by largest remainder, lower class first on ties."""
    if not sizes:
        raise EmptyDatasetError("the labelled dataset")
    total = sum(sizes.values())
    n_train = _compute_train_size(
        total, test_size, sorted(value for value, size in sizes.items() if size == 1)
    )
    train_counts = {value: n_train * size // total for value, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda value: (-(n_train * sizes[value] % total), value)
    )
    for value in by_remainder[: n_train - sum(train_counts.values())]:
        train_counts[value] += 1
    return {value: size - train_counts[value] for value, size in sizes.items()}


def _compute_train_size(
    total: int, test_size: float, singleton_classes: Sequence[Hashable]
) -> int:
    if singleton_classes:
        raise ValueError(
            f"a class of one row cannot be on both sides: {', '.join(map(str, singleton_classes))}"
        )
    n_train = total - math.ceil(Fraction(str(test_size)) * total)
    if not n_train:
        raise ValueError(
            f"a test size of {test_size} leaves none of {total} rows for training"
        )
    return n_train


def _split_many_classes(
    df: DataFrame, label: Column, row_hash: Column, test_size: float
) -> Split:
    """Split by the rule of :func:`allocate_test_counts`, computing the test counts and cutoffs in DataFrames."""
    labelled_df = df.filter(label.isNotNull())
    hashes_df = labelled_df.select(label.alias("label"), row_hash.alias("draw"))
    sizes = storage.materialize(hashes_df.groupBy("label").count())
    total, singleton_class = sizes.selectExpr(
        "sum(count)", "min(IF(count = 1, label, NULL))"
    ).first()
    n_train = _compute_train_size(
        total, test_size, [] if singleton_class is None else [singleton_class]
    )

    numerator = f"{widen_count(f'{n_train}L')} * {widen_count('count')}"
    allocations = sizes.selectExpr(
        "*",
        f"{numerator} DIV {total}L AS train",
        f"{numerator} % {total}L AS remainder",
    )
    n_remaining = n_train - allocations.agg(F.sum("train")).first()[0]
    by_remainder = with_row_numbers(allocations, [], [desc("remainder"), "label"])
    test_counts = storage.materialize(
        by_remainder.selectExpr(
            "label", f"count - train - int(position <= {n_remaining}) AS quota"
        )
    )
    boundary_exprs = (
        "max(IF(position <= quota, draw, NULL)) AS cut",
        "min(IF(position > quota, draw, NULL)) AS next",
    )
    ranked_df = lookup_join(
        with_row_numbers(hashes_df, ["label"], ["draw"]), test_counts, ["label"]
    )
    cutoffs = storage.materialize(
        ranked_df.groupBy("label").agg(*map(expr, boundary_exprs))
    )
    if not cutoffs.filter("cut = next").isEmpty():
        raise ValueError("the split needs keys that tell all rows apart")

    class_col, cutoff_col = (
        f"{unused_column_name(*df.columns)}{name}" for name in ("class", "cut")
    )
    cutoff_lookup = cutoffs.select("label", "cut").toDF(class_col, cutoff_col)
    split_df = lookup_join(
        labelled_df.withColumn(class_col, label), cutoff_lookup, [class_col]
    )
    split_df = split_df.withColumn(
        "split", when(row_hash <= col(cutoff_col), "test").otherwise("train")
    )
    return Split(
        split_df.drop(class_col, cutoff_col),
        n_train,
        total - n_train,
        df.count() - total,
    )


def _label(df: DataFrame, target: str, classes: Sequence[Hashable] | None) -> Column:
    label = col(quoted(target))
    if classes is not None:
        return when(label.isin(*classes), label)
    return (
        when(~isnan(label), label)
        if dict(df.dtypes)[target] in ("float", "double")
        else label
    )


def _find_class_cutoffs(
    hashes_df: DataFrame, bucket_counts: Mapping, ranks: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Find the hash at the given rank in each class, starting from the first pass's bucket counts."""
    shift = 64 - BITS_PER_PASS
    while True:
        positions = {
            value: _find_bucket_for_rank(bucket_counts[value], rank)
            for value, rank in ranks.items()
        }
        cutoff_buckets = {value: bucket for value, (bucket, _) in positions.items()}
        ranks = {value: rank for value, (_, rank) in positions.items()}
        if shift == 0:
            if any(
                bucket_counts[value][bucket] != ranks[value]
                for value, bucket in cutoff_buckets.items()
            ):
                raise ValueError("the split needs keys that tell all rows apart")
            return cutoff_buckets
        candidates_df = hashes_df.filter(
            shiftright("draw", shift) == _lookup_by_class(col("label"), cutoff_buckets)
        )
        max_bucket_rows = max(
            bucket_counts[value][bucket] for value, bucket in cutoff_buckets.items()
        )
        shift = (
            0 if max_bucket_rows <= LAST_CELL_ROWS else max(shift - BITS_PER_PASS, 0)
        )
        bucket_counts = _count_buckets(candidates_df, shift)


def _count_buckets(hashes_df: DataFrame, shift: int) -> dict[Hashable, dict[int, int]]:
    """Count rows by class and hash prefix. With too many classes, collect only enough counts to detect that."""
    counts = hashes_df.groupBy("label", shiftright("draw", shift)).count()
    buckets_per_class = (
        1 << BITS_PER_PASS if shift else max(LAST_CELL_ROWS, 1 << BITS_PER_PASS)
    )
    bucket_counts = defaultdict(dict)
    for value, bucket, n_rows in counts.take(
        (MAX_COUNTED_CLASSES + 1) * buckets_per_class + 1
    ):
        bucket_counts[value][bucket] = n_rows
    return dict(bucket_counts)


def _find_bucket_for_rank(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at ``rank``, and that row's rank within the bucket."""
    for bucket in sorted(counts):
        if rank <= counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    raise RuntimeError("the dataset changed while it was being split")


def _lookup_by_class(label: Column, lookup: Mapping[Hashable, int]) -> Column:
    return coalesce(
        *(when(label == value, lit(n).cast("bigint")) for value, n in lookup.items())
    )
