"""Skew-aware joins and key range filters for data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from lendscope import storage
from lendscope.functions.sql import quoted, unused_column_name

# Broadcast size limits for a whole lookup table and for its hot-key rows, respectively.
BROADCAST_BYTES = 8 << 20
HOT_BROADCAST_BYTES = 128 << 20
# A hot key must account for more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000
# Approximate minimum number of sampled rows per hot key. Sampling affects only the plan, never the result.
DRAWS_PER_HOT_KEY = 1_000
# Number of equal-width buckets for a batch's keys, and the maximum number of ranges used to cover them.
KEY_CELLS = 8_192
MAX_KEY_RANGES = 48


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a materialized ``lookup`` table; ``how`` is 'inner' or 'left'.

    A small lookup is broadcast. For a large one, only the rows matching hot keys in ``facts`` are broadcast,
    so the skewed facts avoid a shuffle. The remaining, evenly distributed facts use a shuffle join. If the
    hot-key rows are also too large to broadcast, they use a salted join. Pass the lookup's ``size`` in bytes
    if it is a filtered subset of a materialized table.
    """
    if (storage.get_size_in_bytes(lookup) if size is None else size) <= BROADCAST_BYTES:
        return join_with_nulls(facts, broadcast(lookup), keys, how)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )

    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys = _find_skewed_values(facts, key_hash)
    if not hot_keys:
        return join_with_nulls(facts, lookup, keys, how)
    is_hot = expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})")
    hot_lookup = storage.materialize(lookup.filter(is_hot))
    if storage.get_size_in_bytes(hot_lookup) <= HOT_BROADCAST_BYTES:
        hot_joined = join_with_nulls(
            facts.filter(is_hot), broadcast(hot_lookup), keys, how
        )
    else:
        hot_joined = _salted_join(
            facts.filter(is_hot), hot_lookup, keys, how, key_hash, hot_keys
        )
    return hot_joined.unionByName(
        join_with_nulls(facts.filter(~is_hot), lookup.filter(~is_hot), keys, how)
    )


def look_up_text(
    df: DataFrame, table: DataFrame, features: Sequence[str], result: str
) -> DataFrame:
    """Add ``<feature>_<result>`` per string column from a materialized table of ``feature``, ``value`` and ``result``.

    Lookup size is estimated per feature, so one free-text column does not force a shuffle join for the
    others. Unmatched values yield null.
    """
    table = table.filter(col("feature").isin(*features))
    size_estimates = table.groupBy("feature").agg(
        expr("sum(zeroifnull(octet_length(value)) + 16)")
    )
    sizes = dict.fromkeys(features, 0) | dict(
        storage.collect_bounded(size_estimates, len(features), "features")
    )
    for i, name in enumerate(sorted(features, key=sizes.get, reverse=True)):
        if i and sizes[name] > BROADCAST_BYTES:
            # A large lookup scans the facts several times, so materialize to avoid recomputing the previous join.
            df = storage.materialize(df)
        lookup = (
            table.filter(col("feature") == name)
            .select("value", result)
            .toDF(name, f"{name}_{result}")
        )
        df = lookup_join(df, lookup, [name], "left", size=sizes[name])
    return df


def join_with_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, in which null keys match each other as they do in ``groupBy``."""
    prefix = unused_column_name(*left.columns, *right.columns)
    key_aliases = {key: f"{prefix}{i}" for i, key in enumerate(keys)}
    conditions = [
        col(quoted(key)).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate covering the batch's integer keys with a few ranges that exclude the widest gaps.

    When applied to a large history table before joining it to the batch, the predicate is pushed down to the
    Parquet scan and skips unrelated row groups, even if the batch contains both very old and new keys.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    buckets = batch.groupBy(
        expr(f"{quoted(key)} DIV {(max_key - min_key) // KEY_CELLS + 1}L")
    ).agg(F.min(key), F.max(key))
    bounds = sorted(
        row[1:]
        for row in storage.collect_bounded(buckets.dropna(), KEY_CELLS + 1, "cells")
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: MAX_KEY_RANGES - 1]), len(bounds)]
    ranges = [
        (bounds[split][0], bounds[next_split - 1][1])
        for split, next_split in zip(splits, splits[1:])
    ]
    return expr(
        " OR ".join(
            f"({quoted(key)} >= {start}L AND {quoted(key)} <= {end}L)"
            for start, end in ranges
        )
    )


def _find_skewed_values(df: DataFrame, value: str) -> dict[int, int]:
    """Estimate the partitions needed for each value whose rows exceed a quarter of an average shuffle partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = df.count()
    max_hot_keys = min(4 * n_partitions, MAX_HOT_KEYS)
    sample_size = min(n_rows, DRAWS_PER_HOT_KEY * max_hot_keys)
    sample = df.select(expr(value).alias("value")).sample(
        sample_size / max(n_rows, 1), seed=0
    )
    hot_counts = (
        sample.groupBy("value")
        .count()
        .filter(col("count") > sample_size // max_hot_keys)
    )
    return {
        key: math.ceil(n * n_partitions / sample_size)
        for key, n in storage.collect_bounded(hot_counts, 2 * max_hot_keys, "hot keys")
    }


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_hash: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Join on salted keys, using ``salt_counts`` salts per key hash and replicating lookup rows for each salt."""
    salt_col = unused_column_name(*facts.columns, *lookup.columns)
    n_salts = expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in salt_counts.items())})[{key_hash}]"
    )
    hashable_cols = [
        quoted(name)
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = facts.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return join_with_nulls(
        salted_facts, replicated_lookup, [*keys, salt_col], how
    ).drop(salt_col)
