"""Inner, anti and left joins against a lookup table that avoid shuffling the whole corpus.

A small table is broadcast. For a large one, only a size-bounded blocked Bloom filter is broadcast (Putze, Sanders and
Singler, 2007). Rows that the filter rejects skip the shuffle, and the rest go through an exact join, so the filter
affects shuffle volume but never the result. Join keys are null-safe, and duplicate rows are preserved.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from lendscope import storage
from lendscope.functions.sql import unused_column_name
from lendscope.llm.frames import attach, is_broadcastable, unused_column_prefix

# Each key sets this many bits in one 64-bit block. At this many keys per block, the false positive rate is 1 in 200.
BITS_PER_KEY = 4
KEYS_PER_BLOCK = 4
# Maximum filter size. Larger tables put more keys in each block, and beyond MAX_KEYS_PER_BLOCK most rows would pass.
MAX_BLOCKS = 1 << 21
MAX_KEYS_PER_BLOCK = 24


def filter_matched(df: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Inner join to a materialized table. ``keys`` maps its join key columns to expressions over ``df``."""
    if n_blocks := _num_filter_blocks(table):
        df, _ = _split_by_bloom_filter(df, table, keys, n_blocks)
    return attach(df, table, "inner", **keys)


def filter_unmatched(df: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Return the rows that :func:`filter_matched` excludes, unchanged (a left anti join)."""
    match_col = unused_column_name(*df.columns, *keys)

    def anti_join(left_df: DataFrame) -> DataFrame:
        return (
            attach(left_df, table.select(*keys, lit(True).alias(match_col)), **keys)
            .filter(isnull(match_col))
            .drop(match_col)
        )

    if n_blocks := _num_filter_blocks(table):
        candidates_df, unmatched_df = _split_by_bloom_filter(df, table, keys, n_blocks)
        return unmatched_df.union(anti_join(candidates_df))
    return anti_join(df)


def left_join_lookup(df: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Left join the table's non-key columns onto ``df``. Reusing the result does not repeat any shuffle."""
    if n_blocks := _num_filter_blocks(table):
        candidates_df, unmatched_df = _split_by_bloom_filter(df, table, keys, n_blocks)
        unmatched_df = unmatched_df.drop(
            *(column for column in table.columns if column not in keys)
        )
        return storage.materialize(attach(candidates_df, table, **keys)).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    joined_df = attach(df, table, **keys)
    return joined_df if is_broadcastable(table) else storage.materialize(joined_df)


def find_new_contents(
    contents: DataFrame, digests: DataFrame, known_digests: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``contents`` whose ``digest`` is not in ``known_digests``.

    ``digests`` is a materialized table with the digest of every row of ``contents``. It identifies the contents
    that occur only once, usually the majority, so they can skip the deduplication shuffle.
    """
    flagged_df = digests.selectExpr("digest", "false AS known").union(
        known_digests.selectExpr("digest", "true")
    )
    kind = expr(
        "CASE WHEN bool_or(known) THEN 'known' WHEN count(*) = 1 THEN 'single' ELSE 'repeated' END"
    )
    digest_kinds = storage.materialize(
        flagged_df.groupBy("digest").agg(kind.alias("kind"))
    )
    counts = dict.fromkeys(("known", "single", "repeated"), 0) | dict(
        digest_kinds.groupBy("kind").count().collect()
    )

    def filter_digests(condition: str) -> DataFrame:
        return storage.materialize(digest_kinds.filter(condition).select("digest"))

    if counts["single"] <= counts["known"] + counts["repeated"]:
        unique_df = filter_matched(
            contents, filter_digests("kind = 'single'"), digest=col("digest")
        )
    else:
        unique_df = filter_unmatched(
            contents, filter_digests("kind != 'single'"), digest=col("digest")
        )
    if not counts["repeated"]:
        return unique_df
    return unique_df.unionByName(
        filter_matched(
            contents, filter_digests("kind = 'repeated'"), digest=col("digest")
        ).distinct()
    )


def _num_filter_blocks(table: DataFrame) -> int:
    """Return the Bloom filter's block count, or 0 if the table is broadcastable or too large for a filter to help."""
    if is_broadcastable(table):
        return 0
    n_keys = table.count()
    return (
        min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        if n_keys <= MAX_KEYS_PER_BLOCK * MAX_BLOCKS
        else 0
    )


def _split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Mapping[str, Column], n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by the table's Bloom filter into candidate matches (materialized) and definite non-matches."""
    key_exprs = [value.alias(key) for key, value in keys.items()]
    if df.select(*key_exprs).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    hash_col, block_col, bits_col = (
        f"{unused_column_prefix(df)}_{name}" for name in ("hash", "block", "bits")
    )
    block_index = pmod(shiftrightunsigned(hash_col, 6 * BITS_PER_KEY), lit(n_blocks))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )

    hashes = table.select(xxhash64(*keys).alias(hash_col))
    bloom_filter = storage.materialize(
        hashes.groupBy(block_index.alias(block_col)).agg(
            expr(f"bit_or({mask_sql}) AS {bits_col}")
        )
    )
    probe_df = df.withColumn(hash_col, xxhash64(*keys.values()))
    probe_df = probe_df.join(
        broadcast(bloom_filter), block_index == col(block_col), "left"
    )
    might_match = expr(f"({mask_sql}) & ~zeroifnull({bits_col}) = 0")
    candidates_df, unmatched_df = (
        probe_df.filter(condition).drop(hash_col, block_col, bits_col)
        for condition in (might_match, ~might_match)
    )
    return storage.materialize(candidates_df), unmatched_df
