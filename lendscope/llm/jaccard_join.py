"""Exact Jaccard self-join on word shingles using PartEnum signatures, and the resulting duplicate groups.

1. Identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes that share a signature form a bucket. Buckets with identical members are deduplicated, and nodes that share
   too few signatures to have a match are dropped, which removes most nodes that only share boilerplate.
3. Buckets are split into blocks of bounded size. Parity sketches prune candidate pairs within and across blocks.
4. The remaining candidate pairs are verified against their actual shingles.

Grouping does not require enumerating every matching pair. The first pass checks a few likely candidates per node,
which is linear and connects most near-duplicates. The second only compares bucket members still in different groups.

Texts are lowercased (ASCII only) before comparison. A text shorter than the shingle width yields a single shingle;
a null or blank text yields none and matches nothing. Each row is compared on its own text, even when ids are
duplicated or null. Set sizes and signatures rely on 64-bit hashes, and set equality on 128-bit hashes.
"""

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from lendscope import storage
from lendscope.llm.components import connected_components
from lendscope.llm.frames import (
    attach,
    broadcast_if_small,
    to_utf8_bytes,
    arrow_row_udf,
    unused_column_prefix,
    with_struct_fields,
)
from lendscope.llm.partenum import PartEnum, parity_sketch, sketch_distances
from lendscope.llm.selection import filter_matched, filter_unmatched, left_join_lookup
from lendscope.llm.shingles import hashed_shingle_set, shingle_set

# Buckets are hash-partitioned into blocks of about this many members; a task holds two blocks at a time.
BLOCK_MEMBERS = 512
# The first pass searches for candidates in this many of each node's largest buckets.
FIRST_PASS_BUCKETS = 6

_PROFILE_SCHEMA = "struct<digest: binary, size: bigint, signatures: array<bigint>, quorum: int, sketch: binary>"
_PAIRS_SCHEMA = "array<struct<a: bigint, b: bigint>>"


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor reads the documents and materializes their buckets. ``parts`` and ``spoiled`` tune the
    signatures (see :class:`PartEnum`) and never affect the results. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        parts: int = 3,
        spoiled: int = 1,
        key: str = "doc_id",
        text: str = "text",
    ):
        if width < 1:
            raise ValueError("a shingle has at least one word")
        self._documents = documents
        self._key = key
        self._width = width
        self._scheme = PartEnum(threshold, parts, spoiled)
        self._identity = {"id": col(key), "text_hash": xxhash64(text)}
        texts = documents.select(*self._identity.values(), to_utf8_bytes(text)).toDF(
            "id", "text_hash", "text"
        )

        profiles = _with_nodes(_build_profiles(texts, width, self._scheme))
        nodes = profiles.filter("row = node")
        self._rows = profiles.select("id", "text_hash", "size", "node")
        self._members = _bucket_members(nodes)
        bucketed_nodes = self._members.filter("rank = 1").select("node")
        node_sketches = nodes.select("id", "text_hash", "node", "size", "sketch")
        candidates = storage.materialize(
            filter_matched(node_sketches, bucketed_nodes, node=col("node"))
        )
        self._sketches = candidates.select("node", "size", "sketch")
        candidate_keys = candidates.select("id", "text_hash", "node")
        candidate_texts = filter_matched(
            texts, candidate_keys, id=col("id"), text_hash=col("text_hash")
        )
        self._texts = storage.materialize(
            candidate_texts.select("node", "text").distinct()
        )

    def groups(self) -> DataFrame:
        """Return each input row's id, ``n_shingles``, ``component_id`` and ``component_size`` (in rows).

        ``component_id`` is the smallest id in the row's connected component, including its own; null ids sort last.
        """
        return self._grouped_rows().select(
            col("id").alias(self._key),
            col("size").alias("n_shingles"),
            coalesce("first.id", "id").alias("component_id"),
            coalesce("n_rows", lit(1)).alias("component_size"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping all columns and one row per group: the one with the smallest id."""
        duplicates = self._grouped_rows().filter("n_rows > 1")
        is_canonical = expr("id <=> first.id AND text_hash = first.text_hash")
        action_col = unused_column_prefix(self._documents)
        action = (
            when(~bool_or(is_canonical), "goes")
            .when(count("*") > 1, "repeats")
            .alias(action_col)
        )
        actions = storage.materialize(
            duplicates.groupBy("id", "text_hash").agg(action).dropna(subset=action_col)
        )
        unique_docs = filter_unmatched(self._documents, actions, **self._identity)
        repeated_keys = actions.filter(col(action_col) == "repeats").withColumn(
            action_col, struct("id", "text_hash")
        )
        if repeated_keys.isEmpty():
            return unique_docs
        deduped_docs = filter_matched(
            self._documents, storage.materialize(repeated_keys), **self._identity
        ).dropDuplicates([action_col])
        return unique_docs.unionByName(deduped_docs.drop(action_col))

    def classes(self) -> DataFrame:
        """Return each input row's id and ``class_id``, the smallest id with the same non-empty shingle set."""
        labeled_rows = attach(self._rows, self._class_ids(), node=col("node"))
        return labeled_rows.select(col("id").alias(self._key), "class_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of :meth:`classes` as ``class_a``, ``class_b`` (the larger id) and ``jaccard``."""
        singletons = self._members.withColumn("component", col("node"))
        links = self._verified(self._pairs_across_components(singletons))
        class_ids = self._class_ids()
        for endpoint in ("a", "b"):
            links = attach(
                links,
                class_ids.withColumnRenamed("class_id", endpoint),
                node=col(endpoint),
            )
        return links.selectExpr(
            "least(a, b) AS class_a", "greatest(a, b) AS class_b", "jaccard"
        )

    def _class_ids(self) -> DataFrame:
        return storage.materialize(
            self._rows.groupBy("node").agg(F.min("id").alias("class_id"))
        )

    def _grouped_rows(self) -> DataFrame:
        """Return all rows with their component, plus its ``first`` row and ``n_rows`` if it has multiple rows."""
        components = connected_components(self._verified(self._likeliest_pairs()))
        missed_links = self._verified(
            self._pairs_across_components(_with_components(self._members, components))
        )
        if not missed_links.isEmpty():
            components = connected_components(
                components.toDF("a", "b").union(missed_links.select("a", "b"))
            )
        rows = _with_components(self._rows, components)
        first_row = F.min(struct(isnull("id").alias("last"), "id", "text_hash"))
        groups = rows.groupBy("component").agg(
            first_row.alias("first"), count("*").alias("n_rows")
        )
        return attach(
            rows,
            storage.materialize(groups.filter("n_rows > 1")),
            component=col("component"),
        )

    def _likeliest_pairs(self) -> DataFrame:
        """Return at most one candidate pair per block member. Buckets are split independently, so blocks overlap."""
        top_buckets = self._members.filter(col("rank") <= FIRST_PASS_BUCKETS)
        assignments = top_buckets.withColumns(
            {"component": col("node"), "block": _block_id(_num_blocks("n_members"))}
        )
        return self._proposed(self._blocks(assignments), _nearest_in_block, "members")

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Return pairs in the same bucket but different components, excluding those pruned by their sketches.

        A bucket's largest component is assigned to the last blocks, which are not compared with each other.
        """
        unresolved = _unresolved_bucket_members(
            _merge_buckets(_unresolved_bucket_members(members))
        ).withColumn("n_mixed", _num_blocks("n_others"))
        largest_component_block = col("n_mixed") + _block_id(_num_blocks("n_largest"))
        block = when(
            col("component") == col("largest"), largest_component_block
        ).otherwise(_block_id(col("n_mixed")))
        blocks = storage.materialize(
            self._blocks(unresolved.withColumn("block", block), "n_mixed")
        )
        probe_blocks = blocks.selectExpr(
            "bucket",
            "explode(sequence(0, least(block, n_mixed - 1))) AS block",
            "members AS visitors",
        )
        return self._proposed(
            blocks.join(probe_blocks, ["bucket", "block"]),
            _candidate_pairs,
            "members",
            "visitors",
        )

    def _blocks(self, assignments: DataFrame, *extra_cols: str) -> DataFrame:
        members = collect_list(struct("node", "component", "size", "sketch")).alias(
            "members"
        )
        return (
            assignments.join(broadcast_if_small(self._sketches), "node")
            .groupBy("bucket", "block", *extra_cols)
            .agg(members)
        )

    def _proposed(
        self, blocks: DataFrame, generate_pairs: Callable, *columns: str
    ) -> DataFrame:
        scheme = self._scheme
        pairs = arrow_row_udf(
            lambda *members: generate_pairs(scheme, *members), _PAIRS_SCHEMA
        )(*columns)
        candidates = blocks.select(pairs.alias("pairs")).select(inline("pairs"))
        return candidates.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity, computed on the actual shingles, meets the threshold."""
        width, scheme = self._width, self._scheme

        def score_pair(left_text: bytes, right_text: bytes) -> float | None:
            left = shingle_set(left_text.lower().split(), width)
            right = shingle_set(right_text.lower().split(), width)
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            return (
                intersection_size / union_size
                if scheme.whole * intersection_size >= scheme.shared * union_size
                else None
            )

        text_pairs = pairs.join(self._texts.toDF("a", "first"), "a").join(
            self._texts.toDF("b", "second"), "b"
        )
        scored = text_pairs.select(
            "a",
            "b",
            arrow_row_udf(score_pair, "double")("first", "second").alias("jaccard"),
        )
        return storage.materialize(scored.dropna(subset="jaccard"))


def _build_profiles(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Materialize each text's digest, set size, signatures, quorum and sketch with a unique row id."""

    def build_profile(text: bytes) -> tuple:
        hashes = hashed_shingle_set(text.lower().split(), width)
        return (
            xxhash.xxh3_128_digest(hashes),
            len(hashes),
            *scheme.signatures(hashes),
            parity_sketch(hashes),
        )

    profiles = with_struct_fields(
        texts, arrow_row_udf(build_profile, _PROFILE_SCHEMA)("text")
    ).drop("text")
    return storage.materialize(
        profiles.withColumn("row", monotonically_increasing_id())
    )


def _with_nodes(profiles: DataFrame) -> DataFrame:
    """Add ``node``, the smallest row id among rows with the same non-empty shingle set."""
    distinct_sets = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("n"))
    )
    duplicate_sets = storage.materialize(distinct_sets.filter("n > 1").drop("n"))
    return left_join_lookup(profiles, duplicate_sets, digest=col("digest")).withColumn(
        "node", coalesce("node", "row")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Materialize ``bucket``, ``node``, ``n_members`` (an upper bound) and the bucket's size ``rank`` per node."""
    signatures = nodes.select("node", "quorum", explode("signatures").alias("bucket"))
    bucket_stats = signatures.groupBy("bucket").agg(
        count("*").alias("n_members"), bit_xor(xxhash64("node")).alias("who")
    )
    buckets = bucket_stats.filter("n_members > 1").groupBy("who", "n_members")
    buckets = buckets.agg(
        F.min("bucket").alias("bucket"), count("*").alias("n_signatures")
    ).drop("who")
    members = filter_matched(
        signatures, storage.materialize(buckets), bucket=col("bucket")
    )
    node_window = Window.partitionBy("node")
    rank = row_number().over(node_window.orderBy(desc("n_members"), "bucket"))
    ranked = members.withColumns(
        {"n_shared": F.sum("n_signatures").over(node_window), "rank": rank}
    )
    return storage.materialize(
        ranked.filter("n_shared >= quorum").select(
            "bucket", "node", "n_members", "rank"
        )
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, adding the ``largest`` component, ``n_largest`` and ``n_others``."""
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        expr("max_by(component, struct(count, component)) AS largest"),
        expr("max(count) AS n_largest"),
        expr("sum(count) - max(count) AS n_others"),
    )
    return attach(
        members,
        storage.materialize(bucket_stats.filter("n_others > 0")),
        "inner",
        bucket=col("bucket"),
    )


def _merge_buckets(unresolved: DataFrame) -> DataFrame:
    """Merge buckets with the same largest component when doing so reduces comparisons.

    A group of near-duplicates produces hundreds of buckets with almost identical members.
    """
    nodes = unresolved.groupBy("largest", "node", "component").agg(
        F.sum("n_others").alias("comparisons")
    )
    should_merge = expr(
        "double(count(*)) * count_if(component != largest) < sum(double(comparisons)) AS merges"
    )
    merge_targets = storage.materialize(
        nodes.groupBy("largest").agg(should_merge).filter("merges")
    )
    flagged = attach(unresolved, merge_targets, largest=col("largest"))
    reassigned = flagged.selectExpr(
        "if(merges, largest, bucket) AS bucket", "node", "component"
    )
    return storage.materialize(reassigned.distinct())


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return attach(rows, components, node=col("node")).withColumn(
        "component", coalesce("component", "node")
    )


def _num_blocks(members: str) -> Column:
    return ceil(expr(members) / BLOCK_MEMBERS)


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), num_blocks)


def _distance_slack(
    scheme: PartEnum, left: list[dict], right: list[dict]
) -> np.ndarray:
    """Return each pair's maximum allowed distance minus its sketch distance; a negative value rules out a match."""
    sizes = np.add.outer(
        [member["size"] for member in left], [member["size"] for member in right]
    )
    return scheme.tolerance(sizes) - sketch_distances(
        [member["sketch"] for member in left], [member["sketch"] for member in right]
    )


def _nearest_in_block(scheme: PartEnum, members: list[dict]) -> list[tuple[int, int]]:
    """Build a candidate forest: sort members by descending degree and pair each with its nearest viable predecessor."""
    slack = _distance_slack(scheme, members, members)
    nodes = np.array([member["node"] for member in members])
    order = np.lexsort((nodes, -(slack >= 0).sum(axis=1)))
    nodes = nodes[order]
    slack = np.where(np.tri(len(order), k=-1, dtype=bool), slack[order][:, order], -1)
    has_candidate = slack.max(axis=1) >= 0
    return list(
        zip(
            nodes[has_candidate].tolist(),
            nodes[slack.argmax(axis=1)[has_candidate]].tolist(),
        )
    )


def _candidate_pairs(
    scheme: PartEnum, members: list[dict], visitors: list[dict]
) -> list[tuple[int, int]]:
    is_cross_component = np.not_equal.outer(
        [member["component"] for member in members],
        [member["component"] for member in visitors],
    )
    candidate_indices = np.argwhere(
        is_cross_component & (_distance_slack(scheme, members, visitors) >= 0)
    )
    return [
        (members[row]["node"], visitors[column]["node"])
        for row, column in candidate_indices.tolist()
    ]
