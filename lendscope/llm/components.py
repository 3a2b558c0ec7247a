"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lendscope import storage
from lendscope.llm.frames import attach

# Contract the graph until at most this many edges remain, then finish with union-find in a single task.
FINAL_EDGES = 200_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return a materialized ``node`` to ``component`` mapping for the materialized edges ``a``, ``b`` (bigint).

    Each component is identified by one of its nodes. Every iteration maps each node to its lowest-hash neighbour,
    including itself. This halves even a path graph and needs only aggregations and lookups, so it is robust to
    skew from high-degree nodes.
    """
    adjacency_df = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    min_hash_neighbour = min_by("neighbour", xxhash64("neighbour", lit(depth)))
    node_mapping_df = storage.materialize(
        adjacency_df.groupBy("node").agg(min_hash_neighbour.alias("target"))
    )

    for endpoint_col in ("a", "b"):
        edges = attach(
            edges,
            node_mapping_df.withColumnRenamed("target", endpoint_col),
            node=col(endpoint_col),
        )
    contracted_df = storage.materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_edges = contracted_df.count()
    if not num_edges:
        return node_mapping_df.withColumnRenamed("target", "component")
    if num_edges > FINAL_EDGES:
        components_df = connected_components(contracted_df, depth + 1)
    else:
        components_df = storage.materialize(
            contracted_df.coalesce(1).mapInArrow(
                _union_find, "node bigint, component bigint"
            )
        )
    joined_df = attach(node_mapping_df, components_df, node=col("target"))
    return storage.materialize(
        joined_df.select("node", coalesce("component", "target").alias("component"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
