"""Read and write models stored in the ``model_versions``, ``model_terms`` and ``model_nodes`` tables.

Tree node ``n`` has children ``2n`` and ``2n + 1``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lendscope import storage
from lendscope.concurrency import map_concurrently
from lendscope.models import MAX_MODELS, Fork, Leaf, StoredModel, Term
from lendscope.sources.registry import CANDIDATE
from lendscope.sources.tables import append_rows, has_table, read_table

# Each model must fit in driver memory. This limit allows about 15,000 trees of depth 6.
MAX_MODEL_ROWS = 2_000_000

_TABLES = ("model_versions", "model_terms", "model_nodes")


def load_stored_models(spark: SparkSession, folder: str) -> list[StoredModel]:
    """Load all registered models that have terms or nodes, in ascending ID order."""
    intercepts = _load_intercepts(spark, folder)
    return map_concurrently(
        spark,
        lambda model: _load_model(spark, folder, model, intercepts[model]),
        sorted(intercepts),
    )


def load_stored_model(
    spark: SparkSession, folder: str, model_id: int | None = None
) -> StoredModel | None:
    """Load the model with the given ID, which must exist. Without an ID, load the latest model, if any."""
    intercepts = _load_intercepts(spark, folder)
    if model_id is not None and model_id not in intercepts:
        raise LookupError(f"model {model_id} is not stored")
    selected_id = max(intercepts, default=None) if model_id is None else model_id
    return (
        None
        if selected_id is None
        else _load_model(spark, folder, selected_id, intercepts[selected_id])
    )


def next_model_id(spark: SparkSession, *folders: str) -> int:
    """Return the highest ID across the model tables in ``folders`` plus one, skipping missing tables."""
    tables = [
        read_table(spark, *location)
        for location in product(folders, _TABLES)
        if has_table(spark, *location)
    ]
    return 1 + max(
        (table.agg(F.max("model_id")).first()[0] or 0 for table in tables), default=0
    )


def add_stored_model(
    spark: SparkSession, folder: str, model: StoredModel, name: str
) -> None:
    """Append a model as a candidate. The version row is written last so readers never see a partial model."""
    terms = [
        (model.model_id, term.feature, term.center, term.weight) for term in model.terms
    ]
    nodes = [
        (model.model_id, tree_no, *node)
        for tree_no, root in model.trees.items()
        for node in _iter_node_rows(root, 1)
    ]
    backend = "boosted_trees" if model.trees else "logistic"
    now = datetime.now(UTC).replace(tzinfo=None)
    append_rows(spark, folder, "model_terms", terms)
    append_rows(spark, folder, "model_nodes", nodes)
    append_rows(
        spark,
        folder,
        "model_versions",
        [(model.model_id, name, backend, CANDIDATE, now, model.intercept)],
    )


def _load_intercepts(spark: SparkSession, folder: str) -> dict[int, float]:
    """Return the intercept of each stored model, keyed by model ID."""
    versions, terms, nodes = (read_table(spark, folder, table) for table in _TABLES)
    components = (
        terms.select("model_id")
        .union(nodes.select("model_id"))
        .selectExpr("*", "NULL", "true")
    )
    combined = versions.selectExpr(
        "model_id", "zeroifnull(intercept) AS intercept", "false AS is_part"
    ).union(components)
    intercepts = combined.groupBy("model_id").agg(
        expr("IF(bool_or(is_part), max(intercept), NULL) AS intercept")
    )
    return dict(storage.collect_bounded(intercepts.dropna(), MAX_MODELS, "models"))


def _load_model(
    spark: SparkSession, folder: str, model_id: int, intercept: float
) -> StoredModel:
    def collect_model_rows(table: str) -> list[Row]:
        model_df = read_table(spark, folder, table).filter(col("model_id") == model_id)
        return storage.collect_bounded(
            model_df, MAX_MODEL_ROWS, f"rows of model {model_id} in {table}"
        )

    terms, nodes = map_concurrently(spark, collect_model_rows, _TABLES[1:])
    linear_terms = tuple(
        Term(row.feature, row.center, row.weight)
        for row in sorted(terms, key=lambda term: term.feature)
    )
    trees = defaultdict(dict)
    for row in nodes:
        trees[row.tree_no][row.node_no] = row
    return StoredModel(
        model_id,
        intercept,
        linear_terms,
        {tree_no: _build_subtree(trees[tree_no], 1) for tree_no in sorted(trees)},
    )


def _build_subtree(rows: Mapping[int, Row], node_no: int) -> Fork | Leaf:
    row = rows[node_no]
    if row.feature is None or row.threshold is None:
        return Leaf(row.node_value, row.cover)
    left = _build_subtree(rows, 2 * node_no)
    right = _build_subtree(rows, 2 * node_no + 1)
    return Fork(row.feature, row.threshold, row.missing_left, left, right, row.cover)


def _iter_node_rows(node: Fork | Leaf, node_no: int) -> Iterator[tuple]:
    if isinstance(node, Leaf):
        yield node_no, None, None, False, node.value, node.cover
    else:
        yield node_no, node.feature, node.threshold, node.missing_left, 0.0, node.cover
        yield from _iter_node_rows(node.left, 2 * node_no)
        yield from _iter_node_rows(node.right, 2 * node_no + 1)
