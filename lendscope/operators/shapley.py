"""Exact Shapley values and Shapley interaction values for stored models.

The value of a feature coalition is the margin when only its features are known: a term on another feature
adds nothing, and a split on another feature averages its children by cover (Lundberg et al., 2018). Shapley
values are additive over leaves, and a leaf's contribution to each feature depends only on which of its path
conditions a row satisfies. Each leaf is therefore precomputed as a small lookup table indexed by that bitmask,
and explaining a batch of rows takes only array lookups within the task. No shuffle is needed.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from lendscope.functions.margins import term_value
from lendscope.functions.sql import array_of, double
from lendscope.models import Fork, Leaf, StoredModel

# Lookup tables are broadcast in chunks of at most this size, each applied in a separate mapInArrow step.
MAX_TABLE_BYTES = 64 << 20

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _PathCondition:
    """A path's combined split conditions on one feature, and the fraction of cover that satisfies them."""

    low: float = -math.inf
    high: float = math.inf
    takes_null: bool = True
    share: float = 1.0


def base_value(model: StoredModel) -> float:
    """Return the expected margin when no feature is known."""
    weighted_values = (
        leaf.value * math.prod(c.share for c in path.values())
        for leaf, path in _iter_leaf_paths(model)
    )
    return model.intercept + math.fsum(weighted_values)


def build_shap_expressions(
    inputs: DataFrame, models: Sequence[StoredModel]
) -> tuple[DataFrame, dict[tuple[int, str], str]]:
    """Return the inputs with helper columns, and Shapley value SQL over them keyed by model id and feature."""
    effects_df, effect_exprs = _with_tree_effects(inputs, models, order=1)
    shap_exprs = {}
    for model in models:
        for feature in model.features:
            terms = [
                term_value(term) for term in model.terms if term.feature == feature
            ]
            shap_exprs[model.model_id, feature] = " + ".join(
                [effect_exprs.get((model.model_id, feature), "0D"), *terms]
            )
    return effects_df, shap_exprs


def with_contributions(inputs: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Add a ``contributions`` array column with one struct per model and feature.

    Its fields are ``model_id``, ``feature``, ``feature_value``, ``contribution`` and ``base_value``. A
    model's base value and its contributions sum to the row's margin.
    """
    effects_df, shap_exprs = build_shap_expressions(inputs, models)
    base_values = {model.model_id: double(base_value(model)) for model in models}
    entries = [
        f"{model}L, '{name}', {name}, {expr}, {base_values[model]}"
        for (model, name), expr in shap_exprs.items()
    ]
    fields = "model_id: bigint, feature: string, feature_value: double, contribution: double, base_value: double"
    structs = [f"CAST(struct({entry}) AS struct<{fields}>)" for entry in entries]
    return effects_df.select(
        *inputs.columns, array_of(structs, f"struct<{fields}>").alias("contributions")
    )


def contributions(
    inputs: DataFrame, models: Sequence[StoredModel], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode the structs from :func:`with_contributions` into rows, retaining ``keep_cols``."""
    exploded_df = with_contributions(inputs, models).select(
        *keep_cols, inline_outer("contributions")
    )
    return exploded_df.filter(lit(any(model.features for model in models)))


def with_interactions(
    inputs: DataFrame, models: Sequence[StoredModel]
) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """Add an ``interactions`` array column with one value per feature pair that shares a path in a model.

    Also returns the model id and feature pair for each array index.
    """
    effects_df, exprs = _with_tree_effects(inputs, models, order=2)
    return effects_df.select(
        *inputs.columns, array_of(exprs.values(), "double").alias("interactions")
    ), list(exprs)


def _with_tree_effects(
    inputs: DataFrame, models: Sequence[StoredModel], order: int
) -> tuple[DataFrame, dict]:
    """Add columns with the tree effects of each feature (order 1) or feature pair (order 2).

    Also returns SQL expressions for these effects, keyed by model id and feature names.
    """
    chunks, remaining_bytes = [], 0
    for model in models:
        for leaf, path in _iter_leaf_paths(model):
            table_bytes = 8 * math.comb(len(path), order) << len(path)
            if table_bytes > MAX_TABLE_BYTES:
                raise ValueError(
                    f"model {model.model_id} has a path over {len(path)} features, too many to tabulate"
                )
            if table_bytes > remaining_bytes:
                chunks.append([])
                remaining_bytes = MAX_TABLE_BYTES
            if table_bytes:
                chunks[-1].append((model.model_id, leaf, path))
                remaining_bytes -= table_bytes

    effect_cols = defaultdict(list)
    for chunk_index, paths in enumerate(chunks):
        inputs, columns = _with_leaf_effects(
            inputs, paths, order, f"_effect_{chunk_index}"
        )
        for key, name in columns.items():
            effect_cols[key].append(name)
    return inputs, {key: " + ".join(names) for key, names in effect_cols.items()}


def _with_leaf_effects(
    inputs: DataFrame, paths: Sequence[tuple], order: int, prefix: str
) -> tuple[DataFrame, dict]:
    """Add effect columns for the given leaves; also return the column names keyed by model id and features."""
    slots, lookups = {}, []
    for model_id, leaf, path in paths:
        conditions = [(name, c.low, c.high, c.takes_null) for name, c in path.items()]
        tables = [
            (slots.setdefault((model_id, *sorted(names)), len(slots)), table)
            for names, table in _leaf_tables(leaf, path, order)
        ]
        lookups.append((conditions, tables))
    columns = {key: f"{prefix}_{slot}" for key, slot in slots.items()}
    broadcast_lookups = inputs.sparkSession.sparkContext.broadcast(lookups)

    def append_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects = _sum_lookups(batch, broadcast_lookups.value, len(columns))
            yield pa.record_batch(
                [*batch.columns, *effects],
                names=[*batch.schema.names, *columns.values()],
            )

    schema = StructType(
        [
            *inputs.schema,
            *(StructField(name, DoubleType()) for name in columns.values()),
        ]
    )
    return inputs.mapInArrow(append_effects, schema.toNullable()), columns


def _sum_lookups(batch: pa.RecordBatch, lookups: Sequence, n_slots: int) -> np.ndarray:
    """Sum the leaf table entries per output slot and row, indexed by the row's bitmask of satisfied conditions."""
    feature_values, condition_masks = {}, {}
    effects = np.zeros((n_slots, batch.num_rows))
    for conditions, tables in lookups:
        bitmask = np.zeros(
            batch.num_rows, np.min_scalar_type((1 << len(conditions)) - 1)
        )
        for condition in reversed(conditions):
            name, low, high, accepts_null = condition
            if name not in feature_values:
                feature_values[name] = batch[name].to_numpy(zero_copy_only=False)
            if condition not in condition_masks:
                x = feature_values[name]
                condition_masks[condition] = (
                    ~((x < low) | (x >= high))
                    if accepts_null
                    else (x >= low) & (x < high)
                )
            bitmask += bitmask + condition_masks[condition]
        index = bitmask.astype(np.intp)
        for slot, table in tables:
            effects[slot] += table[index]
    return effects


def _leaf_tables(
    leaf: Leaf, path: Mapping[str, _PathCondition], order: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield each feature or pair on the path with its effect for every bitmask of satisfied conditions.

    A leaf contributes its value times one factor per feature: 1 or 0 if the feature is known, otherwise
    the cover fraction. The Shapley value of such a product is the integral of a polynomial (Owen, 1972),
    which Gauss-Legendre quadrature evaluates exactly.
    """
    names = list(path)
    cover_fractions = np.array([condition.share for condition in path.values()])
    satisfied = (np.arange(1 << len(names))[:, None] >> np.arange(len(names))) & 1
    deltas = satisfied - cover_fractions
    points, weights = _quadrature(len(names))
    factors = cover_fractions + points[:, None, None] * deltas
    for subset in map(list, combinations(range(len(names)), order)):
        integral = weights @ np.delete(factors, subset, axis=2).prod(axis=2)
        yield [names[index] for index in subset], leaf.value / order * deltas[
            :, subset
        ].prod(axis=1) * integral


@cache
def _quadrature(features: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((features + 1) // 2)
    return (points + 1) / 2, weights / 2


def _iter_leaf_paths(
    model: StoredModel,
) -> Iterator[tuple[Leaf, dict[str, _PathCondition]]]:
    for root in model.trees.values():
        yield from _traverse_subtree(root, {})


def _traverse_subtree(
    node: Fork | Leaf, path: dict[str, _PathCondition]
) -> Iterator[tuple[Leaf, dict[str, _PathCondition]]]:
    if isinstance(node, Leaf):
        yield node, path
        return
    inherited = path.get(node.feature, _PathCondition())
    branches = (
        (
            node.left,
            node.missing_left,
            replace(inherited, high=min(inherited.high, node.threshold)),
        ),
        (
            node.right,
            not node.missing_left,
            replace(inherited, low=max(inherited.low, node.threshold)),
        ),
    )
    for child, accepts_null, narrowed in branches:
        cover_fraction = (
            inherited.share * child.cover / (node.left.cover + node.right.cover)
        )
        condition = replace(
            narrowed,
            takes_null=inherited.takes_null and accepts_null,
            share=cover_fraction,
        )
        yield from _traverse_subtree(child, {**path, node.feature: condition})
