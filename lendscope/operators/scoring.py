"""Scoring with stored models, and what-if analyses that score modified copies of each row.

Copies are generated and aggregated inside the task that reads the row, so they are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    first,
    inline_outer,
    lead,
    lit,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from lendscope import storage
from lendscope.functions import margins
from lendscope.functions.categories import decision
from lendscope.functions.numeric import sigmoid
from lendscope.functions.sql import array_of, double
from lendscope.models import StoredModel
from lendscope.operators.features import NUMERIC_FEATURES, ScoreStatistics, add_features
from lendscope.operators.ranking import ranking_metrics
from lendscope.schema import NUMERIC_INPUTS, require_columns
from lendscope.sources.requests import COMPLETE, parse_requests

# A stored model's prediction must not depend on other rows, which rules out the standardised credit score.
MODEL_FEATURES = tuple(
    name for name in (*NUMERIC_INPUTS, *NUMERIC_FEATURES) if name != "norm_credit_score"
)

# Values are permuted within random groups of about this many cases, each sorted by one task.
PERMUTATION_GROUP_ROWS = 10_000


def features_of(models: Sequence[StoredModel]) -> list[str]:
    """Return the sorted, distinct features used by the models."""
    return sorted({name for model in models for name in model.features})


def model_inputs(
    loans: DataFrame, models: Sequence[StoredModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and the models' cleaned features, casting the features to double."""
    features = features_of(models)
    require_columns(MODEL_FEATURES, features, "the feature set for stored models")
    enriched_df = add_features(loans, ScoreStatistics())
    return enriched_df.selectExpr(
        *keep_cols, *(f"double({name}) AS {name}" for name in features)
    )


def score(
    inputs: DataFrame, models: Sequence[StoredModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``model_id``, ``margin`` and ``probability`` for each input row and model."""
    results = [
        struct(
            expr(f"{model.model_id}L AS model_id"),
            margins.margin(model).alias("margin"),
        )
        for model in models
    ]
    results_array = array(*results).cast(
        "array<struct<model_id: bigint, margin: double>>"
    )
    scored_df = inputs.select(*keep_cols, results_array.alias("_results")).select(
        *keep_cols, inline_outer("_results")
    )
    return scored_df.filter(lit(bool(models))).withColumn(
        "probability", sigmoid(col("margin"))
    )


def answer_requests(
    requests: DataFrame, model: StoredModel, threshold: float
) -> DataFrame:
    """Add ``status``, ``missing_fields``, ``model_id``, ``probability`` and ``decision`` to JSON requests.

    The status is 'scored' or a failure reason, in which case the last three columns are null. Supports
    batch and streaming DataFrames.
    """
    keep_cols = [*requests.columns, "status", "missing_fields"]
    is_complete = col("status") == COMPLETE
    scored_df = model_inputs(parse_requests(requests), [model], keep_cols).withColumns(
        {
            "status": when(is_complete, "scored").otherwise(col("status")),
            "model_id": when(is_complete, lit(model.model_id).cast("bigint")),
            "probability": when(is_complete, margins.probability(model)),
        }
    )
    return scored_df.select(
        *keep_cols,
        "model_id",
        "probability",
        decision("probability", threshold).alias("decision"),
    )


def score_on_grid(
    inputs: DataFrame,
    models: Sequence[StoredModel],
    grids: Mapping[str, Sequence[float]],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score every row once per ``feature`` and ``grid_value``, overriding only that feature with the value."""
    require_columns(MODEL_FEATURES, grids, "the feature set for stored models")
    points = [
        f"'{name}', {double(value)}"
        for name, values in grids.items()
        for value in dict.fromkeys(values)
    ]
    if not points:
        raise ValueError("at least one grid value is needed")
    expanded_df = inputs.selectExpr(
        "*", f"stack({len(points)}, {', '.join(points)}) AS (feature, grid_value)"
    )
    modified_df = expanded_df.withColumns(
        {
            name: expr(f"IF(feature = '{name}', grid_value, {name})")
            for name in grids
            if name in inputs.columns
        }
    )
    return score(modified_df, models, [*keep_cols, "feature", "grid_value"])


def learning_curve(cases: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Return ``n``, ``log_loss`` and ``auc`` for each model after each boosting iteration.

    ``cases`` must contain the models' features and a ``label``. Every tree is evaluated once per case.
    """
    tree_models = [model for model in models if model.trees]
    stages = [
        (model.model_id, tree_no) for model in tree_models for tree_no in model.trees
    ]
    cumulative_margins = concat(
        array().cast("array<double>"), *map(margins.running_margins, tree_models)
    )
    stage_scores = (
        cases.select("label", posexplode_outer(cumulative_margins))
        .filter(lit(bool(stages)))
        .toDF("label", "stage", "score")
    )
    return ranking_metrics(stage_scores, ["stage"], in_log_odds=True).select(
        array_of([model_id for model_id, _ in stages], "bigint")[col("stage")].alias(
            "model_id"
        ),
        array_of([tree_no for _, tree_no in stages], "int")[col("stage")].alias(
            "tree_no"
        ),
        "n",
        "log_loss",
        "auc",
    )


def permutation_auc_drops(
    cases: DataFrame, models: Sequence[StoredModel], key: str, seed: int
) -> DataFrame:
    """Return permutation importance per model and feature: baseline AUC, permuted AUC and their difference.

    Cases are assigned to random groups, randomly ordered, and their values cyclically shifted by one row.
    Every value is thus used once and comes from a random other case, at the cost of one balanced shuffle
    for all features. Hashing ``key`` and ``seed`` makes the permutation deterministic.
    """
    materialized_df = storage.materialize(cases)
    n_groups = max(1, math.ceil(materialized_df.count() / PERMUTATION_GROUP_ROWS))
    bucketed_df = materialized_df.withColumn(
        "_group", pmod(xxhash64(lit(seed), key), lit(n_groups))
    )
    n_partitions = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("_group").orderBy(xxhash64(key, lit(seed)), key)
    features = features_of(models)
    # The "turn" column holds the id of the permuted feature; 0 is the unpermuted baseline.
    feature_ids = {name: index for index, name in enumerate(features, start=1)}
    current_row = struct("label", *features)
    next_row = coalesce(lead(current_row).over(window), first(current_row).over(window))
    permuted_df = (
        bucketed_df.repartition(n_partitions, "_group")
        .withColumn("_donor", next_row)
        .withColumn("turn", expr(f"explode(sequence(0, {len(features)}))"))
        .withColumns(
            {
                name: expr(f"IF(turn = {feature_ids[name]}, _donor.{name}, {name})")
                for name in features
            }
        )
    )
    is_relevant = col("turn") == 0
    for model in models:
        is_relevant |= (col("model_id") == model.model_id) & col("turn").isin(
            [feature_ids[x] for x in model.features]
        )
    scored_df = (
        score(permuted_df, models, ["turn", "label"])
        .filter(is_relevant)
        .withColumnRenamed("margin", "score")
    )
    metrics_df = ranking_metrics(scored_df, ["turn", "model_id"], in_log_odds=True)
    # Each window partition holds only one row per feature, plus the baseline.
    auc_df = metrics_df.withColumn(
        "base_auc", expr("max(IF(turn = 0, auc, NULL)) OVER (PARTITION BY model_id)")
    )
    return auc_df.filter("turn > 0 AND base_auc IS NOT NULL").select(
        "model_id",
        lit(["", *features])[col("turn")].alias("feature"),
        "base_auc",
        col("auc").alias("shuffled_auc"),
        expr("base_auc - auc AS importance"),
    )
