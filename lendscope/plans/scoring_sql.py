"""DuckDB SQL equivalents of the jobs in :mod:`lendscope.plans.scoring`."""

from lendscope.plans.features_sql import APPLICATION_FEATURES
from lendscope.plans.inputs_sql import auc_ks_sql, unpivot_sql

MODEL_FEATURES = (
    "credit_score",
    "loan_int_rate",
    "person_age",
    "dti",
    "log_income",
    "has_default_before",
    "home_risk",
    "loan_intent_risk",
)

NEWEST_MODEL_ID = "(SELECT max(model_id) FROM stored)"


def prediction_ctes(feature_values_sql: str) -> str:
    """Build the WITH RECURSIVE CTEs for ``predictions`` from a query returning ``id``, ``feature`` and ``value``."""
    return f"""
cells AS MATERIALIZED ({feature_values_sql}),
stored AS (
    SELECT model_id, coalesce(intercept, 0) AS intercept FROM model_versions
    WHERE model_id IN (SELECT model_id FROM model_terms UNION SELECT model_id FROM model_nodes)
),
starts AS (SELECT DISTINCT id, model_id, intercept FROM cells, stored),
walk AS (
    SELECT id, model_id, tree_no, node_no FROM starts JOIN model_nodes USING (model_id) WHERE node_no = 1
    UNION ALL
    SELECT id, model_id, tree_no, 2 * node_no + IF(coalesce(value < threshold, missing_left), 0, 1)
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN cells USING (id, feature)
    WHERE threshold IS NOT NULL
),
parts AS (
    SELECT id, model_id, tree_no, node_value AS part
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL OR threshold IS NULL
    UNION ALL SELECT id, model_id, NULL, intercept FROM starts
    UNION ALL
    SELECT id, model_id, NULL, coalesce(weight * (value - center), 0)
    FROM cells JOIN model_terms USING (feature) SEMI JOIN stored USING (model_id)
),
predictions AS (SELECT id, model_id, 1 / (1 + exp(-sum(part))) AS probability FROM parts GROUP BY ALL)"""


_ENRICHED_CTE = f"enriched AS ({APPLICATION_FEATURES})"
_FEATURE_VALUES = unpivot_sql("enriched", MODEL_FEATURES, "application_id AS id")
_SCORE_GRID = "SELECT 'credit_score' AS changed, unnest([300, 400, 500, 600, 700, 800, 900])::DOUBLE AS grid_value"
_ALL_GRIDS = f"""{_SCORE_GRID}
    UNION ALL SELECT 'dti', unnest([0.05, 0.1, 0.2, 0.3, 0.5])
    UNION ALL SELECT 'loan_int_rate', unnest([5, 10, 15, 20])"""


def _grid_feature_values_sql(grid_sql: str) -> str:
    return f"""
    SELECT {{'application_id': id, 'feature': changed, 'grid_value': grid_value}} AS id, feature,
           IF(feature = changed, grid_value, value) AS value
    FROM ({_FEATURE_VALUES}), ({grid_sql})"""


APPLICATION_SCORES = f"""
WITH RECURSIVE {_ENRICHED_CTE}, {prediction_ctes(_FEATURE_VALUES)}
SELECT model_id, id AS application_id, probability, IF(probability < 0.2, 'approve', 'refuse') AS decision
FROM predictions
"""

MEAN_PROBABILITY_ON_GRIDS = f"""
WITH RECURSIVE {_ENRICHED_CTE}, {prediction_ctes(_grid_feature_values_sql(_ALL_GRIDS))}
SELECT model_id, id.feature AS feature, id.grid_value AS grid_value, count(*) AS n,
       avg(probability) AS mean_probability
FROM predictions GROUP BY ALL
"""

PROBABILITY_BY_CREDIT_SCORE = f"""
WITH RECURSIVE {_ENRICHED_CTE}, {prediction_ctes(_grid_feature_values_sql(_SCORE_GRID))}
SELECT id.application_id AS application_id, id.grid_value AS grid_value, probability
FROM predictions WHERE model_id = {NEWEST_MODEL_ID}
"""

METRICS_BY_TREE = f"""
WITH RECURSIVE {_ENRICHED_CTE}, {prediction_ctes(_FEATURE_VALUES)},
staged AS (
    SELECT model_id, tree_no, defaulted,
           1 / (1 + exp(-list_reduce(list(part) OVER so_far, lambda total, next: total + next))) AS score
    FROM parts JOIN loan_outcomes ON application_id = id WHERE defaulted IN (0, 1)
    WINDOW so_far AS (PARTITION BY id, model_id ORDER BY tree_no NULLS FIRST) QUALIFY tree_no IS NOT NULL
)
SELECT model_id, tree_no, n, log_loss, auc
FROM (
    SELECT model_id, tree_no, count(*) AS n,
           avg(-ln(greatest(IF(defaulted = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM staged GROUP BY ALL
) JOIN ({auc_ks_sql("staged", "model_id, tree_no")}) USING (model_id, tree_no)
"""
