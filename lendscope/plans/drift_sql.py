"""DuckDB reference queries for the jobs in :mod:`lendscope.plans.drift`."""

from lendscope.operators.features import NUMERIC_FEATURES
from lendscope.plans.features_sql import build_features_query
from lendscope.plans.inputs_sql import IN_TRAINING_PERIOD, unpivot_sql, quantiles_sql
from lendscope.schema import NUMERIC_INPUTS, TARGET, TEXT_INPUTS

_P = "coalesce(nullif(p, 0), 0.0001)"
_Q = "coalesce(nullif(q, 0), 0.0001)"
_PSI_TERM = f"({_P} - {_Q}) * ln({_P} / {_Q})"
_HELLINGER = "sqrt(sum(pow(sqrt(coalesce(nullif(p, 0), 1e-8)) - sqrt(coalesce(nullif(q, 0), 1e-8)), 2)) / 2)"


def _ks_sql(table: str, keys: str) -> str:
    return f"""
    SELECT {keys}, max(abs(e_through * a - a_through * e)) / nullif(e * a, 0) AS ks
    FROM (
        SELECT *, count(*) FILTER (is_expected) OVER up AS e_through,
               count(*) FILTER (NOT is_expected) OVER up AS a_through,
               count(*) FILTER (is_expected) OVER whole AS e, count(*) FILTER (NOT is_expected) OVER whole AS a
        FROM {table}
        WINDOW whole AS (PARTITION BY {keys}), up AS (PARTITION BY {keys} ORDER BY value)
    )
    GROUP BY {keys}, e, a"""


def drift_metrics_ctes(
    samples_query: str, keys: str, bins: int = 10, shared_bins: bool = False
) -> str:
    """Build CTEs ending in ``measures`` from a query that returns ``keys``, ``is_expected`` and ``value``."""
    bin_expr = "least(greatest(bin, 1), n_edges - 1)" if shared_bins else "bin"
    bounds_window = (
        f"OVER (PARTITION BY {keys}{'' if shared_bins else ', is_expected'})"
    )
    return f"""
samples AS (SELECT * FROM ({samples_query}) WHERE isfinite(value) AND is_expected IS NOT NULL),
sizes AS (
    SELECT {keys}, count(*) FILTER (is_expected) AS n_expected, count(*) FILTER (NOT is_expected) AS n_actual
    FROM samples GROUP BY ALL
),
edges AS (
    SELECT {keys}, list(DISTINCT edge ORDER BY edge) AS edges, count(DISTINCT edge) AS n_edges
    FROM ({quantiles_sql("(SELECT * FROM samples WHERE is_expected)", keys, bins)}) GROUP BY ALL
),
located AS (
    SELECT *, IF(value = edges[-1], n_edges - 1, len(list_filter(edges, lambda edge: edge <= value))) AS bin
    FROM samples JOIN edges USING ({keys})
),
bins AS (
    SELECT {keys}, bin::INT AS bin, edges, n_edges, n_actual, coalesce(e, 0) AS e, coalesce(a, 0) AS a,
           coalesce(e, 0) / n_expected AS p, coalesce(a, 0) / nullif(n_actual, 0) AS q
    FROM (SELECT *, unnest(range(n_edges + 1)) AS bin FROM edges JOIN sizes USING ({keys}))
    LEFT JOIN (
        SELECT {keys}, {bin_expr} AS bin, count(*) FILTER (is_expected) AS e, count(*) FILTER (NOT is_expected) AS a
        FROM located GROUP BY ALL
    ) USING ({keys}, bin)
),
ranged AS (
    SELECT * EXCLUDE (low, high), IF(low = high, low - 0.5, low) AS low, IF(low = high, high + 0.5, high) AS high
    FROM (SELECT *, min(value) {bounds_window} AS low, max(value) {bounds_window} AS high FROM samples)
),
slots AS (
    SELECT {keys},
           len(list_filter(range(1, {bins}), lambda i: low + i * ((high - low) / {bins}) <= value)) AS slot,
           count(*) FILTER (is_expected) / any_value(n_expected) AS p,
           count(*) FILTER (NOT is_expected) / any_value(n_actual) AS q
    FROM ranged JOIN sizes USING ({keys}) WHERE n_expected > 0 AND n_actual > 0 GROUP BY ALL
),
measures AS (
    SELECT * FROM sizes
    JOIN (
        SELECT {keys}, sum(IF(n_edges > 2 AND bin BETWEEN 1 AND n_edges - 1, {_PSI_TERM}, 0)) AS psi
        FROM bins GROUP BY ALL
    ) USING ({keys})
    JOIN (
        SELECT {keys}, count(*) FILTER (value NOT BETWEEN edges[1] AND edges[-1]) AS n_outside
        FROM located GROUP BY ALL
    ) USING ({keys})
    JOIN ({_ks_sql("samples", keys)}) USING ({keys})
    JOIN (SELECT {keys}, {_HELLINGER} AS hellinger FROM slots GROUP BY ALL) USING ({keys})
)"""


def _unpivot_features_sql(
    columns, table: str = "loan_applications", kind: str = "DOUBLE"
) -> str:
    return unpivot_sql(
        table,
        columns,
        f"branch_id, application_ts, {IN_TRAINING_PERIOD} AS is_expected",
        kind,
    )


def period_vs_training_sql(unit: str) -> str:
    """Build a query for each production ``period``'s numeric inputs, with the training values replicated per period."""
    return f"""
    WITH cells AS (SELECT *, date_trunc('{unit}', application_ts)::DATE AS own FROM ({_unpivot_features_sql(NUMERIC_INPUTS)}))
    SELECT feature, is_expected, value,
           unnest(IF(is_expected, (SELECT list(DISTINCT own) FROM cells WHERE NOT is_expected), [own])) AS period
    FROM cells"""


_REPORT = "SELECT feature, n_expected, n_actual, psi, ks, hellinger FROM measures"
_INPUT_DRIFT_CTES = drift_metrics_ctes(_unpivot_features_sql(NUMERIC_INPUTS), "feature")

LOAN_DRIFT = f"WITH {drift_metrics_ctes(_unpivot_features_sql([*NUMERIC_INPUTS, TARGET]), 'feature')} {_REPORT}"

_LINEITEM_VALUES = unpivot_sql(
    "lineitem",
    ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
    "l_shipdate < TIMESTAMP '1998-04-01' AS is_expected",
)

ORDER_LINE_DRIFT = (
    f"WITH {drift_metrics_ctes(_LINEITEM_VALUES, 'feature', bins=20)} {_REPORT}"
)

SHARED_BIN_DRIFT = f"""
WITH {drift_metrics_ctes(_unpivot_features_sql(NUMERIC_INPUTS), "feature", shared_bins=True)}
SELECT feature, n_outside, psi, hellinger FROM measures
"""

BASELINE_BINS = f"""
WITH {_INPUT_DRIFT_CTES}
SELECT feature, bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge, e AS n, p AS share
FROM bins WHERE bin BETWEEN 1 AND n_edges - 1
"""

PSI_BY_BIN = f"""
WITH {_INPUT_DRIFT_CTES}
SELECT feature, bin, e AS n_expected, a AS n_actual, p AS expected_share, q AS actual_share,
       IF(bin IN (0, n_edges), 0, {_PSI_TERM}) AS contribution
FROM bins WHERE n_edges > 2 AND bins.n_actual > 0
"""

FEATURE_ALERTS = f"""
WITH enriched AS ({build_features_query("loan_applications", "branch_id, application_ts")}),
{drift_metrics_ctes(_unpivot_features_sql(NUMERIC_FEATURES, "enriched"), "feature")}
SELECT feature, psi, ks, psi > 0.25 AS psi_alert, ks > 0.1 AS ks_alert,
       CASE WHEN ks > 0.2 THEN 'strong' WHEN ks > 0.1 THEN 'moderate' ELSE 'none' END AS ks_band
FROM measures
"""

BRANCH_DRIFT = f"""
WITH {drift_metrics_ctes(_unpivot_features_sql(NUMERIC_INPUTS), "branch_id, feature")}
SELECT branch_id, feature, n_expected, n_actual, psi, ks FROM measures
"""

MONTHLY_DRIFT = f"""
WITH {drift_metrics_ctes(period_vs_training_sql("month"), "period, feature")},
months AS (
    SELECT feature, value, date_trunc('month', application_ts)::DATE AS period
    FROM ({_unpivot_features_sql(NUMERIC_INPUTS)}) WHERE isfinite(value)
),
neighbours AS (
    SELECT *, false AS is_expected FROM months
    UNION ALL SELECT feature, value, (period + INTERVAL 1 MONTH)::DATE, true FROM months
)
SELECT period AS month_start, feature, n_actual, psi, measures.ks, steps.ks AS ks_previous
FROM measures JOIN ({_ks_sql("neighbours", "period, feature")}) AS steps USING (period, feature)
"""

_MONTHLY_SCORES = """
    WITH monthly AS (
        SELECT *, date_trunc('month', scored_ts)::DATE AS own, scored_ts < TIMESTAMP '2025-01-01' AS is_expected
        FROM model_scores WHERE score BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY model_id, application_id, own ORDER BY scored_ts DESC, score_id DESC) = 1
    )
    SELECT model_id, is_expected, score AS value,
           unnest(IF(is_expected, (SELECT list(DISTINCT own) FROM monthly WHERE NOT is_expected), [own])) AS period
    FROM monthly"""

SCORE_DRIFT = f"""
WITH {drift_metrics_ctes(_MONTHLY_SCORES, "model_id, period")}
SELECT model_id, period AS month_start, n_expected, n_actual, psi, ks,
       psi > 0.25 AS psi_alert, ks > 0.1 AS ks_alert
FROM measures
"""

CATEGORY_DRIFT = f"""
WITH counts AS (
    SELECT feature, value, count(*) FILTER (is_expected) AS e, count(*) FILTER (NOT is_expected) AS a
    FROM ({_unpivot_features_sql([*TEXT_INPUTS, TARGET], kind="VARCHAR")}) GROUP BY ALL
),
shares AS (
    SELECT *, e / nullif(sum(e) OVER whole, 0) AS p, a / nullif(sum(a) OVER whole, 0) AS q
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(*) AS n_categories, count(*) FILTER (e = 0) AS n_new, count(*) FILTER (a = 0) AS n_gone,
       sum({_PSI_TERM}) AS psi, {_HELLINGER} AS hellinger, psi > 0.25 AS psi_alert
FROM shares WHERE p IS NOT NULL AND q IS NOT NULL GROUP BY feature
"""

MONTHLY_MISSING_SHARES = f"""
WITH cells AS (
    SELECT application_ts, feature, isfinite(value) IS NOT TRUE AS missing
    FROM ({unpivot_sql("loan_applications", NUMERIC_INPUTS, "application_ts")})
    UNION ALL SELECT application_ts, feature, value IS NULL
    FROM ({unpivot_sql("loan_applications", TEXT_INPUTS, "application_ts", "VARCHAR")})
),
training AS (
    SELECT feature, count(*) AS m, count(*) FILTER (missing) AS m_missing
    FROM cells WHERE {IN_TRAINING_PERIOD} GROUP BY ALL
),
months AS (
    SELECT date_trunc('month', application_ts)::DATE AS month_start, feature,
           count(*) AS n, count(*) FILTER (missing) AS n_missing
    FROM cells WHERE NOT {IN_TRAINING_PERIOD} GROUP BY ALL
)
SELECT month_start, feature, n, n_missing, n_missing / n AS missing_share, m_missing / m AS expected_share,
       (missing_share - expected_share) / nullif(sqrt(pooled * (1 - pooled) * (n + m) / n / m), 0) AS z,
       abs(missing_share - expected_share) > 0.01 AND abs(z) > 3 AS alert
FROM (SELECT *, (n_missing + m_missing) / (n + m) AS pooled FROM months JOIN training USING (feature))
"""
