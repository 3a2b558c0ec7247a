"""DuckDB SQL for the input views shared across jobs. Each constant is a fragment for use in a WITH clause.

The ``*_sql`` modules share no formulas with the Spark code and use the simplest implementation, so they can
serve as an independent reference for validating it.
"""

from lendscope import schema

LOAN_COLUMNS = ", ".join(schema.LOAN_COLUMNS)
IN_TRAINING_PERIOD = "application_ts < TIMESTAMP '2025-01-01'"

LATEST_SCORES = """
latest AS (
    SELECT * FROM model_scores WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_id, application_id ORDER BY scored_ts DESC, score_id DESC) = 1
)"""

CASES = f"""{LATEST_SCORES},
cases AS (SELECT * FROM latest JOIN loan_outcomes USING (application_id) WHERE defaulted IN (0, 1))"""

CHAMPION_ID = "(SELECT max(model_id) FROM model_versions WHERE stage = 'champion')"

CREDIT_SCORE_BAND = """CASE WHEN credit_score NOT BETWEEN 300 AND 900 THEN NULL
    WHEN credit_score > 799 THEN 'Excellent' WHEN credit_score > 739 THEN 'Very Good'
    WHEN credit_score > 669 THEN 'Good' WHEN credit_score > 579 THEN 'Fair'
    WHEN credit_score >= 300 THEN 'Poor' END"""

AGE_GROUP = """CASE WHEN person_age NOT BETWEEN 18 AND 110 THEN NULL
    WHEN person_age > 65 THEN '65+' WHEN person_age > 50 THEN '51-65' WHEN person_age > 35 THEN '36-50'
    WHEN person_age > 25 THEN '26-35' WHEN person_age >= 18 THEN '18-25' END"""

HISTORY_CATEGORY = """CASE WHEN cb_person_cred_hist_length NOT BETWEEN 0 AND 40 THEN NULL
    WHEN cb_person_cred_hist_length > 15 THEN '15+' WHEN cb_person_cred_hist_length > 7 THEN '8-15'
    WHEN cb_person_cred_hist_length > 3 THEN '4-7' WHEN cb_person_cred_hist_length >= 0 THEN '0-3' END"""

SEGMENTS = f"""coalesce({CREDIT_SCORE_BAND}, 'unknown') AS credit_score_band,
    coalesce({AGE_GROUP}, 'unknown') AS age_group,
    coalesce({HISTORY_CATEGORY}, 'unknown') AS credit_hist_category"""

KNOWN_PURPOSES = "('MEDICAL', 'PERSONAL', 'VENTURE', 'EDUCATION', 'HOMEIMPROVEMENT', 'DEBTCONSOLIDATION')"


def unpivot_sql(table: str, columns, id_exprs: str, value_type: str = "DOUBLE") -> str:
    """Build a query that unpivots ``columns`` into ``feature`` and ``value`` pairs, retaining ``id_exprs``."""
    return "\n    UNION ALL ".join(
        f"SELECT {id_exprs}, '{name}' AS feature, {name}::{value_type} AS value FROM {table}"
        for name in columns
    )


def quantiles_sql(table: str, group_cols: str, num_bins: int = 10) -> str:
    """Build a query for interpolated quantiles per group: ``group_cols``, ``k`` (0 to ``num_bins``) and ``edge``."""
    return f"""
    SELECT {group_cols}, k, IF(part < 0.5, low + (high - low) * part, high - (high - low) * (1 - part)) AS edge
    FROM (
        SELECT {group_cols}, unnest(list_transform(range({num_bins} + 1), lambda k: {{
            'k': k,
            'low': sorted[k * (n - 1) // {num_bins} + 1],
            'high': sorted[least(k * (n - 1) // {num_bins} + 2, n)],
            'part': (k * (n - 1) % {num_bins}) / {num_bins}
        }}), recursive := true)
        FROM (SELECT {group_cols}, list(value ORDER BY value) AS sorted, count(*) AS n FROM {table} GROUP BY ALL)
    )"""


def auc_ks_sql(cases_table: str, group_cols: str) -> str:
    """Build a query for each group's ``auc`` (rank-sum formula) and ``ks``. Both are null for single-class groups."""
    return f"""
    SELECT {group_cols},
           (sum(defaulted * (below + through + 1)) - p * (p + 1)) / nullif(2 * p * n, 0) AS auc,
           max(abs(bad_through * n - (through - bad_through) * p)) / nullif(p * n, 0) AS ks
    FROM (
        SELECT *, rank() OVER up - 1 AS below, count(*) OVER up AS through, sum(defaulted) OVER up AS bad_through,
               sum(defaulted) OVER whole AS p, sum(1 - defaulted) OVER whole AS n
        FROM {cases_table}
        WINDOW whole AS (PARTITION BY {group_cols}), up AS (PARTITION BY {group_cols} ORDER BY score)
    )
    GROUP BY {group_cols}, p, n"""
