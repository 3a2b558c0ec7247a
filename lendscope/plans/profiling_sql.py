"""DuckDB SQL equivalents of the jobs in :mod:`lendscope.plans.profiling`."""

from lendscope.plans.features_sql import APPLICATION_FEATURES
from lendscope.plans.inputs_sql import KNOWN_PURPOSES, unpivot_sql
from lendscope.schema import LOAN_TYPES, TABLE_TYPES, TEXT_INPUTS


def _nan_to_null_sql(name: str, data_type: str) -> str:
    return f"IF(isnan({name}), NULL, {name})" if data_type == "double" else name


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"round_even(10000 * ({numerator}) / {denominator}, 0) / 100"


def _column_summary_sql(ordinal: int, name: str, data_type: str) -> str:
    value = _nan_to_null_sql(name, data_type)
    examples_sql = f"""(SELECT {value} AS v, min(application_id) AS first_id FROM loan_applications
               WHERE v IS NOT NULL GROUP BY v ORDER BY first_id LIMIT 5)"""
    kind = "numeric"
    number_examples = f"(SELECT list(v::DOUBLE ORDER BY v) FROM {examples_sql})"
    text_examples = "NULL"
    if data_type == "string":
        kind = "categorical"
        number_examples = "NULL"
        text_examples = f"(SELECT list(v ORDER BY first_id) FROM {examples_sql})"
    elif data_type == "timestamp_ntz":
        formatted_ts = "strftime(v, '%Y-%m-%d %H:%M:%S')"
        kind = "temporal"
        number_examples = "NULL"
        text_examples = f"(SELECT list({formatted_ts} ORDER BY v) FROM {examples_sql})"
    return f"""
    SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type, '{kind}' AS kind,
           count(*) - count({value}) AS n_missing,
           {_percent_sql(f"count(*) - count({value})", "count(*)")} AS pct_missing,
           count(DISTINCT {value}) AS cardinality,
           coalesce({number_examples}, [])::DOUBLE[] AS number_examples, coalesce({text_examples}, [])::VARCHAR[] AS text_examples
    FROM loan_applications"""


_COLUMN_SUMMARIES = " UNION ALL ".join(
    _column_summary_sql(ordinal, *column)
    for ordinal, column in enumerate(TABLE_TYPES["loan_applications"].items())
)

COLUMN_PROFILES = f"""
SELECT * EXCLUDE (ordinal), row_number() OVER (ORDER BY pct_missing DESC, ordinal)::INT AS position
FROM ({_COLUMN_SUMMARIES})
"""

BRANCH_PROFILES = " UNION ALL ".join(
    f"""
    SELECT branch_id, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({_nan_to_null_sql(name, data_type)}) AS n_missing, n_missing / n_rows AS missing_share,
           count(DISTINCT {_nan_to_null_sql(name, data_type)}) AS cardinality
    FROM loan_applications GROUP BY branch_id"""
    for name, data_type in LOAN_TYPES.items()
)

TARGET_CLASSES = f"""
SELECT coalesce(loan_status::VARCHAR, 'nan') AS category, count(*) AS n,
       {_percent_sql("count(*)", "(SELECT count(*) FROM loan_applications)")} AS percent
FROM loan_applications GROUP BY loan_status
"""

APPROVAL_CUBE = f"""
SELECT coalesce(score, 'ALL') AS credit_score_band, coalesce(age, 'ALL') AS age_group,
       coalesce(history, 'ALL') AS credit_hist_category, count(*) AS n,
       count(*) FILTER (loan_status = 1) AS n_approved, count(*) FILTER (loan_status = 0) AS n_refused,
       n_approved / nullif(n_approved + n_refused, 0) AS approval_rate, avg(dti) AS mean_dti
FROM (
    SELECT coalesce(credit_score_band, 'unknown') AS score, coalesce(age_group, 'unknown') AS age,
           coalesce(credit_hist_category, 'unknown') AS history, loan_status, dti
    FROM ({APPLICATION_FEATURES})
)
GROUP BY CUBE (score, age, history) HAVING count(*) > 0
"""

UNMAPPED_VALUES = f"""
SELECT feature AS column_name, value AS raw_value, count(*) AS n, count(DISTINCT branch_id) AS n_branches,
       min(application_ts)::DATE AS first_seen, max(application_ts)::DATE AS last_seen
FROM ({unpivot_sql("loan_applications", TEXT_INPUTS, "branch_id, application_ts", "VARCHAR")})
WHERE NOT CASE feature
    WHEN 'loan_intent' THEN value IN {KNOWN_PURPOSES}
    WHEN 'person_education' THEN value IN ('High School', 'Associate', 'Bachelor', 'Master', 'Doctorate')
    WHEN 'person_home_ownership' THEN lower(value) IN ('own', 'mortgage', 'rent', 'other')
    WHEN 'person_gender' THEN lower(value) IN ('female', 'male')
    ELSE lower(value) IN ('yes', 'no') END
GROUP BY feature, value
"""
