"""DuckDB reference queries for the jobs in :mod:`lendscope.plans.features`."""

from lendscope.plans.datasets_sql import PARSED_FILES
from lendscope.plans.inputs_sql import (
    AGE_GROUP,
    CREDIT_SCORE_BAND,
    HISTORY_CATEGORY,
    IN_TRAINING_PERIOD,
    LOAN_COLUMNS,
)
from lendscope.schema import LOAN_TYPES


def _finite_or_null_sql(expr: str) -> str:
    return f"IF(isfinite({expr}), {expr}, NULL)"


def _non_negative_ratio_sql(numerator: str, denominator: str) -> str:
    ratio = f"({numerator}) / nullif({denominator}, 0)"
    return f"IF(isfinite({ratio}), greatest({ratio}, 0), NULL)"


def build_features_query(
    loans_table: str, passthrough_cols: str, stats_table: str | None = None
) -> str:
    """Build a query that selects ``passthrough_cols``, the cleaned loan columns and the 21 features."""
    cleaned_cols = (
        f"{_finite_or_null_sql(name)} AS {name}" if data_type == "double" else name
        for name, data_type in LOAN_TYPES.items()
    )
    monthly_payment = "l.loan_amnt * (l.loan_int_rate / 100 / 12)"
    stats_source = stats_table or loans_table
    return f"""
    SELECT {passthrough_cols}, {", ".join(cleaned_cols)},
        {_non_negative_ratio_sql("l.loan_amnt", "l.person_income")} AS dti,
        {_finite_or_null_sql("ln(1 + IF(l.person_income < 0, 0, l.person_income))")} AS log_income,
        {_finite_or_null_sql(monthly_payment)} AS estimated_monthly_payment,
        {_non_negative_ratio_sql(monthly_payment, "l.person_income / 12")} AS payment_to_income,
        {CREDIT_SCORE_BAND} AS credit_score_band,
        (credit_score - (SELECT avg(credit_score) FROM {stats_source}))
            / (SELECT coalesce(nullif(stddev_pop(credit_score), 0), 1) FROM {stats_source}) AS norm_credit_score,
        {AGE_GROUP} AS age_group,
        {_non_negative_ratio_sql("l.person_emp_exp", "l.person_age")} AS exp_to_age,
        {_finite_or_null_sql("l.loan_amnt / nullif(l.loan_int_rate, 0)")} AS amnt_int_ratio,
        {_finite_or_null_sql("l.loan_int_rate * l.loan_percent_income")} AS loan_risk_score,
        CASE WHEN loan_intent = 'MEDICAL' THEN 3
             WHEN loan_intent IN ('PERSONAL', 'VENTURE', 'DEBTCONSOLIDATION') THEN 2
             ELSE 1 END AS loan_intent_risk,
        {_non_negative_ratio_sql("l.cb_person_cred_hist_length", "l.person_age")} AS credit_hist_to_age,
        {HISTORY_CATEGORY} AS credit_hist_category,
        IF(lower(previous_loan_defaults_on_file) = 'yes', 1, 0) AS has_default_before,
        (has_default_before * (650::BIGINT - credit_score))::BIGINT AS risky_default_score,
        CASE lower(person_home_ownership) WHEN 'own' THEN 2 WHEN 'mortgage' THEN 1 ELSE 0 END AS home_risk,
        coalesce(list_position(['Associate', 'Bachelor', 'Master', 'Doctorate'], person_education), 0)
            AS edu_level,
        IF(lower(person_gender) = 'female', 1, 0) AS is_female,
        {_finite_or_null_sql("l.person_income * l.loan_int_rate")} AS income_interest_interaction,
        {_finite_or_null_sql("l.person_age * l.cb_person_cred_hist_length")} AS age_credit_interaction,
        {_finite_or_null_sql("l.loan_amnt * l.loan_percent_income")} AS amnt_percent_interaction
    FROM {loans_table} AS l"""


TRAINING_PERIOD = f"(SELECT * FROM loan_applications WHERE {IN_TRAINING_PERIOD})"

APPLICATION_FEATURES = build_features_query("loan_applications", "application_id")

PRODUCTION_FEATURES = build_features_query(
    f"(SELECT * FROM loan_applications WHERE NOT {IN_TRAINING_PERIOD})",
    "application_id",
    TRAINING_PERIOD,
)

FILE_FEATURES = f"""
WITH {PARSED_FILES},
complete AS (SELECT * FROM loaded WHERE file_id IN (SELECT file_id FROM statuses WHERE status = 'ok'))
{build_features_query("complete", "file_id, line_no")}
"""

AMENDED_FEATURES = f"""
WITH last_amendments AS (
    SELECT * FROM application_amendments
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY amended_ts DESC, amendment_id DESC) = 1
),
states AS (
    SELECT application_id, amendment_id, {LOAN_COLUMNS} FROM last_amendments WHERE NOT withdrawn
    UNION ALL
    SELECT application_id, NULL, {LOAN_COLUMNS}
    FROM loan_applications ANTI JOIN last_amendments USING (application_id)
)
{build_features_query("states", "application_id, amendment_id", "loan_applications")}
"""
