"""DuckDB SQL for the final results of the jobs in :mod:`lendscope.streaming.applications`."""

from lendscope.plans.drift_sql import period_vs_training_sql, drift_metrics_ctes
from lendscope.plans.features_sql import TRAINING_PERIOD, build_features_query

FROZEN_FEATURES = build_features_query(
    "loan_applications", "application_id", TRAINING_PERIOD
)

WEEKLY_DRIFT = f"""
WITH {drift_metrics_ctes(period_vs_training_sql("week"), "period, feature")}
SELECT period AS week_start, feature, n_actual, psi, psi > 0.25 AS psi_alert FROM measures
"""
