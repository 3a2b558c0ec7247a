"""DuckDB SQL for the final results of the jobs in :mod:`lendscope.streaming.scores`."""

from lendscope.plans.evaluation_sql import BRIER, confusion_matrix_sql
from lendscope.plans.inputs_sql import CASES

CURRENT_SCORES = """
SELECT model_id, application_id, score_id, score, IF(score < 0.2, 'approve', 'refuse') AS decision,
       first_score, (score < 0.2) <> (first_score < 0.2) AS decision_changed
FROM (
    SELECT model_id, application_id, last(score_id ORDER BY scored_ts, score_id) AS score_id,
           last(score ORDER BY scored_ts, score_id) AS score,
           first(score ORDER BY scored_ts, score_id) AS first_score
    FROM model_scores WHERE score BETWEEN 0 AND 1 GROUP BY ALL
)
"""

MONTHLY_PERFORMANCE = f"""
WITH {CASES}
SELECT model_id, date_trunc('month', reported_ts)::DATE AS month_start, count(*) AS n, {confusion_matrix_sql("0.2")},
       avg(score) AS mean_score, {BRIER} AS brier
FROM cases GROUP BY ALL
"""
