"""DuckDB reference queries for the jobs in :mod:`lendscope.plans.evaluation`."""

from lendscope.plans.inputs_sql import (
    CASES,
    CHAMPION_ID,
    SEGMENTS,
    auc_ks_sql,
    unpivot_sql,
)

BRIER = "avg(pow(score - defaulted, 2))"

_MCC = "(tp * tn - fp * fn) / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0)"
_SCORE_BIN = "len(list_filter(range(10), lambda i: i / 10 <= score))::INT"
_COUNT_AGGREGATES = "count(*) AS n, count(*) FILTER (defaulted = 1) AS positives"
_SCORED_BEFORE_PRODUCTION = "scored_ts < TIMESTAMP '2025-01-01'"
_CRITERIA = f"""2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, {_MCC} AS mcc,
    tp / nullif(tp + fn, 0) - fp / nullif(fp + tn, 0) AS youden, abs(youden) AS ks"""


def confusion_matrix_sql(threshold: str) -> str:
    """Return SQL aggregate expressions for the four confusion matrix counts."""
    return f"""
    count(*) FILTER (score >= {threshold} AND defaulted = 1) AS tp,
    count(*) FILTER (score >= {threshold} AND defaulted = 0) AS fp,
    count(*) FILTER (score < {threshold} AND defaulted = 1) AS fn,
    count(*) FILTER (score < {threshold} AND defaulted = 0) AS tn"""


def _confusion_by_threshold_sql(cases_table: str) -> str:
    return f"""
    SELECT DISTINCT model_id, score AS threshold,
           count(*) FILTER (defaulted = 1) OVER down AS tp, count(*) FILTER (defaulted = 0) OVER down AS fp,
           count(*) FILTER (defaulted = 1) OVER whole - tp AS fn,
           count(*) FILTER (defaulted = 0) OVER whole - fp AS tn
    FROM {cases_table} WINDOW whole AS (PARTITION BY model_id), down AS (PARTITION BY model_id ORDER BY score DESC)"""


def _optimal_thresholds_sql(cases_table: str) -> str:
    return f"""
    WITH valued AS (SELECT *, {_CRITERIA} FROM ({_confusion_by_threshold_sql(cases_table)}) WHERE tp + fn > 0 AND fp + tn > 0)
    SELECT model_id, feature AS criterion, threshold, value AS best_value, tp, fp, fn, tn
    FROM ({unpivot_sql("valued", ["f1", "mcc", "youden", "ks"], "model_id, threshold, tp, fp, fn, tn")})
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, feature ORDER BY round(value, 13) DESC, threshold DESC) = 1"""


_CONFUSION_CTES = f"{CASES}, ladder AS ({_confusion_by_threshold_sql('cases')})"

_RANKED_CTES = f"""{CASES},
ranked AS (
    SELECT *, row_number() OVER down AS place, ntile(10) OVER down AS decile, sum(defaulted) OVER down AS found,
           count(*) OVER whole AS all_cases, sum(defaulted) OVER whole AS all_positives
    FROM cases
    WINDOW whole AS (PARTITION BY model_id), down AS (PARTITION BY model_id ORDER BY score DESC, application_id)
)"""

MODEL_METRICS = f"""
WITH {CASES}
SELECT model_id, n, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       auc, 2 * auc - 1 AS gini, ks
FROM (SELECT model_id, count(*) AS n, {confusion_matrix_sql("0.5")} FROM cases GROUP BY ALL)
JOIN ({auc_ks_sql("cases", "model_id")}) USING (model_id)
"""

PAIRWISE_MODEL_COMPARISON = f"""
WITH {CASES},
shared AS (
    SELECT own.*, rival.model_id AS rival_id,
           row_number() OVER (pair ORDER BY own.score DESC, application_id)
               <= ceil(count(*) OVER pair / 10) AS on_top
    FROM cases AS own JOIN cases AS rival USING (application_id) WHERE own.model_id <> rival.model_id
    WINDOW pair AS (PARTITION BY own.model_id, rival.model_id)
),
sides AS (
    SELECT * FROM (
        SELECT model_id, rival_id, {_COUNT_AGGREGATES}, {BRIER} AS brier,
               count(*) FILTER (on_top AND defaulted = 1) / nullif(positives, 0) AS top_capture
        FROM shared GROUP BY model_id, rival_id
    ) JOIN ({auc_ks_sql("shared", "model_id, rival_id")}) USING (model_id, rival_id)
)
SELECT a.model_id AS model_a, b.model_id AS model_b, a.n, a.positives, a.auc AS auc_a, b.auc AS auc_b,
       a.brier AS brier_a, b.brier AS brier_b, a.top_capture AS top_capture_a, b.top_capture AS top_capture_b,
       CASE WHEN a.auc > b.auc THEN a.model_id WHEN b.auc > a.auc THEN b.model_id END AS better_model
FROM sides AS a JOIN sides AS b ON a.rival_id = b.model_id AND b.rival_id = a.model_id
WHERE a.model_id < b.model_id
"""

NEW_STAGES = f"""
WITH {CASES},
contenders AS (
    SELECT model_id FROM model_versions
    WHERE model_id = {CHAMPION_ID} OR (stage = 'challenger' AND model_id IN (SELECT model_id FROM cases))
),
judged AS (
    SELECT * FROM cases SEMI JOIN contenders USING (model_id)
    QUALIFY count(*) OVER (PARTITION BY application_id) = (SELECT count(*) FROM contenders)
),
results AS (SELECT * FROM ({auc_ks_sql("judged", "model_id")}) WHERE auc IS NOT NULL),
winner AS (SELECT model_id FROM results ORDER BY auc DESC, model_id = {CHAMPION_ID} DESC, model_id LIMIT 1)
SELECT model_id, stage AS old_stage,
       CASE WHEN model_id IN (FROM winner) THEN 'champion'
            WHEN stage = 'champion' AND EXISTS (FROM winner) THEN 'archived' ELSE stage END AS new_stage, auc
FROM model_versions LEFT JOIN results USING (model_id)
"""

PREDICTION_METRICS = f"""
WITH {CASES},
matrices AS (
    SELECT model_id, count(*) AS n, {confusion_matrix_sql("0.5")},
           ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM cases GROUP BY model_id
)
SELECT model_id, n, (tp + tn) / n AS accuracy, tn / nullif(tn + fp, 0) AS specificity,
       (specificity + tp / nullif(tp + fn, 0)) / 2 AS balanced_accuracy,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, {_MCC} AS mcc,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM matrices
"""

THRESHOLD_GRID = f"""
WITH {CASES}
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       tn / nullif(tn + fp, 0) AS specificity, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, {_MCC} AS mcc
FROM (
    SELECT model_id, threshold_pct, {confusion_matrix_sql("threshold_pct / 100")}
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM cases) GROUP BY ALL
)
"""

RELIABILITY_BINS = f"""
WITH {CASES}
SELECT model_id, {_SCORE_BIN} AS bin, {_COUNT_AGGREGATES}, avg(score) AS mean_score, avg(defaulted) AS observed_rate
FROM cases GROUP BY ALL
"""

PROBABILITY_METRICS = f"""
WITH {CASES}
SELECT * FROM (
    SELECT model_id, count(*) AS n, avg(-ln(greatest(IF(defaulted = 1, score, 1 - score), 1e-15))) AS log_loss,
           {BRIER} AS brier,
           CASE WHEN brier < 0.1 THEN 'excellent' WHEN brier > 0.2 THEN 'bad' ELSE 'fair' END AS brier_grade
    FROM cases GROUP BY model_id
) JOIN (
    SELECT model_id, sum(n * abs(observed_rate - mean_score)) / sum(n) AS ece
    FROM ({RELIABILITY_BINS}) GROUP BY ALL
) USING (model_id)
"""

ROC_POINTS = f"""
WITH {_CONFUSION_CTES}
SELECT model_id, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr FROM ladder
"""

PRECISION_RECALL_POINTS = f"""
WITH {_CONFUSION_CTES}
SELECT model_id, threshold, tp + fp AS n_flagged, tp / n_flagged AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / (n_flagged + tp + fn) AS f1
FROM ladder
"""

AVERAGE_PRECISION = f"""
WITH {_CONFUSION_CTES}
SELECT cases.model_id, {_COUNT_AGGREGATES}, avg(defaulted) AS base_rate,
       avg(tp / (tp + fp)) FILTER (defaulted = 1) AS average_precision
FROM cases JOIN ladder ON ladder.model_id = cases.model_id AND threshold = score GROUP BY ALL
"""

KS_STATISTIC = f"""
WITH {_CONFUSION_CTES}
SELECT model_id, abs(tp * (fp + tn) - fp * (tp + fn)) / ((tp + fn) * (fp + tn)) AS ks, threshold,
       tp / (tp + fn) AS tpr, fp / (fp + tn) AS fpr,
       CASE WHEN ks > 0.75 THEN 'exceptional' WHEN ks > 0.6 THEN 'excellent' WHEN ks > 0.4 THEN 'good'
            ELSE 'weak' END AS grade
FROM ladder WHERE tp + fn > 0 AND fp + tn > 0
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY ks DESC, threshold DESC) = 1
"""

OPTIMAL_THRESHOLDS = f"WITH {CASES} SELECT * FROM ({_optimal_thresholds_sql('cases')})"

MIN_COST_THRESHOLDS = f"""
WITH {_CONFUSION_CTES},
candidates AS (
    SELECT model_id, threshold, fn AS bad_approved, fp AS good_refused FROM ladder
    UNION ALL SELECT model_id, NULL, count(*) FILTER (defaulted = 1), 0 FROM cases GROUP BY model_id
)
SELECT model_id, bad_loan_cost, threshold, bad_approved, good_refused,
       bad_loan_cost * bad_approved + good_refused AS total_cost
FROM (SELECT *, unnest([2, 5, 10, 20]) AS bad_loan_cost FROM candidates)
QUALIFY row_number() OVER (PARTITION BY model_id, bad_loan_cost ORDER BY total_cost, threshold DESC NULLS FIRST) = 1
"""

DECILES = f"""
WITH {_RANKED_CTES}
SELECT model_id, decile::INT AS decile, {_COUNT_AGGREGATES}, min(score) AS min_score, max(score) AS max_score,
       avg(defaulted) AS default_rate, default_rate / nullif(all_positives / all_cases, 0) AS lift,
       positives / nullif(all_positives, 0) AS captured, max(found) / nullif(all_positives, 0) AS cum_captured,
       cum_captured / (max(place) / all_cases) AS cum_gain
FROM ranked GROUP BY model_id, decile, all_cases, all_positives
"""

GAIN_BY_PERCENT = f"""
WITH {_RANKED_CTES}
SELECT model_id, percent::INT AS percent, place AS n_selected, found::BIGINT AS positives,
       found / nullif(all_positives, 0) AS gain, place / all_cases AS random_gain, gain / random_gain AS lift
FROM (SELECT *, unnest(range(1, 101)) AS percent FROM ranked) WHERE place = ceil(percent * all_cases / 100)
"""

CASES_TO_CAPTURE = f"""
WITH {_RANKED_CTES}
SELECT model_id, target_pct, min(place) AS n_selected, min(place / all_cases) AS population_share,
       arg_min(score, place) AS cutoff_score
FROM (SELECT *, unnest([50, 60, 70, 80, 90, 100]) AS target_pct FROM ranked)
WHERE all_positives > 0 AND 100 * found >= target_pct * all_positives GROUP BY ALL
"""

BRANCH_QUARTILES = f"""
WITH {CASES}
SELECT model_id, branch_id, quartile, {_COUNT_AGGREGATES}, avg(defaulted) AS default_rate,
       avg(defaulted) / nullif(any_value(branch_rate), 0) AS lift
FROM (
    SELECT *, ntile(4) OVER (branch ORDER BY score DESC, application_id)::INT AS quartile,
           avg(defaulted) OVER branch AS branch_rate
    FROM cases JOIN loan_applications USING (application_id) WINDOW branch AS (PARTITION BY model_id, branch_id)
) GROUP BY ALL
"""

_SEGMENT_CASES = unpivot_sql(
    "banded",
    ["credit_score_band", "age_group", "credit_hist_category"],
    "model_id, score, defaulted",
    "VARCHAR",
)

SEGMENT_METRICS = f"""
WITH {CASES},
banded AS (SELECT model_id, score, defaulted, {SEGMENTS} FROM cases JOIN loan_applications USING (application_id)),
segmented AS ({_SEGMENT_CASES})
SELECT model_id, feature AS dimension, value AS segment, n, positives, mean_score, brier, auc, ks
FROM (SELECT model_id, feature, value, {_COUNT_AGGREGATES}, avg(score) AS mean_score, {BRIER} AS brier FROM segmented GROUP BY ALL)
JOIN ({auc_ks_sql("segmented", "model_id, feature, value")}) USING (model_id, feature, value)
"""

COHORT_METRICS = f"""
WITH {CASES},
dated AS (
    SELECT model_id, score, defaulted, date_trunc('month', application_ts)::DATE AS month_start
    FROM cases JOIN loan_applications USING (application_id)
),
areas AS ({auc_ks_sql("dated", "model_id, month_start")})
SELECT model_id, month_start, n, default_rate, mean_score, brier, auc, previous_auc
FROM (
    SELECT model_id, month_start, count(*) AS n, avg(defaulted) AS default_rate, avg(score) AS mean_score,
           {BRIER} AS brier
    FROM dated GROUP BY ALL
)
JOIN areas USING (model_id, month_start)
LEFT JOIN (
    SELECT model_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, auc AS previous_auc FROM areas
) USING (model_id, month_start)
"""

GRADE_TESTS = f"""
WITH {CASES},
grades AS (
    SELECT model_id, 1 + len(list_filter([1, 2, 5, 10, 20, 40], lambda percent: percent / 100 <= score))::INT AS grade,
           count(*) AS n, sum(score) AS predicted, count(*) FILTER (defaulted = 1) AS observed,
           sum(score * (1 - score)) AS variance
    FROM cases GROUP BY ALL
)
SELECT * EXCLUDE (variance), (observed - predicted) / sqrt(nullif(variance, 0)) AS z,
       CASE WHEN abs(observed - predicted) <= 2.5758293035489 * sqrt(variance) THEN 'consistent'
            WHEN observed > predicted THEN 'risk_understated' ELSE 'risk_overstated' END AS verdict
FROM grades
"""

AUC_INTERVALS = f"""
WITH {CASES},
placed AS (
    SELECT model_id, defaulted,
           (rank() OVER everyone + count(*) OVER everyone - rank() OVER own_class - count(*) OVER own_class) / 2
           / nullif(count(*) OVER (PARTITION BY model_id) - count(*) OVER (PARTITION BY model_id, defaulted), 0)
           AS outranked
    FROM cases
    WINDOW everyone AS (PARTITION BY model_id ORDER BY score),
           own_class AS (PARTITION BY model_id, defaulted ORDER BY score)
)
SELECT model_id, {_COUNT_AGGREGATES}, avg(outranked) FILTER (defaulted = 1) AS auc,
       sqrt(var_samp(outranked) FILTER (defaulted = 1) / positives
            + var_samp(outranked) FILTER (defaulted = 0) / (n - positives)) AS standard_error,
       greatest(auc - 1.959963984540054 * standard_error, 0) AS low,
       least(auc + 1.959963984540054 * standard_error, 1) AS high
FROM placed GROUP BY model_id HAVING positives > 1 AND n - positives > 1
"""

THRESHOLD_BACKTEST = f"""
WITH {CASES},
tuned AS (
    SELECT model_id, criterion, threshold, best_value AS tuned_value
    FROM ({_optimal_thresholds_sql(f"(FROM cases WHERE {_SCORED_BEFORE_PRODUCTION})")})
),
applied AS (
    SELECT tuned.*, {confusion_matrix_sql("threshold")}
    FROM tuned JOIN cases USING (model_id) WHERE NOT {_SCORED_BEFORE_PRODUCTION} GROUP BY ALL
)
SELECT model_id, criterion, threshold, tuned_value,
       CASE criterion WHEN 'f1' THEN f1 WHEN 'mcc' THEN mcc WHEN 'youden' THEN youden ELSE ks END AS later_value,
       tp, fp, fn, tn
FROM (SELECT *, {_CRITERIA} FROM applied)
"""
