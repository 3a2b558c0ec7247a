"""DuckDB SQL equivalents of the jobs in :mod:`lendscope.plans.lending`."""

from lendscope.plans.inputs_sql import (
    AGE_GROUP,
    CHAMPION_ID,
    CREDIT_SCORE_BAND,
    KNOWN_PURPOSES,
    LATEST_SCORES,
)

_EXPECTED_LOSS_CTE = f"""
valued AS (
    SELECT e.application_id, as_of_date, greatest(ead, 0) AS owed, score AS pd,
           IF(lgd BETWEEN 0 AND 1 AND isfinite(ead), score * lgd * owed, NULL) AS expected_loss
    FROM loan_exposures AS e
    LEFT JOIN (SELECT * FROM model_scores WHERE model_id = {CHAMPION_ID} AND score BETWEEN 0 AND 1) AS s
        ON s.application_id = e.application_id AND scored_ts::DATE <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY e.application_id, as_of_date ORDER BY scored_ts DESC, score_id DESC) = 1
)"""

CHAMPION_DECISIONS = f"""
WITH {LATEST_SCORES}
SELECT application_id, score_id, score AS pd,
       CASE WHEN score IS NULL THEN 'unscored' WHEN score < 0.2 THEN 'approve' ELSE 'refuse' END AS decision
FROM loan_applications LEFT JOIN (SELECT * FROM latest WHERE model_id = {CHAMPION_ID}) USING (application_id)
"""

SWAP_SETS = f"""
WITH {LATEST_SCORES},
decided AS (SELECT model_id, application_id, IF(score < 0.2, 'approve', 'refuse') AS decision FROM latest)
SELECT rival.model_id AS challenger_id, champion.decision AS champion_decision,
       rival.decision AS challenger_decision, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rival.model_id) AS share,
       count(*) FILTER (defaulted IN (0, 1)) AS n_known, count(*) FILTER (defaulted = 1) AS n_defaulted,
       n_defaulted / nullif(n_known, 0) AS default_rate
FROM decided AS champion
JOIN decided AS rival USING (application_id)
LEFT JOIN loan_outcomes USING (application_id)
WHERE champion.model_id = {CHAMPION_ID}
  AND rival.model_id IN (SELECT model_id FROM model_versions WHERE stage = 'challenger')
GROUP BY rival.model_id, champion.decision, rival.decision
"""

BIAS_AUDIT = f"""
WITH {LATEST_SCORES},
memberships AS (
    SELECT application_id, 'gender' AS attribute,
           IF(lower(person_gender) IN ('female', 'male'), lower(person_gender), 'other') AS group_name
    FROM loan_applications
    UNION ALL SELECT application_id, 'age_group', coalesce({AGE_GROUP}, 'unknown') FROM loan_applications
),
decided AS (
    SELECT *, (score < 0.2)::INT AS approved, avg(approved) OVER (PARTITION BY model_id) AS overall
    FROM latest JOIN memberships USING (application_id) LEFT JOIN loan_outcomes USING (application_id)
)
SELECT model_id, attribute, group_name, count(*) AS n, avg(approved) AS approval_rate,
       avg(approved) / nullif(any_value(overall), 0) AS relative_rate, count(*) FILTER (defaulted = 0) AS n_good,
       avg(1 - approved) FILTER (defaulted = 0) AS good_refused_rate
FROM decided GROUP BY ALL
"""

EXPECTED_LOSSES = f"WITH {_EXPECTED_LOSS_CTE} SELECT application_id, as_of_date, pd, expected_loss FROM valued"

LOSS_ROLLUP = f"""
WITH {_EXPECTED_LOSS_CTE},
described AS (
    SELECT as_of_date, owed, expected_loss AS loss, coalesce({CREDIT_SCORE_BAND}, 'unknown') AS band,
           IF(loan_intent IN {KNOWN_PURPOSES}, loan_intent, 'OTHER') AS intent
    FROM valued LEFT JOIN loan_applications USING (application_id)
)
SELECT as_of_date, coalesce(band, 'ALL') AS credit_score_band, coalesce(intent, 'ALL') AS purpose,
       count(*) AS n, count(loss) AS n_valued, coalesce(sum(owed) FILTER (loss IS NOT NULL), 0) AS total_ead,
       coalesce(sum(loss), 0) AS expected_loss, expected_loss / nullif(total_ead, 0) AS loss_rate
FROM described GROUP BY as_of_date, ROLLUP (band, intent)
"""

LARGEST_LOSSES_BY_BRANCH = f"""
WITH {_EXPECTED_LOSS_CTE}
SELECT branch_id,
       row_number() OVER (PARTITION BY branch_id ORDER BY expected_loss DESC, application_id)::INT AS priority,
       application_id, pd, expected_loss
FROM valued JOIN loan_applications USING (application_id)
WHERE as_of_date = (SELECT max(as_of_date) FROM loan_exposures) AND expected_loss > 0
QUALIFY priority <= 10
"""
