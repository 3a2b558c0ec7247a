"""DuckDB SQL for the final results of the jobs in :mod:`lendscope.streaming.requests`."""

from lendscope.plans.features_sql import build_features_query
from lendscope.plans.inputs_sql import unpivot_sql
from lendscope.plans.scoring_sql import MODEL_FEATURES, NEWEST_MODEL_ID, prediction_ctes
from lendscope.schema import INPUTS, NUMERIC_INPUTS


def _parse_input_sql(name: str) -> str:
    text_sql = f"(body ->> '{name}')"
    type_sql = f"json_type(body, '{name}')"
    if name not in NUMERIC_INPUTS:
        return f"IF({type_sql} = 'VARCHAR', {text_sql}, NULL) AS {name}"
    is_decimal = (
        rf"regexp_full_match({text_sql}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"IF({is_decimal}, TRY_CAST(trim({text_sql}) AS DOUBLE), NULL) AS {name}"


_REQUESTS = f"""
requests AS (
    SELECT *, IF(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', TRY_CAST(payload AS JSON), NULL) AS body,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN list_has_all(json_keys(body), {list(INPUTS)}) THEN 'scored'
                ELSE 'missing_fields' END AS status
    FROM (SELECT *, count(*) AS deliveries FROM scoring_requests GROUP BY ALL)
)"""

ANSWERS = f"""
WITH RECURSIVE {_REQUESTS},
loans AS (
    SELECT request_id, {", ".join(map(_parse_input_sql, INPUTS))}, NULL AS loan_status FROM requests WHERE status = 'scored'
),
enriched AS ({build_features_query("loans", "request_id")}),
{prediction_ctes(unpivot_sql("enriched", MODEL_FEATURES, "request_id AS id"))}
SELECT request_id, status, model_id, probability,
       CASE WHEN probability < 0.2 THEN 'approve' WHEN probability >= 0.2 THEN 'refuse' END AS decision
FROM requests LEFT JOIN (SELECT * FROM predictions WHERE model_id = {NEWEST_MODEL_ID}) ON id = request_id
"""

DAILY_REQUEST_QUALITY = f"""
WITH {_REQUESTS}
SELECT requested_ts::DATE AS request_date, sum(deliveries)::BIGINT AS n_deliveries, count(*) AS n_requests,
       count(*) FILTER (received_ts > requested_ts + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'missing_fields') AS n_missing_fields,
       count(*) FILTER (status = 'scored') AS n_complete
FROM requests GROUP BY ALL
"""
