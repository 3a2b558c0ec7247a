"""DuckDB reference queries for the jobs in :mod:`lendscope.plans.encoding`."""

from lendscope.plans.inputs_sql import IN_TRAINING_PERIOD, unpivot_sql, quantiles_sql
from lendscope.schema import INPUTS, NUMERIC_INPUTS, TEXT_INPUTS

_KEEP_COLUMNS = f"application_id, loan_status, {IN_TRAINING_PERIOD} AND loan_status IN (0, 1) AS trains"
_TEXT_VALUES_CTE = f"texts AS ({unpivot_sql('loan_applications', TEXT_INPUTS, _KEEP_COLUMNS, 'VARCHAR')})"

_NUMERIC_BIN_CTES = f"""
numbers AS ({unpivot_sql("loan_applications", NUMERIC_INPUTS, _KEEP_COLUMNS)}),
edges AS (
    SELECT feature, list(DISTINCT edge) AS edges
    FROM ({quantiles_sql("(SELECT * FROM numbers WHERE trains AND isfinite(value))", "feature")})
    WHERE k BETWEEN 1 AND 9 GROUP BY ALL
),
numbered AS (
    SELECT *, IF(isfinite(value), 1 + coalesce(len(list_filter(edges, lambda e: e <= value)), 0), 0)::INT AS number
    FROM numbers LEFT JOIN edges USING (feature)
)"""

_WOE_CTES = f"""{_NUMERIC_BIN_CTES}, {_TEXT_VALUES_CTE},
binned AS (
    SELECT application_id, loan_status, trains, feature, IF(number = 0, 'missing', 'q' || number) AS bin
    FROM numbered
    UNION ALL
    SELECT application_id, loan_status, trains, feature, coalesce('=' || value, 'missing') FROM texts
),
weights AS (
    SELECT *, sum(approved) OVER whole AS p, sum(refused) OVER whole AS n,
           ln(((approved + 0.5) / nullif(p, 0)) / ((refused + 0.5) / nullif(n, 0))) AS woe
    FROM (
        SELECT feature, bin, count(*) FILTER (loan_status = 1) AS approved,
               count(*) FILTER (loan_status = 0) AS refused
        FROM binned WHERE trains GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY feature) QUALIFY woe IS NOT NULL
)"""


def _pivot_sql(features, value_expr: str, suffix: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}_{suffix}"
        for name in features
    )


BIN_NUMBERS = f"""
WITH {_NUMERIC_BIN_CTES}
SELECT application_id, {_pivot_sql(NUMERIC_INPUTS, "number", "bin")} FROM numbered GROUP BY ALL
"""

BIN_WOE = f"WITH {_WOE_CTES} SELECT feature, bin, approved, refused, woe FROM weights"

INFORMATION_VALUES = f"""
WITH {_WOE_CTES}
SELECT feature, count(*) AS n_bins, sum((approved / p - refused / n) * woe) AS information_value,
       row_number() OVER (ORDER BY round(information_value, 13) DESC, feature)::INT AS position
FROM weights GROUP BY feature
"""

APPLICATION_WOE = f"""
WITH {_WOE_CTES}
SELECT application_id, {_pivot_sql(INPUTS, "coalesce(woe, 0)", "woe")}
FROM binned LEFT JOIN weights USING (feature, bin) GROUP BY ALL
"""

CATEGORY_INDEXES = f"""
WITH {_TEXT_VALUES_CTE},
vocabulary AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS known
    FROM texts WHERE trains AND value IS NOT NULL GROUP BY feature, value
),
indexed AS (
    SELECT application_id, feature, coalesce(k, 0) + 1 AS block, coalesce(known, block - 1)::INT AS number,
           sum(block) OVER (PARTITION BY application_id ORDER BY list_position({list(TEXT_INPUTS)}, feature))
               - block + number AS place
    FROM texts
    LEFT JOIN vocabulary USING (feature, value)
    LEFT JOIN (SELECT feature, count(*) AS k FROM vocabulary GROUP BY ALL) USING (feature)
)
SELECT application_id, {_pivot_sql(TEXT_INPUTS, "number", "index")},
       sum(block)::INT AS vector_size, list(place::INT ORDER BY place) AS hot_positions
FROM indexed GROUP BY ALL
"""
