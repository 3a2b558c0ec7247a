"""DuckDB reference queries for the jobs in :mod:`lendscope.plans.datasets`."""

from lendscope.functions.parsing import MISSING_MARKERS
from lendscope.schema import INPUTS, LOAN_TYPES

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def _cast_column_sql(name: str, dtype: str) -> str:
    raw_value = f"fields[list_position(names, '{name}')]"
    if dtype == "string":
        return (
            f"IF({raw_value} IN ({_MISSING_MARKERS_SQL}), NULL, {raw_value}) AS {name}"
        )
    is_decimal = (
        rf"regexp_full_match({raw_value}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    number = f"IF({is_decimal}, TRY_CAST(trim({raw_value}) AS DOUBLE), NULL)"
    if dtype == "int":
        return (
            f"IF({number} = floor({number}), TRY_CAST({number} AS INT), NULL) AS {name}"
        )
    return f"{number} AS {name}"


def _saved_column_sql(name: str, dtype: str) -> str:
    is_missing = {"string": f"{name} = ''", "double": f"isnan({name})"}.get(
        dtype, "false"
    )
    return f"IF({is_missing}, NULL, {name}) AS {name}"


PARSED_FILES = f"""
split_lines AS (
    SELECT file_id, line_no, line, list_transform(
        regexp_extract_all(
            sep || IF(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line),
            '[' || sep || ']((?:"[^"]*"?|[^"' || sep || '])*)', 1),
        lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM loan_file_lines JOIN loan_files USING (file_id)
),
headers AS (
    SELECT file_id, fields AS names,
           list_filter({list(INPUTS)}, lambda name: NOT list_contains(fields, name)) AS absent
    FROM split_lines WHERE line_no = 1
),
records AS (
    SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS unclosed,
           unclosed OR len(fields) > len(names) AS rejected
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
),
loaded AS (
    SELECT file_id, line_no, {", ".join(_cast_column_sql(name, dtype) for name, dtype in LOAN_TYPES.items())}
    FROM records WHERE NOT rejected
),
statuses AS (
    SELECT file_id,
           CASE WHEN names IS NULL THEN 'missing' WHEN n IS NULL THEN 'empty'
                WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
           IF(len(absent) = 0, '', array_to_string(absent, ',')) AS missing_columns,
           coalesce(n, 0) AS n_records, coalesce(bad, 0) AS n_rejected
    FROM loan_files
    LEFT JOIN headers USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) AS n, count(*) FILTER (rejected) AS bad FROM records GROUP BY ALL
    ) USING (file_id)
)"""

LOADED_LOANS = f"WITH {PARSED_FILES} SELECT * FROM loaded"

FILE_STATUSES = f"WITH {PARSED_FILES} SELECT * FROM statuses"

SAVED_APPLICATIONS = f"""
SELECT application_id, {", ".join(_saved_column_sql(name, dtype) for name, dtype in LOAN_TYPES.items())}
FROM loan_applications
"""
