"""DuckDB SQL for the final result of the job in :mod:`lendscope.streaming.files`."""

from lendscope.plans.datasets_sql import PARSED_FILES
from lendscope.schema import INPUTS

DAILY_INGEST = f"""
WITH {PARSED_FILES},
accepted AS (SELECT * FROM statuses WHERE status = 'ok')
SELECT received_ts::DATE AS received_date, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) FILTER (status = 'ok') AS n_accepted,
       count(*) FILTER (NOT rejected) AS n_loaded, count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (NOT rejected AND ({" OR ".join(f"{name} IS NULL" for name in INPUTS)})) AS n_incomplete,
       count(*) FILTER (loan_status = 1) AS n_approved
FROM loan_files
LEFT JOIN (accepted JOIN records USING (file_id) LEFT JOIN loaded USING (file_id, line_no)) USING (file_id)
GROUP BY ALL
"""
