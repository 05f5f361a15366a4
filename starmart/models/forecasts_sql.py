"""DuckDB SQL equivalent of the headcount projection in ``forecasts``."""

from starmart.warehouse.records_sql import MONTHS, job_asof_sql

HEADCOUNT_PROJECTION_SQL = f"""
WITH RECURSIVE held AS (
    SELECT employee_id, month_end, {job_asof_sql("e.employee_id", "m.month_end")} AS job_id
    FROM (SELECT DISTINCT employee_id FROM job_history) e, {MONTHS} m
), steps AS (
    SELECT job_id, lead(job_id) OVER (PARTITION BY employee_id ORDER BY month_end) AS next_job
    FROM held QUALIFY month_end < '2024-06-30' AND job_id IS NOT NULL
), rates AS (
    SELECT job_id, next_job, count(*) / sum(count(*)) OVER (PARTITION BY job_id) AS rate
    FROM steps GROUP BY job_id, next_job
    UNION ALL SELECT DISTINCT job_id, job_id, (job_id NOT IN (SELECT job_id FROM steps))::DOUBLE FROM held
), path AS (
    SELECT 0 AS months_ahead, job_id, (count(*) FILTER (month_end = '2024-06-30'))::DOUBLE AS expected_headcount
    FROM held WHERE job_id IS NOT NULL GROUP BY job_id
    UNION ALL
    SELECT months_ahead + 1, next_job, sum(expected_headcount * rate)
    FROM path JOIN rates USING (job_id) WHERE months_ahead < 12 AND next_job IS NOT NULL GROUP BY ALL
)
FROM path WHERE months_ahead > 0
"""
