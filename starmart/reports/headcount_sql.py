"""DuckDB reference queries for the jobs in ``headcount``."""

from starmart.warehouse.records_sql import MONTHS, CURRENT_EMPLOYEES, job_asof_sql

_EMPLOYMENTS = f"(FROM {CURRENT_EMPLOYEES} WHERE hire_date IS NOT NULL AND (termination_date < hire_date) IS NOT TRUE)"

HEADCOUNT_BY_JOB_MONTH_SQL = f"""
SELECT month_end, job_id, count(*) AS headcount FROM (
    SELECT month_end, {job_asof_sql("e.employee_id", "m.month_end")} AS job_id
    FROM {CURRENT_EMPLOYEES} e JOIN {MONTHS} m ON hire_date <= month_end AND coalesce(termination_date >= month_end, true)
) GROUP BY ALL
"""

TURNOVER_BY_DEPARTMENT_SQL = f"""
SELECT department_id, month_start,
       count(*) FILTER (hire_date < month_start AND coalesce(termination_date >= month_start, true)) AS opening_count,
       count(*) FILTER (hire_date BETWEEN month_start AND month_end) AS hires,
       count(*) FILTER (termination_date BETWEEN month_start AND month_end) AS leavers,
       opening_count + hires - leavers AS closing_count,
       leavers / nullif((opening_count + closing_count) / 2, 0) AS turnover_rate
FROM {_EMPLOYMENTS}, {MONTHS} GROUP BY department_id, month_start
"""

HIRE_COHORT_RETENTION_SQL = f"""
SELECT year(hire_date)::INTEGER AS hire_year, days_after, count(*) AS observed_count,
       count(*) FILTER (coalesce(termination_date >= hire_date + days_after, true)) AS retained_count,
       retained_count / observed_count AS retention_rate
FROM (SELECT *, unnest([90, 180, 365, 730]) AS days_after FROM {_EMPLOYMENTS})
WHERE hire_date + days_after <= '2024-06-30' GROUP BY hire_year, days_after
"""

JOB_TRANSITIONS_SQL = """
WITH starts AS (
    FROM job_history WHERE employee_id IS NOT NULL AND job_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, start_date ORDER BY end_date DESC NULLS FIRST, job_id DESC) = 1
)
SELECT a.job_id AS from_job_id, b.job_id AS to_job_id, count(*) AS move_count,
       count(DISTINCT a.employee_id) AS employee_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.job_id) AS move_share,
       avg(b.start_date - a.start_date) AS mean_days
FROM starts a ASOF JOIN starts b ON a.employee_id = b.employee_id AND a.start_date < b.start_date
GROUP BY a.job_id, b.job_id HAVING min(a.job_id) <> min(b.job_id)
"""
