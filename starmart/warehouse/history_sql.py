"""DuckDB reference queries for the jobs in ``history``."""

from starmart.warehouse.records_sql import current, job_asof_sql
from starmart.warehouse.table_loads_sql import CLEANED_DETAILS

DIM_EMPLOYEE_HISTORY_SQL = f"""
WITH instants AS (
    SELECT employee_id, recorded_at FROM employee_personal UNION SELECT employee_id, recorded_at FROM employee_contact
), states AS (
    SELECT employee_id, {CLEANED_DETAILS}, recorded_at AS valid_from
    FROM instants
    ASOF LEFT JOIN {current("employee_personal", "employee_id, recorded_at")} USING (employee_id, recorded_at)
    ASOF LEFT JOIN {current("employee_contact", "employee_id, recorded_at")} USING (employee_id, recorded_at)
    WHERE employee_id IN (SELECT employee_id FROM employees)
), versions AS (
    FROM states QUALIFY (first_name, last_name, gender, birth_date, email) IS DISTINCT FROM
        lag((first_name, last_name, gender, birth_date, email)) OVER (PARTITION BY employee_id ORDER BY valid_from)
)
SELECT employee_id, (row_number() OVER in_order)::INTEGER AS version_no, * EXCLUDE (employee_id),
       lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY employee_id ORDER BY valid_from)
"""

JOB_HISTORY_TIMELINE_SQL = f"""
WITH edges AS (
    SELECT employee_id, start_date AS valid_from FROM job_history
    UNION SELECT employee_id, end_date + 1 FROM job_history
), held AS (
    SELECT *, {job_asof_sql("e.employee_id", "e.valid_from")} AS job_id,
           {job_asof_sql("e.employee_id", "e.valid_from", "start_date")} IS NOT NULL AS covered
    FROM edges e WHERE valid_from <= '9999-12-31'
), changes AS (
    FROM held QUALIFY (covered, job_id)
        IS DISTINCT FROM lag((covered, job_id)) OVER (PARTITION BY employee_id ORDER BY valid_from)
)
SELECT employee_id, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) - 1 AS valid_to, job_id
FROM changes QUALIFY covered
"""
