"""DuckDB reference queries for the jobs in ``lookups``."""

from starmart.warehouse.records_sql import job_asof_sql

_OPEN_ENDED_ASSIGNMENTS = "(SELECT * REPLACE (NULL::DATE AS end_date) FROM job_history)"

ATTENDANCE_JOB_ASOF_SQL = f"""
SELECT attendance_id, employee_id, work_date, {job_asof_sql("a.employee_id", "a.work_date")} AS job_id,
       {job_asof_sql("a.employee_id", "a.work_date", "start_date")} AS start_date
FROM attendance a
"""

PAYROLL_JOB_ASOF_NO_END_SQL = f"""
SELECT payroll_id, employee_id, pay_date, {job_asof_sql("p.employee_id", "p.pay_date", "job_id", _OPEN_ENDED_ASSIGNMENTS)} AS job_id,
       {job_asof_sql("p.employee_id", "p.pay_date", "start_date", _OPEN_ENDED_ASSIGNMENTS)} AS start_date
FROM payroll_transactions p
"""

READINGS_WITH_ENTRIES_SQL = """
SELECT attendance_id, employee_id, hours_worked, department_id, e.recorded_at AS entered_at
FROM attendance LEFT JOIN employees e USING (employee_id)
"""

SITES_WITH_READINGS_SQL = """
SELECT location_id, city, attendance_id, work_date FROM office_locations JOIN attendance USING (location_id)
"""

SPELLS_WITH_TITLES_SQL = """
SELECT employee_id, h.job_id, start_date, job_title, j.job_id IS NOT NULL AS is_matched
FROM job_history h LEFT JOIN jobs j ON h.job_id = j.job_id
"""
