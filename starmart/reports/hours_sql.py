"""DuckDB reference queries for the jobs in ``hours``."""

from starmart.warehouse.records_sql import WORK_DAYS, month_start_sql, total
from starmart.warehouse.table_loads_sql import (
    DIM_EMPLOYEE_SQL,
    DIM_JOB_SQL,
    FACT_EMPLOYEE_WORK_SQL,
)

_WORK_TOTALS = f"""count(*) AS work_days, count(DISTINCT employee_hk) AS employee_count,
    {total("hours_worked", "DECIMAL(20,2)")} AS hours_worked, {total("leave_hours", "DECIMAL(20,2)")} AS leave_hours"""

HOURS_BY_JOB_MONTH_SQL = f"""
SELECT job_title, {month_start_sql("work_date")} AS month_start, {_WORK_TOTALS}
FROM ({FACT_EMPLOYEE_WORK_SQL}) LEFT JOIN ({DIM_JOB_SQL}) USING (job_hk) GROUP BY ALL
"""

HOURS_BY_WEEKDAY_AND_GENDER_SQL = f"""
SELECT isodow(work_date)::INTEGER AS weekday_no, gender, {_WORK_TOTALS}
FROM ({FACT_EMPLOYEE_WORK_SQL}) JOIN ({DIM_EMPLOYEE_SQL}) USING (employee_hk) WHERE work_date IS NOT NULL GROUP BY ALL
"""

WEEKLY_OVERTIME_SQL = f"""
SELECT employee_id, date_trunc('week', work_date)::DATE AS week_start, count(*) AS work_days,
       sum(day_hours)::DECIMAL(20,2) AS hours_total, (sum(day_hours) - 40)::DECIMAL(20,2) AS overtime_hours
FROM {WORK_DAYS} GROUP BY ALL HAVING hours_total > 40
"""

ROLLING_HOURS_SQL = f"""
SELECT *, (sum(day_hours) OVER four_weeks)::DECIMAL(20,2) AS hours_28d, count(*) OVER four_weeks AS days_28d
FROM {WORK_DAYS} WINDOW four_weeks AS (PARTITION BY employee_id ORDER BY work_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

# The exact distinct counts that the stored sketches approximate.
DISTINCT_WORKERS_SQL = f"""
SELECT location_id, {month_start_sql("work_date")} AS month_start, count(DISTINCT employee_id) AS worker_estimate
FROM attendance WHERE employee_id IS NOT NULL AND location_id IS NOT NULL AND work_date IS NOT NULL
GROUP BY location_id, ROLLUP (month_start)
"""
