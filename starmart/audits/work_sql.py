"""DuckDB SQL equivalents of the jobs in ``work``."""

from starmart.warehouse.records_sql import month_start_sql, total
from starmart.warehouse.table_loads_sql import FACT_EMPLOYEE_WORK_SQL


def _step_totals_sql(step: str) -> str:
    total_hours = total(
        f"CASE step WHEN '{step}' THEN hours_worked::DECIMAL(10,2) END", "DECIMAL(20,2)"
    )
    return f"count(*) FILTER (step = '{step}') AS {step}_rows, {total_hours} AS {step}_hours"


def _late_arrivals_sql(table: str, hours_column: str, lookback_days: int) -> str:
    return f"""
    SELECT '{table}' AS source_table, {month_start_sql("work_date")} AS month_start, count(*) AS row_count,
           count(*) FILTER (lag > 0) AS late_rows, count(*) FILTER (lag > {lookback_days}) AS missed_rows,
           {total(f"CASE WHEN lag > {lookback_days} THEN {hours_column} END", "DECIMAL(19,3)")} AS missed_hours,
           max(lag)::INTEGER AS max_lag_days
    FROM (SELECT DISTINCT *, recorded_at::DATE - work_date AS lag FROM {table} WHERE work_date IS NOT NULL)
    GROUP BY ALL"""


WORK_FACT_RECONCILIATION_SQL = f"""
SELECT {month_start_sql("work_date")} AS month_start, {_step_totals_sql("source")}, {_step_totals_sql("day")}, {_step_totals_sql("fact")}
FROM (
    SELECT 'source' AS step, work_date, hours_worked FROM attendance
    UNION ALL SELECT 'day', work_date, max(hours_worked) FROM attendance GROUP BY employee_id, work_date
    UNION ALL SELECT 'fact', work_date, hours_worked FROM ({FACT_EMPLOYEE_WORK_SQL})
) GROUP BY ALL
"""

LEAVE_WITHOUT_ATTENDANCE_SQL = """
SELECT employee_id, work_date, count(DISTINCT leave_id) AS filings, max(leave_hours)::DECIMAL(10,2) AS leave_hours
FROM leave_records ANTI JOIN attendance USING (employee_id, work_date)
WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
"""

LOOKBACK_MISSED_ROWS_SQL = f"{_late_arrivals_sql('attendance', 'hours_worked', 35)} UNION ALL {_late_arrivals_sql('leave_records', 'leave_hours', 60)}"

JOB_HISTORY_FLAWS_SQL = f"""
WITH spells AS (
    SELECT DISTINCT employee_id, job_id, start_date, coalesce(end_date, DATE '99999-01-01') AS last_day,
           coalesce(start_date <= last_day, false) AS valid
    FROM job_history WHERE employee_id IS NOT NULL
), stepped AS (
    SELECT *, CASE WHEN valid THEN start_date - max(last_day) OVER (
        PARTITION BY employee_id, valid ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) END AS step
    FROM spells
)
SELECT employee_id, count(*) AS spell_count, count(*) FILTER (NOT valid) AS invalid_spells,
       count(*) FILTER (step <= 0) AS overlapping_spells, count(*) FILTER (step > 1) AS gap_count,
       {total("greatest(step - 1, 0)", "BIGINT")} AS gap_days
FROM stepped GROUP BY ALL
"""
