"""DuckDB reference queries for the jobs in ``incremental``."""

from starmart.warehouse.records_sql import (
    WORK_DAYS,
    with_table_filters,
    with_initial_load_filter,
    hash_key_sql,
    with_lookback_filter,
    month_start_sql,
    total,
)
from starmart.warehouse.table_loads_sql import (
    DIM_EMPLOYEE_SQL,
    FACT_EMPLOYEE_WORK_SQL,
    FACT_PAYROLL_SQL,
)


def union_with_precedence(primary_query: str, fallback_query: str, keys: str) -> str:
    """Return SQL that unions two queries into one row per key, preferring ``primary_query`` on conflict."""
    return f"""
    SELECT * EXCLUDE (side) FROM (SELECT *, 0 AS side FROM ({primary_query}) UNION ALL SELECT *, 1 FROM ({fallback_query}))
    QUALIFY side = min(side) OVER (PARTITION BY {keys})"""


DIM_EMPLOYEE_UPSERT_SQL = f"""
SELECT n.*, CASE WHEN o.employee_id IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM ({DIM_EMPLOYEE_SQL}) n LEFT JOIN {with_initial_load_filter(DIM_EMPLOYEE_SQL)} o ON n.employee_id = o.employee_id
"""

FACT_WORK_LOOKBACK_APPEND_SQL = union_with_precedence(
    with_initial_load_filter(FACT_EMPLOYEE_WORK_SQL),
    with_lookback_filter(FACT_EMPLOYEE_WORK_SQL),
    "employee_hk, work_date",
)

FACT_WORK_RESTATEMENT_SQL = f"""
WITH o AS MATERIALIZED {with_initial_load_filter(FACT_EMPLOYEE_WORK_SQL)}, n AS MATERIALIZED ({FACT_EMPLOYEE_WORK_SQL}),
differing AS (
    SELECT *, 'inserted' AS kind FROM (FROM n EXCEPT FROM o) UNION ALL SELECT *, 'deleted' FROM (FROM o EXCEPT FROM n)
)
SELECT * EXCLUDE (kind), CASE WHEN count(*) OVER same_key = 2 THEN 'updated' ELSE kind END AS change_kind
FROM differing WINDOW same_key AS (PARTITION BY employee_hk, work_date) QUALIFY kind = max(kind) OVER same_key
"""

FACT_PAYROLL_PLAIN_APPEND_SQL = f"""
FROM {with_initial_load_filter(FACT_PAYROLL_SQL)}
UNION ALL FROM {with_table_filters(FACT_PAYROLL_SQL, {"payroll_transactions": "recorded_at >= '2024-06-01'"})}
"""

FACT_PAYROLL_DEDUP_APPEND_SQL = union_with_precedence(
    with_initial_load_filter(FACT_PAYROLL_SQL), FACT_PAYROLL_SQL, "payroll_id"
)

LATE_EMPLOYEE_PLACEHOLDERS_SQL = f"""
SELECT {hash_key_sql("employee_id")} AS employee_hk, employee_id,
       CASE WHEN NOT bool_or(listed) THEN 'placeholder'
            WHEN NOT bool_or(listed) FILTER (recorded_at < '2024-06-01') THEN 'resolved'
            ELSE 'listed' END AS member_state,
       min(fact_date) AS first_fact_date
FROM (
    SELECT employee_id, recorded_at, true AS listed, NULL::DATE AS fact_date FROM employees
    UNION ALL SELECT employee_id, recorded_at, false, work_date FROM attendance
    UNION ALL SELECT employee_id, recorded_at, false, work_date FROM leave_records
    UNION ALL SELECT employee_id, recorded_at, false, pay_date FROM payroll_transactions
)
WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

MONTHLY_HOURS_SQL = f"""
SELECT employee_id, {month_start_sql("work_date")} AS month_start, count(*) AS work_days,
       {total("day_hours", "DECIMAL(20,2)")} AS hours_total
FROM {WORK_DAYS} GROUP BY ALL
"""

MONTHLY_HOURS_REFRESH_SQL = f"""
SELECT n.*, n IS DISTINCT FROM o AS was_changed
FROM ({MONTHLY_HOURS_SQL}) n LEFT JOIN {with_initial_load_filter(MONTHLY_HOURS_SQL)} o
ON n.employee_id = o.employee_id AND n.month_start = o.month_start
"""
