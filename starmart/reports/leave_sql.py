"""DuckDB reference queries for the jobs in ``leave``."""

from starmart.reports.leave import LEAVE_KINDS
from starmart.warehouse.records_sql import (
    current,
    with_table_filters,
    latest_first_ordering,
    total,
)

LEAVE_SPELLS_SQL = """
WITH days AS (
    SELECT employee_id, work_date, max(leave_hours)::DECIMAL(10,2) AS day_hours
    FROM leave_records WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL HAVING day_hours > 0
), firsts AS (
    SELECT employee_id, work_date AS first_day FROM days d WHERE NOT EXISTS (
        FROM days e WHERE e.employee_id = d.employee_id AND d.work_date - e.work_date BETWEEN 1 AND 3
    )
)
SELECT d.employee_id, first_day, max(work_date) AS last_day, count(*) AS leave_days,
       sum(day_hours)::DECIMAL(20,2) AS leave_hours
FROM days d ASOF JOIN firsts f ON d.employee_id = f.employee_id AND d.work_date >= f.first_day GROUP BY ALL
"""

_RECENT_SICKNESS = f"""
work_date BETWEEN '2023-07-03' AND '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY employee_id, work_date ORDER BY {latest_first_ordering("leave_records")}) = 1
    AND lower(trim(leave_type, ' ')) = 'sick'
"""

SICK_ABSENCE_FREQUENCY_SQL = f"""
SELECT employee_id, count(*) AS sick_spells, sum(leave_days)::BIGINT AS sick_days,
       sick_spells * sick_spells * sick_days AS bradford_factor
FROM {with_table_filters(LEAVE_SPELLS_SQL, {"leave_records": _RECENT_SICKNESS})} GROUP BY employee_id
"""

_KIND_TOTALS = ", ".join(
    total(
        f"CASE kind WHEN '{kind}' THEN leave_hours::DECIMAL(10,2) END", "DECIMAL(20,2)"
    )
    + f" AS {kind}_hours"
    for kind in (*LEAVE_KINDS, "other")
)

LEAVE_HOURS_BY_TYPE_SQL = f"""
SELECT employee_id, year(work_date)::INTEGER AS leave_year, {_KIND_TOTALS}
FROM (
    SELECT *, lower(trim(leave_type, ' ')) AS typed,
           CASE WHEN typed IN {LEAVE_KINDS} THEN typed ELSE 'other' END AS kind
    FROM {current("leave_records", "employee_id, work_date")}
) WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
"""
