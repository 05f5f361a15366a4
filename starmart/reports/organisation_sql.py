"""DuckDB reference queries for the jobs in ``organisation``."""

from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    CURRENT_EMPLOYEES,
    WORK_DAYS,
    current,
    total,
)

REPORTING_LINES_SQL = f"""
WITH RECURSIVE staff AS {CURRENT_EMPLOYEES}, lines AS (
    SELECT employee_id, CASE WHEN manager_id IS NULL THEN 'rooted' ELSE 'broken' END AS state,
           employee_id AS top_id, 0 AS line_depth
    FROM staff WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM staff)
    UNION ALL
    SELECT s.employee_id, state, top_id, line_depth + 1 FROM staff s JOIN lines l ON s.manager_id = l.employee_id
)
SELECT employee_id, coalesce(state, 'loop') AS line_state, top_id, line_depth
FROM staff LEFT JOIN lines USING (employee_id)
"""

MANAGER_TEAM_HOURS_SQL = f"""
WITH RECURSIVE staff AS {CURRENT_EMPLOYEES}, teams AS (
    SELECT employee_id AS head, employee_id FROM staff
    UNION SELECT head, s.employee_id FROM staff s JOIN teams t ON s.manager_id = t.employee_id
)
SELECT head AS manager_id, count(*) FILTER (staff.manager_id = head) AS direct_reports, count(*) AS team_size,
       {total("worked", "DECIMAL(20,2)")} AS team_hours
FROM teams JOIN staff USING (employee_id)
LEFT JOIN (SELECT employee_id, sum(day_hours) AS worked FROM {WORK_DAYS} GROUP BY ALL) USING (employee_id)
WHERE employee_id <> head GROUP BY head
"""

DEPARTMENT_TREE_PAYROLL_SQL = f"""
WITH RECURSIVE units AS {current("departments", "department_id")}, subtrees AS (
    SELECT department_id AS head, department_id FROM units
    UNION SELECT head, u.department_id FROM units u JOIN subtrees s ON u.parent_department_id = s.department_id
)
SELECT head AS department_id, count(*) AS unit_count,
       {total("CASE WHEN subtrees.department_id = head THEN gross END", "DECIMAL(22,2)")} AS own_gross,
       {total("gross", "DECIMAL(22,2)")} AS tree_gross
FROM subtrees LEFT JOIN (
    SELECT department_id, sum(gross_pay) AS gross FROM {CURRENT_PAYMENTS} JOIN {CURRENT_EMPLOYEES} USING (employee_id) GROUP BY ALL
) USING (department_id) GROUP BY head
"""
