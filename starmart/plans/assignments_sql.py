"""DuckDB SQL equivalent of the job in ``assignments``."""

from starmart.warehouse.incremental_sql import union_with_precedence
from starmart.warehouse.records_sql import (
    CURRENT_EMPLOYEES,
    with_table_filters,
    with_initial_load_filter,
    hash_key_sql,
)

_ASSIGNMENTS = f"""
SELECT {hash_key_sql("employee_id")} AS employee_hk, employee_id, location_id, manager_id, department_id FROM {CURRENT_EMPLOYEES}
"""
_BATCH = with_table_filters(_ASSIGNMENTS, {"employees": "recorded_at >= '2024-06-01'"})

UPSERTED_ASSIGNMENTS_SQL = f"""
SELECT n.*, CASE WHEN o.employee_id IS NULL THEN 'inserted'
                 WHEN n.department_id IS DISTINCT FROM o.department_id THEN 'moved'
                 WHEN n IS DISTINCT FROM o THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM ({union_with_precedence(_BATCH, with_initial_load_filter(_ASSIGNMENTS), "employee_hk")}) n
LEFT JOIN {with_initial_load_filter(_ASSIGNMENTS)} o ON n.employee_id = o.employee_id
"""
