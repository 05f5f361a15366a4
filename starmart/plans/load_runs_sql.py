"""DuckDB SQL equivalents of the jobs in ``load_runs``."""

from starmart.config import standard_targets
from starmart.sources.schemas import SOURCE_NAMES, column_types
from starmart.warehouse import table_loads_sql
from starmart.warehouse.incremental_sql import union_with_precedence
from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    CURRENT_EMPLOYEES,
    with_table_filters,
    with_initial_load_filter,
    hash_key_sql,
    with_lookback_filter,
)

TARGETS = {
    "dim_employee": table_loads_sql.DIM_EMPLOYEE_SQL,
    "dim_department": table_loads_sql.DIM_DEPARTMENT_SQL,
    "dim_job": table_loads_sql.DIM_JOB_SQL,
    "dim_location": table_loads_sql.DIM_LOCATION_SQL,
    "dim_date": table_loads_sql.DIM_DATE_SQL,
    "fact_employee_work": table_loads_sql.FACT_EMPLOYEE_WORK_SQL,
    "fact_payroll": table_loads_sql.FACT_PAYROLL_SQL,
}


def summary(targets: dict[str, str]) -> str:
    """Build SQL that computes control totals for each named query."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS target_table, count(*) AS row_count,
               coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
               sum(hours_worked)::DECIMAL(20,2) AS hours_worked, sum(leave_hours)::DECIMAL(20,2) AS leave_hours,
               sum(net_pay)::DECIMAL(22,2) AS net_pay
        FROM (
            SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM ({query})
            UNION ALL BY NAME SELECT 0.0 AS hours_worked, 0.0 AS leave_hours, 0.0 AS net_pay WHERE false
        )""" for name, query in targets.items())


def _after_two_runs_sql(name: str) -> str:
    run_queries = [
        with_initial_load_filter(TARGETS[name]),
        with_lookback_filter(TARGETS[name]),
    ]
    preferred_sql, fallback_sql = (
        run_queries if name.startswith("fact") else reversed(run_queries)
    )
    return union_with_precedence(
        preferred_sql, fallback_sql, ", ".join(standard_targets()[name].keys)
    )


WAREHOUSE_FULL_LOAD_SQL = summary(TARGETS)

WAREHOUSE_SCHEDULED_LOAD_SQL = f"""
SELECT n.*, n.row_count - o.row_count AS rows_added
FROM ({summary({name: _after_two_runs_sql(name) for name in TARGETS})}) n
JOIN {with_initial_load_filter(WAREHOUSE_FULL_LOAD_SQL)} o USING (target_table)
"""

WAREHOUSE_RESTART_SQL = f"""
SELECT *, CASE target_table WHEN 'fact_payroll' THEN 0 ELSE row_count END AS rows_at_stop
FROM ({WAREHOUSE_FULL_LOAD_SQL})
"""

_ABSENT = {
    name: "false" for name in SOURCE_NAMES if name not in ("employees", "attendance")
}

WAREHOUSE_MISSING_SOURCES_SQL = f"""
SELECT *, target_table IN ('dim_employee', 'dim_date', 'fact_employee_work') AS was_loaded
FROM {with_table_filters(WAREHOUSE_FULL_LOAD_SQL, _ABSENT)}
"""

SOURCE_SET_LOAD_SQL = with_lookback_filter(
    " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, '{','.join(column_types(name))}' AS column_names, count(*) AS row_count "
        f"FROM {name}"
        for name in SOURCE_NAMES
    )
)

_EXPIRED = (
    f"SELECT employee_id FROM {CURRENT_EMPLOYEES} WHERE termination_date < '2024-01-01'"
)
_EXPIRED_KEYS = f"SELECT {hash_key_sql('employee_id')} AS employee_hk FROM ({_EXPIRED})"
_PURGED = {
    "dim_employee": f"({_EXPIRED_KEYS}) USING (employee_hk)",
    "fact_employee_work": f"({_EXPIRED_KEYS}) USING (employee_hk)",
    "fact_payroll": f"(FROM {CURRENT_PAYMENTS} WHERE employee_id IN ({_EXPIRED})) USING (payroll_id)",
}

PURGED_WAREHOUSE_SQL = f"""
SELECT n.*, o.row_count - n.row_count AS rows_purged
FROM ({summary(TARGETS | {name: f"FROM ({TARGETS[name]}) ANTI JOIN {clause}" for name, clause in _PURGED.items()})}) n
JOIN ({WAREHOUSE_FULL_LOAD_SQL}) o USING (target_table)
"""
