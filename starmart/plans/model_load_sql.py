"""DuckDB reference queries for the jobs in ``model_load``, given the HR team's mapping sheet."""

from starmart.plans.load_runs_sql import TARGETS, summary
from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    current,
    hash_key_sql,
    parse_date_sql,
    job_asof_sql,
)

# Valid targets in the mapping sheet. Each query selects its key as the first column.
_SHEET_TARGETS = {
    **{name: TARGETS[name] for name in ("dim_department", "dim_job", "dim_location")},
    "dim_person": f"""
        SELECT {hash_key_sql("employee_id")} AS employee_hk, trim(first_name, ' ') AS first_name,
               trim(last_name, ' ') AS last_name, upper(gender) AS gender, {parse_date_sql("birth_date")} AS birth_date
        FROM {current("employee_personal", "employee_id")}""",
    "dim_contact": f"""
        SELECT {hash_key_sql("employee_id")} AS employee_hk, lower(email) AS email
        FROM {current("employee_contact", "employee_id")}""",
    "fact_leave": f"""
        SELECT leave_id, work_date AS leave_date, {job_asof_sql("l.employee_id", "l.work_date")} AS job_id,
               leave_hours::DECIMAL(10,2) AS leave_hours
        FROM {current("leave_records", "leave_id")} l""",
    "fact_pay": f"SELECT payroll_id, gross_pay, tax_amount FROM {CURRENT_PAYMENTS}",
}

MODEL_DRIVEN_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS target_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query}) t(row_key))
    UNPIVOT INCLUDE NULLS (cell_text FOR target_column IN (COLUMNS(* EXCLUDE (row_key))))"""
    for name, query in _SHEET_TARGETS.items()
)

MODEL_DRIVEN_WAREHOUSE_SQL = summary({**_SHEET_TARGETS, **TARGETS})
