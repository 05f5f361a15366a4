"""DuckDB SQL equivalents of the jobs in ``table_loads``."""

from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    WORK_DAYS,
    initcap_sql,
    current,
    date_key_sql,
    hash_key_sql,
    parse_date_sql,
    month_start_sql,
    latest_first_ordering,
    job_asof_sql,
    total,
)

CLEANED_DETAILS = f"""trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, upper(gender) AS gender,
    {parse_date_sql("birth_date")} AS birth_date, lower(email) AS email"""


def foreign_key_sql(key_column: str, table: str) -> str:
    return f"CASE WHEN {key_column} IN (SELECT {key_column} FROM {table}) THEN {hash_key_sql(key_column)} END"


DIM_EMPLOYEE_SQL = f"""
SELECT {hash_key_sql("employee_id")} AS employee_hk, employee_id, {CLEANED_DETAILS}
FROM (SELECT DISTINCT employee_id FROM employees)
LEFT JOIN {current("employee_personal", "employee_id")} USING (employee_id)
LEFT JOIN {current("employee_contact", "employee_id")} USING (employee_id)
"""

DIM_DEPARTMENT_SQL = f"""
SELECT {hash_key_sql("department_id")} AS department_hk, trim(department_name, ' ') AS department_name
FROM {current("departments", "department_id")}
"""

DIM_JOB_SQL = f"""
SELECT {hash_key_sql("job_id")} AS job_hk, trim(job_title, ' ') AS job_title FROM {current("jobs", "job_id")}
"""

DIM_LOCATION_SQL = f"""
SELECT {hash_key_sql("location_id")} AS location_hk, {initcap_sql("city")} AS city
FROM {current("office_locations", "location_id")}
"""

DIM_DATE_SQL = f"SELECT DISTINCT {date_key_sql('work_date')} AS date_key, work_date AS date_value FROM attendance"

FACT_EMPLOYEE_WORK_SQL = f"""
FROM (
    SELECT work_date, {foreign_key_sql("employee_id", "employees")} AS employee_hk, {foreign_key_sql("job_id", "jobs")} AS job_hk,
           hours_worked::DECIMAL(10,2) AS hours_worked, coalesce(leave_hours, 0)::DECIMAL(10,2) AS leave_hours
    FROM (SELECT a.*, {job_asof_sql("a.employee_id", "a.work_date")} AS job_id FROM attendance a)
    LEFT JOIN leave_records USING (employee_id, work_date)
)
QUALIFY row_number() OVER (
    PARTITION BY employee_hk, work_date
    ORDER BY job_hk DESC NULLS LAST, hours_worked DESC NULLS LAST, leave_hours DESC
) = 1
"""

FACT_PAYROLL_SQL = f"""
SELECT {hash_key_sql("payroll_id")} AS payroll_fact_hk, payroll_id, gross_pay, tax_amount, net_pay FROM {CURRENT_PAYMENTS}
"""

FACT_PAYROLL_STAR_SQL = f"""
SELECT payroll_id, {date_key_sql("pay_date")} AS date_key,
       {foreign_key_sql("employee_id", "employees")} AS employee_hk, {foreign_key_sql("job_id", "jobs")} AS job_hk,
       {foreign_key_sql("department_id", "departments")} AS department_hk,
       {foreign_key_sql("location_id", "office_locations")} AS location_hk, net_pay
FROM (SELECT p.*, {job_asof_sql("p.employee_id", "p.pay_date")} AS job_id FROM {CURRENT_PAYMENTS} p) p
LEFT JOIN LATERAL (
    SELECT department_id, location_id FROM employees e
    WHERE e.employee_id = p.employee_id AND e.recorded_at < p.pay_date + 1
    ORDER BY {latest_first_ordering("employees")} LIMIT 1
) ON true
"""

FACT_EMPLOYEE_MONTH_SQL = f"""
SELECT {hash_key_sql("employee_id")} AS employee_hk, {month_start_sql("work_date")} AS month_start, count(day_hours) AS work_days,
       {total("day_hours", "DECIMAL(20,2)")} AS hours_worked, {total("taken", "DECIMAL(20,2)")} AS leave_hours,
       {total("paid", "DECIMAL(22,2)")} AS gross_pay
FROM (
    FROM {WORK_DAYS}
    UNION ALL BY NAME
    SELECT employee_id, work_date, max(leave_hours)::DECIMAL(10,2) AS taken FROM leave_records GROUP BY ALL
    UNION ALL BY NAME SELECT employee_id, pay_date AS work_date, gross_pay AS paid FROM {CURRENT_PAYMENTS}
) WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL
"""
