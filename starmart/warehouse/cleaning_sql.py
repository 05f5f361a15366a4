"""DuckDB SQL for the expected output of the ``cleaning`` jobs."""

from starmart.warehouse.records_sql import (
    date_key_sql,
    parse_decimal_sql,
    parse_date_sql,
)

STANDARDIZE_PERSONAL_FIELDS_SQL = f"""
SELECT employee_id, upper(trim(gender, ' ')) AS gender_code, lower(trim(first_name, ' ')) AS first_name_lower,
       lower(trim(last_name, ' ')) AS last_name_lower, {date_key_sql(parse_date_sql("birth_date"))} AS birth_key
FROM employee_personal
"""

COMPOSITE_HASH_KEY_SQL = """
SELECT *, sha256(array_to_string(list_transform(
    [employee_id::VARCHAR, work_date::VARCHAR, leave_type],
    lambda v: coalesce(length(v) || ':' || v, '-')), '')) AS leave_hk
FROM (SELECT employee_id, work_date, leave_type, count(*) AS row_count FROM leave_records GROUP BY ALL)
"""

SALARY_SAFE_CAST_SQL = f"""
SELECT employee_id, start_date, annual_salary, {parse_decimal_sql("annual_salary", "DECIMAL(12,2)")} AS salary,
       coalesce(salary, 0)::DECIMAL(12,2) AS salary_or_zero, annual_salary IS NOT NULL AND salary IS NULL AS is_rejected
FROM job_history
"""
