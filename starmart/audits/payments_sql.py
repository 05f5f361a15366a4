"""DuckDB SQL equivalents of the jobs in ``payments``."""

from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    REGULAR_PAYMENTS,
    CURRENT_EMPLOYEES,
    hash_key_sql,
    latest_first_ordering,
)

PAYMENTS_OUTSIDE_EMPLOYMENT_SQL = f"""
SELECT payroll_id, p.employee_id, pay_date, gross_pay,
       CASE WHEN e.employee_id IS NULL THEN 'unknown_employee' WHEN pay_date < hire_date THEN 'before_hire'
            WHEN pay_date > termination_date + 31 THEN 'after_leaving' END AS finding
FROM {CURRENT_PAYMENTS} p LEFT JOIN {CURRENT_EMPLOYEES} e ON p.employee_id = e.employee_id WHERE finding IS NOT NULL
"""

PAYROLL_OUTLIERS_SQL = f"""
SELECT payroll_id, employee_id, gross_pay, usual_pay
FROM {REGULAR_PAYMENTS} JOIN (
    SELECT employee_id, list(gross_pay ORDER BY gross_pay)[(count(*) + 1) // 2] AS usual_pay
    FROM {REGULAR_PAYMENTS} GROUP BY ALL HAVING count(*) >= 5
) USING (employee_id) WHERE gross_pay > 3 * usual_pay
"""

PAYROLL_AUDIT_SAMPLE_SQL = f"""
SELECT payroll_id, department_id, gross_pay, count(*) OVER (PARTITION BY department_id) AS stratum_size
FROM {CURRENT_PAYMENTS} LEFT JOIN {CURRENT_EMPLOYEES} USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY {hash_key_sql("payroll_id")}) <= 25
"""

PAYROLL_CORRECTIONS_SQL = f"""
SELECT payroll_id, c.employee_id, f.gross_pay::DECIMAL(12,2) AS first_gross, c.gross_pay AS current_gross,
       f.tax_amount::DECIMAL(12,2) AS first_tax, c.tax_amount AS current_tax,
       (c.recorded_at::DATE - f.recorded_at::DATE)::INTEGER AS days_later
FROM {CURRENT_PAYMENTS} c JOIN (
    FROM payroll_transactions
    QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY recorded_at, {latest_first_ordering("payroll_transactions")}) = 1
) f USING (payroll_id)
WHERE first_gross IS DISTINCT FROM current_gross OR first_tax IS DISTINCT FROM current_tax
"""
