"""DuckDB reference queries for the jobs in ``payroll``."""

from starmart.warehouse.records_sql import (
    CURRENT_PAYMENTS,
    REGULAR_PAYMENTS,
    CURRENT_EMPLOYEES,
    WORK_DAYS,
    current,
    month_start_sql,
    job_asof_sql,
    total,
)

_MONEY = "DECIMAL(22,2)"

PAYROLL_COST_CUBE_SQL = f"""
SELECT grouping(department_id, location_id, month_start)::INTEGER AS total_mask,
       department_id, location_id, month_start, count(*) AS payment_count,
       {total("gross_pay", _MONEY)} AS gross_pay, {total("tax_amount", _MONEY)} AS tax_amount,
       {total("net_pay", _MONEY)} AS net_pay
FROM (SELECT *, {month_start_sql("pay_date")} AS month_start FROM {CURRENT_PAYMENTS}) LEFT JOIN {CURRENT_EMPLOYEES} USING (employee_id)
GROUP BY CUBE (department_id, location_id, month_start) HAVING payment_count > 0
"""

PAYROLL_YEAR_TO_DATE_SQL = f"""
SELECT payroll_id, employee_id, pay_date, coalesce(sum(gross_pay) OVER so_far, 0)::{_MONEY} AS gross_ytd,
       coalesce(sum(tax_amount) OVER so_far, 0)::{_MONEY} AS tax_ytd,
       coalesce(sum(net_pay) OVER so_far, 0)::{_MONEY} AS net_ytd
FROM {CURRENT_PAYMENTS} WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
WINDOW so_far AS (PARTITION BY employee_id, year(pay_date) ORDER BY pay_date, payroll_id)
"""

LABOUR_COST_PER_HOUR_SQL = f"""
SELECT department_id, {month_start_sql("day")} AS month_start, {total("gross", _MONEY)} AS gross_pay,
       {total("worked", "DECIMAL(20,2)")} AS hours_total,
       CASE WHEN hours_total > 0 THEN gross_pay::DOUBLE / hours_total::DOUBLE END AS cost_per_hour
FROM (
    SELECT employee_id, pay_date AS day, gross_pay AS gross, NULL AS worked FROM {CURRENT_PAYMENTS} WHERE pay_date IS NOT NULL
    UNION ALL SELECT employee_id, work_date, NULL, day_hours FROM {WORK_DAYS}
) LEFT JOIN {CURRENT_EMPLOYEES} USING (employee_id) GROUP BY department_id, month_start
"""

PAYROLL_SITE_ALLOCATION_SQL = f"""
WITH pay AS (
    SELECT employee_id, {month_start_sql("pay_date")} AS month_start, (sum(gross_pay) * 100)::HUGEINT AS cents
    FROM {CURRENT_PAYMENTS} WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL AND gross_pay IS NOT NULL GROUP BY ALL
), sites AS (
    SELECT employee_id, {month_start_sql("work_date")} AS month_start, location_id, (sum(worked) * 1000)::HUGEINT AS weight
    FROM (
        SELECT employee_id, work_date, location_id, max(hours_worked) AS worked
        FROM attendance WHERE location_id IS NOT NULL AND hours_worked > 0 GROUP BY ALL
    ) GROUP BY ALL
), shares AS (
    SELECT *, coalesce(cents * weight // sum(weight) OVER (PARTITION BY employee_id, month_start), 0) AS part
    FROM pay LEFT JOIN sites USING (employee_id, month_start)
)
SELECT employee_id, month_start, location_id, ((part + CASE
    WHEN row_number() OVER (whole ORDER BY weight DESC, location_id) = 1 THEN cents - sum(part) OVER whole ELSE 0
END)::DECIMAL(24,0) * 0.01)::{_MONEY} AS allocated_pay
FROM shares WINDOW whole AS (PARTITION BY employee_id, month_start)
"""

PAY_GAP_BY_JOB_SQL = f"""
SELECT job_id, count(*) FILTER (code = 'F') AS payments_f, count(*) FILTER (code = 'M') AS payments_m,
       median(gross_pay::DOUBLE) FILTER (code = 'F') AS median_f,
       median(gross_pay::DOUBLE) FILTER (code = 'M') AS median_m, median_f / median_m AS pay_ratio
FROM (
    SELECT gross_pay, upper(trim(gender, ' ')) AS code, {job_asof_sql("p.employee_id", "p.pay_date")} AS job_id
    FROM {REGULAR_PAYMENTS} p JOIN {current("employee_personal", "employee_id")} USING (employee_id)
) WHERE code IN ('F', 'M') AND job_id IS NOT NULL GROUP BY job_id
"""

TOP_EARNERS_BY_DEPARTMENT_SQL = f"""
SELECT department_id, year(pay_date)::INTEGER AS pay_year, employee_id, sum(gross_pay)::{_MONEY} AS gross_total,
       (rank() OVER (PARTITION BY department_id, pay_year ORDER BY gross_total DESC))::INTEGER AS pay_rank
FROM {CURRENT_PAYMENTS} JOIN {CURRENT_EMPLOYEES} USING (employee_id) WHERE pay_date IS NOT NULL AND gross_pay IS NOT NULL
GROUP BY department_id, pay_year, employee_id QUALIFY pay_rank <= 10
"""

# Sorted amounts per group, used to check the rank error of approximate percentiles.
SORTED_GROSS_PAY_SQL = f"""
SELECT lower(trim(pay_type, ' ')) AS kind, {month_start_sql("pay_date")} AS month_start, list(gross_pay ORDER BY gross_pay)
FROM {CURRENT_PAYMENTS} WHERE pay_date IS NOT NULL AND gross_pay IS NOT NULL GROUP BY ALL
"""
