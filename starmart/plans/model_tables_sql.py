"""DuckDB reference queries for the targets that the HR team's model tables define outside the star schema."""

from starmart.warehouse.records_sql import CURRENT_PAYMENTS, CURRENT_EMPLOYEES, current

ASSIGNMENT_LOG_SQL = f"""
SELECT employee_id, coalesce(trim(department_name, ' '), 'None, or unknown') AS department_name,
       coalesce(lower(employment_type), 'other') AS employment_type
FROM {CURRENT_EMPLOYEES} LEFT JOIN {current("departments", "department_id")} USING (department_id)
"""

PAY_COSTING_SQL = f"""
SELECT p.payroll_id,
       coalesce((
           SELECT upper(cost_centre) FROM cost_centre_history
           WHERE unit_id = e.department_id AND valid_from <= p.pay_date AND coalesce(valid_to >= p.pay_date, true)
           ORDER BY valid_from DESC, valid_to DESC NULLS FIRST, cost_centre DESC NULLS LAST LIMIT 1
       ), 'unassigned') AS cost_centre,
       (SELECT max(start_date) FROM job_history h WHERE h.employee_id = p.employee_id AND start_date <= p.pay_date)
           AS job_since,
       coalesce(p.net_pay, 0)::DECIMAL(12,2) AS booked_net
FROM {CURRENT_PAYMENTS} p LEFT JOIN {CURRENT_EMPLOYEES} e ON e.employee_id = p.employee_id
"""
