"""Schemas of the HR source tables. Each update appends a row, timestamped by ``recorded_at``."""

SOURCE_SCHEMAS = {
    "employees": (
        "employee_id BIGINT, department_id BIGINT, location_id BIGINT, manager_id BIGINT, employment_type STRING, "
        "hire_date DATE, termination_date DATE, recorded_at TIMESTAMP_NTZ"
    ),
    "employee_personal": (
        "employee_id BIGINT, first_name STRING, last_name STRING, gender STRING, birth_date STRING, "
        "recorded_at TIMESTAMP_NTZ"
    ),
    "employee_contact": "employee_id BIGINT, email STRING, recorded_at TIMESTAMP_NTZ",
    "departments": (
        "department_id BIGINT, department_name STRING, parent_department_id BIGINT, recorded_at TIMESTAMP_NTZ"
    ),
    "jobs": "job_id BIGINT, job_title STRING, job_summary STRING, recorded_at TIMESTAMP_NTZ",
    "office_locations": "location_id BIGINT, city STRING, recorded_at TIMESTAMP_NTZ",
    "attendance": (
        "attendance_id BIGINT, employee_id BIGINT, work_date DATE, hours_worked DECIMAL(9,3), location_id BIGINT, "
        "note STRING, recorded_at TIMESTAMP_NTZ"
    ),
    "leave_records": (
        "leave_id BIGINT, employee_id BIGINT, work_date DATE, leave_hours DECIMAL(9,3), leave_type STRING, "
        "recorded_at TIMESTAMP_NTZ"
    ),
    "job_history": (
        "employee_id BIGINT, job_id BIGINT, start_date DATE, end_date DATE, annual_salary STRING, "
        "recorded_at TIMESTAMP_NTZ"
    ),
    "payroll_transactions": (
        "payroll_id BIGINT, employee_id BIGINT, pay_date DATE, pay_type STRING, gross_pay DECIMAL(13,4), "
        "tax_amount DECIMAL(13,4), recorded_at TIMESTAMP_NTZ"
    ),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)


def column_types(table_name: str) -> dict[str, str]:
    """Map a source table's column names to their SQL types, in schema order."""
    return dict(column.split() for column in SOURCE_SCHEMAS[table_name].split(", "))
