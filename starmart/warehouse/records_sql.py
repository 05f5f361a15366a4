"""DuckDB fragments for the shared definitions in ``records``.

Every ``*_sql`` module states what the jobs beside it return, in the most direct SQL and with no regard
for scale. The tests run both over the same tables and compare.
"""

from starmart.sources.schemas import SOURCE_NAMES, column_types


def latest_first_ordering(table: str) -> str:
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in ["recorded_at", *column_types(table)]
    )


def current(table: str, key: str) -> str:
    """Each key's current row."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {latest_first_ordering(table)}) = 1)"


def hash_key_sql(value: str) -> str:
    return f"sha256(CAST({value} AS VARCHAR))"


def month_start_sql(day: str) -> str:
    return f"CAST(date_trunc('month', {day}) AS DATE)"


def date_key_sql(day: str) -> str:
    return f"CAST(strftime({day}, '%Y%m%d') AS INTEGER)"


def total(value: str, data_type: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS {data_type})"


def parse_date_sql(text: str) -> str:
    bare = rf"regexp_replace({text}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
    day = rf"regexp_extract({bare}, '^[\d-]+') || '-1-1'"
    return rf"""CASE WHEN regexp_full_match({bare}, '(?s)\d{{4}}(-\d\d?(-\d\d?([ T].*)?)?)?')
        AND {bare} NOT LIKE '0000%'
        THEN TRY_CAST(array_to_string(string_split({day}, '-')[1:3], '-') AS DATE) END"""


def parse_decimal_sql(text: str, data_type: str) -> str:
    number = rf"regexp_extract({text}, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)"
    return f"TRY_CAST(TRY_CAST({number} AS DECIMAL(38,20)) AS {data_type})"


def initcap_sql(text: str) -> str:
    words = f"list_transform(string_split({text}, ' '), lambda w: upper(w[1]) || lower(w[2:]))"
    return f"array_to_string({words}, ' ')"


def job_asof_sql(
    employee: str, day: str, column: str = "job_id", history: str = "job_history"
) -> str:
    """A column of the spell that an employee was in on a day."""
    return f"""(SELECT h.{column} FROM {history} h
        WHERE h.employee_id = {employee} AND h.start_date <= {day} AND coalesce(h.end_date >= {day}, true)
        ORDER BY h.start_date DESC, h.end_date DESC NULLS FIRST, h.job_id DESC NULLS LAST LIMIT 1)"""


def with_table_filters(query: str, predicates: dict[str, str]) -> str:
    """A query run with some tables cut down by a predicate each."""
    tables = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE {test})"
        for name, test in predicates.items()
    )
    return f"(WITH {tables} SELECT * FROM ({query}))"


def with_initial_load_filter(query: str) -> str:
    """A query over the rows recorded before the previous run."""
    return with_table_filters(
        query, dict.fromkeys(SOURCE_NAMES, "recorded_at < '2024-06-01'")
    )


def with_lookback_filter(query: str) -> str:
    """A query over the attendance and leave that a recurring load reads."""
    return with_table_filters(
        query,
        {
            "attendance": "work_date >= '2024-05-27'",
            "leave_records": "work_date >= '2024-05-02'",
        },
    )


CURRENT_EMPLOYEES = current("employees", "employee_id")

CURRENT_PAYMENTS = f"""(
    SELECT *, CAST(gross_pay - tax_amount AS DECIMAL(12,2)) AS net_pay
    FROM (SELECT * REPLACE (gross_pay::DECIMAL(12,2) AS gross_pay, tax_amount::DECIMAL(12,2) AS tax_amount)
          FROM {current("payroll_transactions", "payroll_id")}))"""

REGULAR_PAYMENTS = f"(FROM {CURRENT_PAYMENTS} WHERE lower(trim(pay_type, ' ')) = 'regular' AND gross_pay > 0)"

WORK_DAYS = """(
    SELECT employee_id, work_date, CAST(coalesce(max(hours_worked), 0) AS DECIMAL(10,2)) AS day_hours
    FROM attendance WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL)"""

MONTHS = """(
    SELECT m::DATE AS month_start, last_day(m) AS month_end
    FROM range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m))"""
