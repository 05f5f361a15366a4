"""DuckDB SQL for the expected output of the ``intake`` jobs."""

from starmart.warehouse.records_sql import parse_decimal_sql

_LINES = r"(SELECT * REPLACE (regexp_replace(line_text, '\r\n?|\n', ' ', 'g') AS line_text) FROM timesheet_lines)"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'


def _field_sql(name: str) -> str:
    return f"CASE WHEN flaw IS NULL THEN nullif(l.fields[list_position(names, '{name}')], '') END AS {name}"


_ENTRIES = f"""(
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
    FROM {_LINES}
), headers AS (
    SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names FROM split WHERE line_no = 1
)
SELECT file_name, line_no,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN (len(fields) = len(names)) IS NOT TRUE THEN 'malformed' END AS flaw,
       {_field_sql("employee_id")}, {_field_sql("work_date")}, {_field_sql("hours_worked")}, {_field_sql("note")}
FROM split l LEFT JOIN headers USING (file_name) WHERE line_no > 1
)"""

TIMESHEET_TEXT_SCAN_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       sum(length(line_text))::BIGINT AS char_count, max(length(line_text))::INTEGER AS longest_line
FROM {_LINES} GROUP BY ALL
"""

TIMESHEET_CSV_READ_SQL = (
    f"SELECT * EXCLUDE (line_no, flaw) FROM {_ENTRIES} WHERE flaw IS NULL"
)

TIMESHEET_VALIDATED_LOAD_SQL = rf"""
SELECT * EXCLUDE (flaw), coalesce(flaw, CASE
    WHEN employee_id IS NULL THEN 'bad_id' WHEN work_date IS NULL THEN 'bad_date'
    WHEN hours_worked IS NULL THEN 'bad_hours'
    WHEN employee_id IN (SELECT employee_id FROM employees) THEN 'ok' ELSE 'unknown_employee' END) AS verdict
FROM (
    SELECT file_name, line_no, flaw, TRY_CAST(regexp_extract(employee_id, '^ *(\d+) *$', 1) AS BIGINT) AS employee_id,
           CASE WHEN trim(work_date, ' ') NOT LIKE '0000%'
                THEN TRY_CAST(regexp_extract(work_date, '^ *(\d\d\d\d-\d\d-\d\d)([ T]|$)', 1) AS DATE) END AS work_date,
           {parse_decimal_sql("hours_worked", "DECIMAL(10,2)")} AS hours_worked
    FROM {_ENTRIES}
)
"""
