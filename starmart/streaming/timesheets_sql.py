"""DuckDB SQL for the expected receipts of the ``timesheets`` job once all files are processed."""

from starmart.timesheets.intake_sql import TIMESHEET_VALIDATED_LOAD_SQL
from starmart.warehouse.records_sql import total

TIMESHEET_RECEIPTS_SQL = f"""
SELECT file_name, count(*) FILTER (verdict = 'ok') AS ok_lines, count(*) FILTER (verdict <> 'ok') AS rejected_lines,
       {total("CASE verdict WHEN 'ok' THEN hours_worked END", "DECIMAL(20,2)")} AS ok_hours
FROM (SELECT DISTINCT file_name FROM timesheet_lines) LEFT JOIN ({TIMESHEET_VALIDATED_LOAD_SQL}) USING (file_name)
GROUP BY ALL
"""
