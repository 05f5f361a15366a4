"""DuckDB SQL for the expected output of the ``attendance`` jobs once all input is processed."""

from starmart.warehouse.records_sql import total

SITE_HOURLY_ENTRIES_SQL = f"""
SELECT location_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS entry_count,
       count(*) FILTER (work_date < recorded_at::DATE) AS backdated_count,
       {total("hours_worked", "DECIMAL(19,3)")} AS hours_total
FROM (SELECT DISTINCT * FROM attendance) GROUP BY ALL
"""

LEAVE_ATTENDANCE_MATCH_SQL = """
SELECT employee_id, work_date, max(worked) AS hours_worked, max(taken) AS leave_hours
FROM (SELECT DISTINCT employee_id, work_date, hours_worked::DECIMAL(10,2) AS worked FROM attendance)
JOIN (SELECT DISTINCT employee_id, work_date, leave_hours::DECIMAL(10,2) AS taken FROM leave_records)
USING (employee_id, work_date) WHERE worked > 0 AND taken > 0 GROUP BY ALL
"""

WORK_STREAKS_SQL = """
SELECT employee_id, min(work_date) AS first_day, max(work_date) AS last_day, count(*)::INTEGER AS day_count
FROM (
    SELECT DISTINCT employee_id, work_date,
           work_date - (dense_rank() OVER (PARTITION BY employee_id ORDER BY work_date))::INTEGER AS streak
    FROM attendance WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0
) GROUP BY employee_id, streak HAVING day_count >= 6
"""
