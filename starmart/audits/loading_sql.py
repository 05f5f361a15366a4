"""DuckDB SQL equivalents of the jobs in ``loading``."""

from starmart.audits.loading import DAILY_FEEDS, WORK_FACT_LINKS
from starmart.config import standard_targets
from starmart.plans.load_runs_sql import TARGETS
from starmart.sources.schemas import SOURCE_NAMES

_WITH_TARGETS = "WITH " + ", ".join(
    f"{name} AS MATERIALIZED ({query})" for name, query in TARGETS.items()
)
_LAYERS = {
    **dict.fromkeys(SOURCE_NAMES, "source"),
    **{name: "fact" if name.startswith("fact") else "dimension" for name in TARGETS},
}

LOAD_ROW_COUNTS_SQL = _WITH_TARGETS + " UNION ALL ".join(
    f" SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name, layer in _LAYERS.items()
)

_KEY_CHECKS = [f"""
    SELECT '{name}' AS target_table, 'repeated key' AS check_name,
           count(*) - count(DISTINCT row({", ".join(spec.keys)})) AS failing_rows
    FROM {name}""" for name, spec in standard_targets().items()]
_LINK_CHECKS = [
    f"""
    SELECT 'fact_employee_work', 'null {column}', count(*) - count({column}) FROM fact_employee_work
    UNION ALL SELECT 'fact_employee_work', 'dangling {column}', count(f.{column})
    FROM fact_employee_work f ANTI JOIN {dimension} d ON f.{column} = d.{key}"""
    for column, (dimension, key) in WORK_FACT_LINKS.items()
]

WAREHOUSE_INTEGRITY_AUDIT_SQL = _WITH_TARGETS + " UNION ALL ".join(
    _KEY_CHECKS + _LINK_CHECKS
)

FEED_VOLUME_ALERTS_SQL = " UNION ALL ".join(
    f"""(
    WITH days AS (
        SELECT entry_date, count(recorded_at) AS row_count
        FROM (
            SELECT unnest(generate_series(
                min(recorded_at)::DATE, greatest(max(recorded_at)::DATE, DATE '2024-06-30'), INTERVAL 1 DAY))::DATE
            FROM {feed}
        ) t(entry_date) LEFT JOIN {feed} ON recorded_at::DATE = entry_date GROUP BY ALL
    )
    SELECT '{feed}' AS source_table, d.entry_date, d.row_count, median(e.row_count) AS usual_rows
    FROM days d JOIN days e ON d.entry_date - e.entry_date IN (7, 14, 21, 28) GROUP BY d.entry_date, d.row_count
    HAVING count(*) = 4 AND greatest(d.row_count, usual_rows) >= 10
       AND (d.row_count > 2 * usual_rows OR 2 * d.row_count < usual_rows))"""
    for feed in DAILY_FEEDS
)
