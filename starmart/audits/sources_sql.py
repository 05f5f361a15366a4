"""DuckDB SQL equivalents of the jobs in ``sources``."""

from starmart.audits.sources import (
    METADATA_COLUMNS,
    LARGE_SOURCES,
    NATURAL_KEYS,
    REFERENCES,
)
from starmart.sources.schemas import SOURCE_NAMES, column_types


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    padded_count, max_length = "NULL", "NULL"
    if data_type == "STRING":
        padded_count = f"count(*) FILTER ({column} <> trim({column}, ' '))"
        max_length = f"max(length({column}))"
    return f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           ({padded_count})::BIGINT AS padded_count, ({max_length})::INTEGER AS max_length
    FROM {table}"""


def _duplicate_keys_sql(table: str) -> str:
    compared_columns = ", ".join(
        name for name in column_types(table) if name not in METADATA_COLUMNS
    )
    return f"""
    SELECT '{table}' AS source_table, (SELECT count(*) FROM {table}) AS row_count,
           coalesce(sum(copies), 0)::BIGINT AS repeated_rows, count(*) AS key_count,
           count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(n), 0) AS largest_key_rows
    FROM (
        SELECT count(*) AS n, n - count(DISTINCT t) AS copies, count(DISTINCT row({compared_columns})) AS variants
        FROM {table} t GROUP BY {", ".join(NATURAL_KEYS[table])}
    )"""


def _orphan_references_sql(table: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(id) AS null_rows, count(id) FILTER (orphan) AS orphan_rows,
           count(DISTINCT id) FILTER (orphan) AS orphan_ids
    FROM (SELECT {column} AS id, id NOT IN (SELECT {NATURAL_KEYS[parent][0]} FROM {parent}) AS orphan FROM {table})"""


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, *column)
    for table in SOURCE_NAMES
    for column in column_types(table).items()
)

DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(map(_duplicate_keys_sql, SOURCE_NAMES))

ORPHAN_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    _orphan_references_sql(*foreign_key, parent)
    for parent, group in REFERENCES.items()
    for foreign_key in group
)

DOMINANT_EMPLOYEE_IDS_SQL = " UNION ALL ".join(
    f"""(
    SELECT '{table}' AS source_table, employee_id, count(*) AS row_estimate,
           (sum(count(*)) OVER ())::BIGINT AS table_rows
    FROM {table} WHERE employee_id IS NOT NULL GROUP BY employee_id QUALIFY row_estimate * 100 >= table_rows)"""
    for table in LARGE_SOURCES
)
