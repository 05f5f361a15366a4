"""DuckDB SQL equivalent of the exact matching in ``identity``."""

from starmart.warehouse.table_loads_sql import DIM_EMPLOYEE_SQL

SAME_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE people AS (
    SELECT employee_id, birth_date, nullif(lower(trim(COLUMNS('name|email'), ' ')), '') FROM ({DIM_EMPLOYEE_SQL})
), mailed AS (
    FROM people WHERE contains(email, '@') QUALIFY count(*) OVER (PARTITION BY email) <= 5
), named AS (
    FROM people QUALIFY count(*) OVER (PARTITION BY first_name, last_name, birth_date) <= 5
), links AS (
    SELECT a.employee_id AS here, b.employee_id AS there FROM mailed a JOIN mailed b USING (email)
    UNION SELECT a.employee_id, b.employee_id FROM named a JOIN named b USING (first_name, last_name, birth_date)
), reach AS (
    SELECT employee_id, employee_id AS other FROM people
    UNION SELECT employee_id, there FROM reach JOIN links ON other = here
)
SELECT employee_id, min(other) AS person_id, count(*) AS id_count FROM reach GROUP BY ALL
"""
