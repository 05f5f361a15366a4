"""Helpers for comparing results with expected rows or reference SQL, and for inspecting query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from starmart.session import session_settings
from starmart.storage.table import Table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each extract registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert collect_multiset(actual) == Counter(expected)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows (including duplicates) match the SQL result, within floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual.toArrow(), pa.table(connection.sql(sql)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def data_files(*tables: Table) -> set[Path]:
    """Return the paths of the tables' current data files."""
    return {local_path(uri) for table in tables for uri in table.read().inputFiles()}


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with adaptive query execution disabled."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()
