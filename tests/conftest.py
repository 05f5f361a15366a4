import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart.session import build_session, session_settings
from starmart.storage.table import Database
from tests.awkward_extracts import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_extracts(
        tmp_path_factory.mktemp("awkward"), Path(small_dir, "data_model.parquet")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_extracts(
        tmp_path_factory.mktemp("empty"),
        Path(small_dir, "data_model.parquet"),
        empty=True,
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so small inputs get the same query plans as large ones."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark, "test")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and rows. Values are cast from strings, so dates and decimals can be text."""

    def create_df(columns: str, rows: list[tuple]) -> DataFrame:
        fields = StructType.fromDDL(columns).fields
        string_columns = {
            f"c{i}": pa.array(
                [None if row[i] is None else str(row[i]) for row in rows], pa.string()
            )
            for i in range(len(fields))
        }
        typed_columns = (
            col(f"c{i}").cast(field.dataType).alias(field.name)
            for i, field in enumerate(fields)
        )
        return spark.createDataFrame(pa.table(string_columns)).select(*typed_columns)

    return create_df
