"""Source tables keyed by unqualified name, with validation of required tables and columns."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from starmart.functions.dates import start_of_day
from starmart.operators.dedup import RECORDED_AT
from starmart.sources.schemas import SOURCE_SCHEMAS


class SourceError(ValueError):
    """Raised when a required source table or column is missing, or when names collide."""


class Sources(dict[str, DataFrame]):
    """Available source tables, keyed by unqualified name."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        super().__init__(tables)
        self.spark = spark

    def required(self, name: str, *columns: str) -> DataFrame:
        """Return the full table, raising :class:`SourceError` if it or any of ``columns`` is missing."""
        if name not in self:
            raise SourceError(f"the required source {name} is absent")
        if missing := [
            column for column in columns if column not in self[name].columns
        ]:
            raise SourceError(f"source {name} lacks the column {', '.join(missing)}")
        return self[name]

    def optional(self, name: str, *columns: str) -> DataFrame:
        """Like :meth:`required`, but return an empty DataFrame with the expected schema if the table is missing."""
        if name in self:
            return self.required(name, *columns)
        return empty_table(self.spark, SOURCE_SCHEMAS[name])

    def recorded_before(self, cutoff_date: date) -> "Sources":
        """Return a snapshot of the sources as of the start of ``cutoff_date``."""
        return Sources(
            self.spark,
            {name: recorded_before(df, cutoff_date) for name, df in self.items()},
        )


def recorded_before(df: DataFrame, cutoff_date: date) -> DataFrame:
    return df.filter(col(RECORDED_AT) < start_of_day(cutoff_date))


def recorded_since(df: DataFrame, cutoff_date: date) -> DataFrame:
    return df.filter(col(RECORDED_AT) >= start_of_day(cutoff_date))


def with_missing_columns(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Add a typed null column for each field in ``schema_ddl`` that is missing from ``df``."""
    missing_fields = [
        field
        for field in StructType.fromDDL(schema_ddl)
        if field.name not in df.columns
    ]
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    )


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return with_missing_columns(spark.range(0).limit(0).select(), schema_ddl)


def lower_case_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Convert column names to lower case, raising :class:`SourceError` if any then collide."""
    lower_names = [name.lower() for name in df.columns]
    if duplicates := sorted(
        {name for name in lower_names if lower_names.count(name) > 1}
    ):
        raise SourceError(
            f"source {table_name} has several columns named {', '.join(duplicates)}"
        )
    return df if lower_names == df.columns else df.toDF(*lower_names)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_tables`, but prepend a ``label_col`` column containing each table's name."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table in a single query."""
    count_expr = count("*").alias("row_count")
    return union_with_labels(
        "table_name", {name: df.agg(count_expr) for name, df in tables.items()}
    )
