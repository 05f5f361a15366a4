"""Table and partitioning specifications."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starmart.functions.columns import quoted, sql_string_literal

# Spark's partition name for null values.
NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column: either a table column or a SQL ``expression`` determined by the row's key.

    A partition is identified by its *label*, the partition value as a string.
    """

    column: str
    expression: str | None = None
    data_type: str = "int"

    @classmethod
    def by_column(cls, column: str) -> "Partitioning":
        """Partition by column value, so that any filter on the column enables partition pruning."""
        return cls(column)

    @classmethod
    def by_month(cls, date_col: str) -> "Partitioning":
        """Partition by month, e.g. 202402. Nulls go to partition 0."""
        return cls(
            "month_no", f"coalesce(year({date_col}) * 100 + month({date_col}), 0)"
        )

    @classmethod
    def by_day(cls, timestamp_col: str) -> "Partitioning":
        """Partition by day, e.g. 20240229. Nulls go to partition 0."""
        return cls(
            "day_no",
            f"coalesce(year({timestamp_col}) * 10000 + month({timestamp_col}) * 100 + day({timestamp_col}), 0)",
        )

    @classmethod
    def by_id_block(
        cls, id_col: str, block_size: int = 1 << 17, num_partitions: int = 4096
    ) -> "Partitioning":
        """Partition by blocks of consecutive IDs, so that a batch of recent IDs touches few partitions."""
        return cls(
            "id_block",
            f"coalesce(pmod({id_col} DIV {block_size}, {num_partitions}), 0)",
        )

    @property
    def value(self) -> Column:
        return expr(self._value_sql)

    @property
    def label(self) -> Column:
        return expr(
            f"coalesce(nullif(CAST({self._value_sql} AS STRING), ''), '{NULL_PARTITION_LABEL}')"
        )

    def among(self, labels: Collection[str]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        values = [
            f"CAST({sql_string_literal(label)} AS {self.data_type})"
            for label in labels
            if label != NULL_PARTITION_LABEL
        ]
        predicates = [f"{self._value_sql} IN ({', '.join(values)})"] * bool(values)
        predicates += [f"{self._value_sql} IS NULL"] * (NULL_PARTITION_LABEL in labels)
        return expr(" OR ".join(predicates) or "false")

    @property
    def _value_sql(self) -> str:
        return f"CAST({self.expression or quoted(self.column)} AS {self.data_type})"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, key and definition, given as either ``columns`` or a ``ddl`` statement.

    Rows with the same ``cluster_by`` value are written contiguously, so that repeated hash keys
    compress well.
    """

    name: str
    columns: str | None = None
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    cluster_by: str | None = None
    ddl: str | None = None
