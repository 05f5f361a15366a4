"""External Parquet tables in the Spark catalog that can be appended to and rewritten safely.

A rewrite goes to a new version directory, and the catalog location is updated once it is complete. Each table
supports only one writer at a time.
"""

import random
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructType

from starmart.functions.columns import quoted, sql_string_literal
from starmart.functions.keys import hash_key, pending_keys, with_hashed_keys
from starmart.operators.sizing import write_tasks
from starmart.storage import files
from starmart.storage.scratch import shared_folder, unique_name
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.versions import VersionFolders, parse_version_number

# Minimum number of shuffle partitions for a write, so that two large table partitions rarely hash to the same task.
_MIN_WRITE_SLOTS = 512
# Table property holding the version number of the last rewrite registered in the catalog.
_KNOWN_REWRITE = "starmart.rewrite"
# Halves the size of hexadecimal keys, which Snappy doesn't compress.
_CODEC = "zstd"


@dataclass(frozen=True)
class Database:
    """A catalog database and the root directory of its tables."""

    spark: SparkSession
    name: str
    root: str

    @classmethod
    def ensure(
        cls, spark: SparkSession, name: str, root: str | None = None
    ) -> "Database":
        """Create the database if it doesn't exist. ``root`` defaults to the location assigned by the catalog."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name}"
            + (f" LOCATION {sql_string_literal(root)}" if root else "")
        )
        root = root or spark.catalog.getDatabase(name).locationUri
        return cls(spark, name, files.qualify_path(spark, root))

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "warehouse") -> "Database":
        """Create an empty, uniquely named database under the cluster's shared directory."""
        name = unique_name(prefix)
        return cls.ensure(spark, name, f"{shared_folder(spark)}/{name}")

    def execute(self, statement: str) -> None:
        """Run a SQL statement, replacing ``{database}`` and ``{root}`` with this database's name and directory."""
        self.spark.sql(
            statement.replace("{database}", self.name).replace("{root}", self.root)
        )

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{name}")

    def table(self, spec: TableSpec) -> "Table":
        """Open a table, creating it if it doesn't exist. An existing table keeps its schema, partitioning and rows."""
        return Table(self, spec)


class Table:
    """A stored table, registered in the catalog as ``name``.

    A table partitioned by its spec is stored as ``<name>_data``, and ``name`` is a view that exposes the
    declared columns in order. A table partitioned by a ``ddl`` statement is used as declared.
    """

    def __init__(self, database: Database, spec: TableSpec) -> None:
        self.spark = database.spark
        self.name = self._stored_name = f"{database.name}.{spec.name}"
        self.keys = spec.keys
        self._cluster_by = spec.cluster_by
        self._versions = VersionFolders(
            self.spark, f"{database.root}/{spec.name}.versions"
        )

        exists = database.has_table(spec.name)
        if not exists and spec.ddl:
            database.execute(spec.ddl)
            exists = True
        if exists and self.spark.catalog.getTable(self.name).tableType != "VIEW":
            partitioning = self._declared_layout()
        elif partitioning := self._versions.settle_layout(spec.partitioning):
            self._stored_name = f"{self.name}_data"
        if exists:
            self.spark.catalog.refreshTable(self._stored_name)
        else:
            self._create(spec, partitioning)
        self.schema = self.spark.table(self.name).schema
        if partitioning and not partitioning.expression:
            partitioning = replace(
                partitioning,
                data_type=self.schema[partitioning.column].dataType.simpleString(),
            )
        self.partitioning = partitioning
        self._recover()

    @property
    def provider(self) -> str:
        """The table format: 'parquet', unless the table was created externally or by a ``ddl`` statement."""
        return (
            "parquet"
            if self.partitioning
            else self._details.get("Provider", "").lower()
        )

    @property
    def is_rewritable(self) -> bool:
        """Whether relocating is safe. It would break non-Parquet, bucketed or multi-column partitioned tables."""
        return bool(self.partitioning) or (
            self._is_plain_parquet and "# Partition Information" not in self._details
        )

    @property
    def rows_can_move(self) -> bool:
        """Whether an update can move a row to a different partition."""
        partitioning = self.partitioning
        return (
            bool(partitioning)
            and not partitioning.expression
            and partitioning.column not in self.keys
        )

    def partitions(self) -> set[str]:
        """Return the labels of the partitions registered in the catalog."""
        if not self.partitioning:
            return set()
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._stored_name}"
        ).collect()
        return {unquote(row[0].partition("=")[2]) for row in partition_rows}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Stage the result to preserve it across a write."""
        rows = self.spark.table(self._stored_name)
        if not self.partitioning:
            return rows
        if partitions is not None:
            rows = rows.filter(
                replace(self.partitioning, expression=None).among(partitions)
            )
        return rows.select(*map(quoted, self.schema.names))

    def is_empty(self) -> bool:
        """Return whether the table is empty. For a partitioned table, only catalog metadata is checked."""
        return not self.partitions() if self.partitioning else self.read().isEmpty()

    def conform(self, rows: DataFrame, keep_pending: bool = False) -> DataFrame:
        """Conform ``rows`` to the table schema, selecting columns by name and casting to the declared types.

        Pending keys are hashed. With ``keep_pending``, hashing is deferred until the write where possible.
        """
        deferred_keys = [
            name for name in pending_keys(rows) if keep_pending and self._can_wait(name)
        ]
        if hash_exprs := {
            name: hash_key(quoted(name))
            for name in pending_keys(rows)
            if name not in deferred_keys
        }:
            rows = rows.withColumns(hash_exprs)
        casts = {
            f.name: f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS "
            for f in self.schema
        }
        return rows.selectExpr(
            *(
                ("" if name in deferred_keys else cast) + quoted(name)
                for name, cast in casts.items()
            )
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows without checking for existing keys, and return the number written."""
        rows, observation = self._arranged(rows)
        # Use a random attempt ID: Hadoop's committer commits all task output it finds for its attempt,
        # which would otherwise include files left by an earlier append that was killed.
        attempt_option = f"'mapreduce.job.application.attempt.id' = '{random.SystemRandom().randrange(1, 2**31)}'"
        rows.sparkSession.catalog.refreshTable(self._stored_name)
        rows.sparkSession.sql(
            f"INSERT INTO {self._stored_name} WITH ({attempt_option}) BY NAME TABLE {{rows}}",
            rows=rows,
        )
        self.spark.catalog.refreshTable(self._stored_name)
        return observation.get["rows"]

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        retained_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the table, or the given partitions, with ``rows`` and return the number of rows written.

        ``rows`` may read from this table, and must fall within ``partitions``. Unchanged rows can be passed as
        ``retained_df`` instead: they are already colocated, so they are copied without a shuffle.
        """
        version_dir = self.next_folder()
        rows, observation = self._arranged(rows, retained_df)
        if self.partitioning:
            rows.write.partitionBy(self.partitioning.column).parquet(
                version_dir, compression=_CODEC
            )
            written_partitions = set(self._versions.partitions_in(version_dir))
            target_partitions = (
                self.partitions() | written_partitions
                if partitions is None
                else set(partitions)
            )
            if not written_partitions <= target_partitions:
                raise ValueError(
                    f"rows for {self.name} fall outside the partitions being replaced"
                )
            for empty_partition in target_partitions - written_partitions:
                self._versions.mark_emptied(
                    version_dir, self.partitioning.column, empty_partition
                )
        else:
            rows.write.parquet(version_dir, compression=_CODEC)
        self.publish(version_dir)
        return observation.get["rows"]

    def next_folder(self) -> str:
        """Return the directory for the next rewrite. Readers don't see it until it is passed to :meth:`publish`."""
        if not self.is_rewritable:
            raise ValueError(
                f"{self.name} needs unbucketed Parquet and one partition column at most to be rewritten"
            )
        if not self.partitioning:
            self._versions.note_location(self._location)
        return self._versions.unused()

    def publish(self, version_dir: str) -> None:
        """Mark a rewrite as complete and point the catalog at it."""
        self._versions.mark_complete(version_dir)
        self._point_at(version_dir)

    def superseded_folders(self) -> list[str]:
        """Return the directories that the table no longer references, for a retention job to remove."""
        return self._versions.superseded(partitioned=self.partitioning is not None)

    def expire(self, keep: int = 0) -> list[str]:
        """Delete superseded directories created by this process, except the latest ``keep``; return all that remain.

        Queries started before a rewrite still read the old directories, so retain some for concurrent readers.
        """
        return self._versions.expire(
            partitioned=self.partitioning is not None, keep=keep
        )

    def _can_wait(self, key: str) -> bool:
        """Return whether hashing can be deferred: the key is stored as a string and not used for partitioning."""
        partition_expr = (
            (self.partitioning.expression or self.partitioning.column)
            if self.partitioning
            else ""
        )
        is_string = (
            key in self.schema.names and self.schema[key].dataType == StringType()
        )
        return is_string and key.lower() not in partition_expr.lower()

    def _arranged(
        self, rows: DataFrame, retained_df: DataFrame | None = None
    ) -> tuple[DataFrame, Observation]:
        """Repartition and sort rows to write few, evenly sized files; return them with a row count observation."""
        rows = self.conform(rows, keep_pending=retained_df is None)
        if self.partitioning:
            rows = self._dealt_by_folder(
                rows.withColumn(self.partitioning.column, self.partitioning.value)
            )
        else:
            rows = rows.hint("rebalance")
        if retained_df is not None:
            if self.partitioning:
                retained_df = retained_df.withColumn(
                    self.partitioning.column, self.partitioning.value
                )
            rows = rows.unionByName(retained_df)
        if self._cluster_by:
            # A single numeric sort key lets Spark use radix sort.
            rows = rows.sortWithinPartitions(F.hash(self._cluster_by))
        observation = Observation()
        rows = rows.observe(observation, count("*").alias("rows"))
        if self.partitioning and pending_keys(rows):
            # Sort before hashing, or the writer would sort the wider, hashed rows by partition itself.
            rows = rows.sortWithinPartitions(quoted(self.partitioning.column))
        return with_hashed_keys(rows), observation

    def _dealt_by_folder(self, rows: DataFrame) -> DataFrame:
        """Repartition to coalesce small table partitions and split large ones, by row count if known, else by bytes.

        Each task sorts everything it writes, and sizing by bytes can put millions of narrow ID rows in one task.
        """
        if num_tasks := write_tasks(rows):
            keys = [
                name
                for name in rows.columns
                if name in (*self.keys, *pending_keys(rows))
            ]
            return rows.repartitionByRange(
                num_tasks,
                *map(quoted, dict.fromkeys([self.partitioning.column, *keys])),
            )
        num_partitions = max(
            _MIN_WRITE_SLOTS,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return rows.hint("rebalance", num_partitions, self.partitioning.column)

    def _create(self, spec: TableSpec, partitioning: Partitioning | None) -> None:
        if not spec.columns:
            raise ValueError(f"table {self.name} doesn't exist and has no definition")
        self._versions.make_first()
        columns, partition_clause = spec.columns, ""
        if partitioning:
            columns += (
                f", {quoted(partitioning.column)} {partitioning.data_type}"
                if partitioning.expression
                else ""
            )
            partition_clause = f"PARTITIONED BY ({quoted(partitioning.column)})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored_name} ({columns}) "
            f"USING parquet OPTIONS (compression '{_CODEC}') {partition_clause} LOCATION {sql_string_literal(self._versions.first)}"
        )
        if partitioning:
            view_columns = ", ".join(
                map(quoted, StructType.fromDDL(spec.columns).names)
            )
            self.spark.sql(
                f"CREATE VIEW {self.name} AS SELECT {view_columns} FROM {self._stored_name}"
            )

    def _declared_layout(self) -> Partitioning | None:
        """Return the partitioning from the catalog for an unbucketed Parquet table with one partition column."""
        if not self._is_plain_parquet or "# Partition Information" not in self._details:
            return None
        partition_cols = [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        if len(partition_cols) > 1:
            return None
        self._versions.note_location(self._location)
        return Partitioning.by_column(partition_cols[0])

    def _recover(self) -> None:
        """Sync the catalog with storage, after a failure before the catalog update or when the catalog is new."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._stored_name}").collect()
        )
        if unregistered_dirs := self._versions.rewrites(
            after=int(properties.get(_KNOWN_REWRITE, 0))
        ):
            self._point_at(*unregistered_dirs)
        if self.partitioning and (
            appended_partitions := self._versions.partitions_in(self._versions.first)
        ):
            self._add_partitions(appended_partitions, self.partitions())

    def _point_at(self, *version_dirs: str) -> None:
        alter_table = f"ALTER TABLE {self._stored_name}"
        if self.partitioning:
            partition_dirs = self._versions.partitions_in(*version_dirs)
            existing_partitions = self.partitions()
            self._add_partitions(partition_dirs, existing_partitions)
            for label in existing_partitions & partition_dirs.keys():
                self.spark.sql(
                    f"{alter_table} {self._partition(label)} SET LOCATION {sql_string_literal(partition_dirs[label])}"
                )
        else:
            self.spark.sql(
                f"{alter_table} SET LOCATION {sql_string_literal(version_dirs[-1])}"
            )
        self.spark.sql(
            f"{alter_table} SET TBLPROPERTIES ('{_KNOWN_REWRITE}' = '{parse_version_number(version_dirs[-1])}')"
        )

    def _add_partitions(
        self, partition_dirs: dict[str, str], existing_partitions: set[str]
    ) -> None:
        new_partition_specs = (
            f"{self._partition(label)} LOCATION {sql_string_literal(partition_dirs[label])}"
            for label in partition_dirs.keys() - existing_partitions
        )
        if clauses := " ".join(new_partition_specs):
            self.spark.sql(
                f"ALTER TABLE {self._stored_name} ADD IF NOT EXISTS {clauses}"
            )

    def _partition(self, label: str) -> str:
        return f"PARTITION ({quoted(self.partitioning.column)} = {sql_string_literal(label)})"

    @cached_property
    def _details(self) -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._stored_name}"
            ).collect()
        }

    @property
    def _location(self) -> str:
        return files.qualify_path(self.spark, self._details["Location"])

    @property
    def _is_plain_parquet(self) -> bool:
        return (
            self._details.get("Provider", "").lower() == "parquet"
            and "Num Buckets" not in self._details
        )
