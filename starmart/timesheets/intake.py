"""Profile, read and load timesheet uploads.

The functions that take a ``landing_dir`` work on the raw uploaded files. The jobs start
from ``timesheet_lines``, the HR system's archive of those files, and restore it to a landing folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, count_if, lit

from starmart.concurrency import run_concurrently
from starmart.functions.text import is_blank
from starmart.operators.salting import measure_skew_if_large
from starmart.sources.extracts import read_extract, read_extracts
from starmart.sources.text_files import (
    number_lines,
    scan_lines,
    with_file_names,
    with_positions,
    write_text_files,
)
from starmart.storage.loads import append_new
from starmart.storage.scratch import Staged, materialize, new_folder, stage
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.timesheets.parsing import (
    FIELDS,
    read_header,
    parse_entries,
    type_entries,
    validate_entries,
    with_headers,
)

_ENTRY_COLUMNS = "file_name STRING, line_no INT, employee_id BIGINT, work_date DATE, hours_worked DECIMAL(10,2)"
_LINE_KEY = ("file_name", "line_no")
ENTRIES = TableSpec(
    "timesheet_entries", _ENTRY_COLUMNS, _LINE_KEY, Partitioning.by_month("work_date")
)
QUARANTINE = TableSpec(
    "timesheet_quarantine",
    f"{_ENTRY_COLUMNS}, verdict STRING, line_text STRING",
    _LINE_KEY,
)

# Placeholder for a header missing from the archive. The unclosed quote keeps it from parsing as a valid header.
_MISSING_HEADER_MARKER = '"header lost'


@dataclass(frozen=True)
class TimesheetTables:
    """The typed table for valid entries and the quarantine table for rejected lines."""

    entries: Table
    quarantine: Table

    @classmethod
    def open(cls, database: Database) -> "TimesheetTables":
        return cls(database.table(ENTRIES), database.table(QUARANTINE))

    def stage_typed(self, lines: DataFrame) -> Staged:
        """Parse lines using their headers and stage them for :meth:`store`, so that parsing runs only once."""
        return stage(
            type_entries(lines),
            lines=count("*"),
            months=collect_set(self.entries.partitioning.label),
        )

    def store(self, typed: Staged, employees: DataFrame) -> DataFrame:
        """Append each line to the entries or quarantine table unless already there; return the validated lines."""
        validated = validate_entries(
            typed.rows,
            employees,
            measure_skew_if_large(typed.rows, "employee_id", typed.metrics["lines"]),
        )
        is_ok = col("verdict") == "ok"
        months = typed.metrics["months"]
        run_concurrently(
            self.entries.spark,
            lambda route: append_new(
                route[0], validated.filter(route[1]), unique=True, partitions=months
            ),
            [(self.entries, is_ok), (self.quarantine, ~is_ok)],
        )
        return validated

    def verdicts(self) -> DataFrame:
        """Return every stored line with its typed values and ``verdict``."""
        accepted = self.entries.read().withColumn("verdict", lit("ok"))
        return accepted.unionByName(self.quarantine.read().drop("line_text"))


def profile_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each file's line, blank line and character counts and maximum line length, without parsing it."""
    length = F.length("line_text")
    path_stats = (
        scan_lines(spark.read, landing_dir)
        .groupBy("path")
        .agg(
            count("*").alias("line_count"),
            count_if(is_blank("line_text")).alias("blank_lines"),
            F.sum(length).alias("char_count"),
            F.max(length).alias("longest_line"),
        )
    )
    totals = (
        F.sum(name).alias(name) for name in ("line_count", "blank_lines", "char_count")
    )
    max_length = F.max("longest_line").alias("longest_line")
    return (
        with_file_names(path_stats, landing_dir)
        .groupBy("file_name")
        .agg(*totals, max_length)
    )


def read_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all CSV files in a folder as numbered lines, each with its file's ``header``."""
    return number_lines(
        materialize(with_positions(scan_lines(spark.read, landing_dir))),
        landing_dir,
        read_header,
    )


def restore_uploads(archive: DataFrame, landing_dir: str) -> None:
    """Write archived uploads as CSV files. Missing headers get a placeholder so no entry is read as a header."""
    lines = archive.select("file_name", "line_no", "line_text")
    headerless_files = (
        lines.groupBy("file_name")
        .agg(bool_or(col("line_no") == 1).alias("headed"))
        .filter("NOT headed")
    )
    placeholder_headers = headerless_files.select(
        "file_name",
        lit(1).alias("line_no"),
        lit(_MISSING_HEADER_MARKER).alias("line_text"),
    )
    write_text_files(
        lines.filter(col("line_no") >= 1).unionByName(placeholder_headers), landing_dir
    )


def timesheet_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload as plain text, to detect empty, padded or oversized files before parsing."""
    landing_dir = new_folder(spark, "landing")
    write_text_files(read_extract(spark, data_dir, "timesheet_lines"), landing_dir)
    return profile_files(spark, landing_dir)


def timesheet_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed entries of all uploads as string columns, regardless of each file's column layout."""
    landing_dir = new_folder(spark, "landing")
    restore_uploads(read_extract(spark, data_dir, "timesheet_lines"), landing_dir)
    return (
        parse_entries(read_uploads(spark, landing_dir))
        .filter(col("flaw").isNull())
        .select("file_name", *FIELDS)
    )


def timesheet_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid entries, quarantine the other lines with a rejection reason, and return both."""
    archive, employees = read_extracts(spark, data_dir, "timesheet_lines", "employees")
    tables = TimesheetTables.open(Database.scratch(spark))
    with tables.stage_typed(with_headers(archive)) as typed:
        tables.store(typed, employees)
    return tables.verdicts()
