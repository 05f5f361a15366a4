"""Streaming ingestion of CSV timesheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when

from starmart.functions.numbers import HOURS_TOTAL, sum_or_zero
from starmart.sources.extracts import read_extracts
from starmart.sources.text_files import (
    number_lines,
    scan_lines,
    with_file_names,
    with_positions,
)
from starmart.storage.loads import append_new
from starmart.storage.scratch import new_folder, stage
from starmart.storage.spec import TableSpec
from starmart.storage.table import Database
from starmart.streaming.job import DELIVERIES, Landing, StreamingJob
from starmart.timesheets.intake import TimesheetTables, restore_uploads
from starmart.timesheets.parsing import read_header

FEED = "timesheets"
RECEIPTS = TableSpec(
    "timesheet_receipts",
    "file_name STRING, ok_lines BIGINT, rejected_lines BIGINT, ok_hours DECIMAL(20,2)",
    ("file_name",),
)


class TimesheetStream(StreamingJob):
    """Validates each new file, routes its lines to the entries or quarantine table, then writes its receipt."""

    def __init__(self, database: Database, employees: DataFrame) -> None:
        self.lines = TimesheetTables.open(database)
        self.receipts = database.table(RECEIPTS)
        self._employees = employees
        self._folder: str | None = None

    def read(self, landing: Landing) -> DataFrame:
        self._folder = landing.folder(FEED)
        return scan_lines(landing.reader(), self._folder)

    def apply(self, batch: DataFrame) -> None:
        with (
            stage(with_positions(batch)) as raw,
            self.lines.stage_typed(
                number_lines(raw.rows, self._folder, read_header)
            ) as typed,
        ):
            validated = self.lines.store(typed, self._employees)
            received_files = with_file_names(
                raw.rows.select("path").distinct(), self._folder
            ).select("file_name")
            append_new(
                self.receipts, _build_receipts(received_files, validated), unique=True
            )


def _build_receipts(received_files: DataFrame, validated: DataFrame) -> DataFrame:
    """Summarize the validation results per received file, including header-only files."""
    is_ok = col("verdict") == "ok"
    return (
        validated.unionByName(received_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_ok).alias("ok_lines"),
            count_if(~is_ok).alias("rejected_lines"),
            sum_or_zero(when(is_ok, col("hours_worked")), HOURS_TOTAL).alias(
                "ok_hours"
            ),
        )
    )


def stream_timesheet_files(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all archived uploads as CSV files in several deliveries, and return the receipt of each file."""
    archive, employees = read_extracts(spark, data_dir, "timesheet_lines", "employees")
    job = TimesheetStream(Database.scratch(spark), employees)
    root = new_folder(spark, "replay")
    landing = Landing(spark, f"{root}/landing")
    # Hash by file name so that no file is split across deliveries.
    delivery_bucket = pmod(F.hash("file_name"), lit(deliveries))
    for bucket in range(deliveries):
        restore_uploads(archive.filter(delivery_bucket == bucket), landing.folder(FEED))
        job.catch_up(landing, f"{root}/checkpoint")
    return job.receipts.read()
