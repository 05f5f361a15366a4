"""Parse the lines of uploaded CSV files into typed, validated timesheet entries.

Every upload has its own header, with columns in any case and order. It is parsed once per file
into a small struct of column positions, which is attached to the file's lines as ``header``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    struct,
    transform,
    trim,
    when,
)

from starmart.functions.csv import split_fields, unquote
from starmart.functions.dates import parse_iso_date
from starmart.functions.numbers import HOURS, parse_decimal, parse_id
from starmart.functions.text import empty_to_null, is_blank, single_line
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting
from starmart.warehouse.records import distinct_ids

FIELDS = ("employee_id", "work_date", "hours_worked", "note")


def read_header(line: Column) -> Column:
    """Parse a header into its field count (null for invalid quoting) and each expected field's index (-1 if absent)."""
    names = transform(split_fields(line), lambda name: lower(unquote(name)))
    indexes = (
        (array_position(names, name) - 1).cast("int").alias(name) for name in FIELDS
    )
    return struct(array_size(names).alias("width"), *indexes)


def with_headers(lines: DataFrame, salting: Salting | None = None) -> DataFrame:
    """Add ``header`` to a table of ``file_name``, ``line_no`` and ``line_text``; null if the file has no line 1."""
    header = read_header(single_line("line_text")).alias("header")
    headers = lines.filter(col("line_no") == 1).select("file_name", header)
    if salting is None:
        salting = Salting.measure(lines, "file_name")
    return salted_join(
        lines.select("file_name", "line_no", "line_text"),
        headers,
        "file_name",
        "left",
        salting,
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse data lines into string fields, or set ``flaw`` to 'blank' or 'malformed' if they can't be parsed."""
    entries = lines.filter(col("line_no") > 1).withColumn(
        "text", single_line("line_text")
    )
    field_count_matches = coalesce(
        array_size("fields") == col("header.width"), lit(False)
    )
    parse_error = when(is_blank("text"), "blank").when(
        ~field_count_matches, "malformed"
    )
    raw_fields = {
        name: when(col("flaw").isNull(), get("fields", col("header")[name]))
        for name in FIELDS
    }
    return (
        entries.withColumn("fields", split_fields("text"))
        .withColumn("flaw", parse_error)
        .withColumns(raw_fields)
        .select(
            "file_name",
            "line_no",
            "line_text",
            "flaw",
            *(empty_to_null(unquote(n)).alias(n) for n in FIELDS)
        )
    )


def type_entries(lines: DataFrame) -> DataFrame:
    """Parse entries and cast their id, date and hours. Unparseable values become null."""
    return (
        parse_entries(lines)
        .drop("note")
        .withColumns(
            {
                "employee_id": parse_id(trim("employee_id")),
                "work_date": parse_iso_date(trim("work_date")),
                "hours_worked": parse_decimal("hours_worked", HOURS),
            }
        )
    )


def validate_entries(
    typed_entries: DataFrame, employees: DataFrame, salting: Salting
) -> DataFrame:
    """Add a ``verdict`` to each typed entry: its first validation error, or 'ok'."""
    known_employees = distinct_ids(employees, "employee_id", "is_listed")
    verdict = (
        when(col("flaw").isNotNull(), col("flaw"))
        .when(col("employee_id").isNull(), "bad_id")
        .when(col("work_date").isNull(), "bad_date")
        .when(col("hours_worked").isNull(), "bad_hours")
        .when(col("is_listed").isNull(), "unknown_employee")
        .otherwise("ok")
    )
    return salted_join(
        typed_entries, known_employees, "employee_id", "left", salting
    ).select(
        "file_name",
        "line_no",
        "line_text",
        "employee_id",
        "work_date",
        "hours_worked",
        verdict.alias("verdict"),
    )
