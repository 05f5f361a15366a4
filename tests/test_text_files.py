from pyspark.sql.functions import col, lit, when

from starmart.session import session_settings
from starmart.sources.text_files import write_text_files
from starmart.streaming.timesheets import stream_timesheet_files
from starmart.timesheets.intake import (
    read_uploads,
    profile_files,
    timesheet_csv_read,
    timesheet_text_scan,
    timesheet_validated_load,
)
from starmart.timesheets.parsing import FIELDS, parse_entries
from tests.comparison import assert_rows


def test_profiles_and_parses_raw_uploads(spark, tmp_path):
    (tmp_path / "a+b %41.csv").write_bytes(
        b"\xef\xbb\xbfNote,EMPLOYEE_ID\r\nhi,1\r\n \r\nNote,EMPLOYEE_ID\r\n"
    )
    (tmp_path / "c.csv").write_bytes(b"hours_worked\n8")
    assert_rows(
        profile_files(spark, str(tmp_path)),
        [("a+b %41.csv", 4, 1, 37, 16), ("c.csv", 2, 0, 13, 12)],
    )
    assert_rows(
        parse_entries(read_uploads(spark, str(tmp_path))).select(
            "file_name", "line_no", "flaw", *FIELDS
        ),
        [
            ("a+b %41.csv", 2, None, "1", None, None, "hi"),
            ("a+b %41.csv", 3, "blank", None, None, None, None),
            ("a+b %41.csv", 4, None, "EMPLOYEE_ID", None, None, "Note"),
            ("c.csv", 2, None, None, None, "8", None),
        ],
    )


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(spark, tmp_path):
    line_text = when(col("id") == 1, "employee_id").otherwise(col("id").cast("string"))
    lines_df = (
        spark.range(1, 5001)
        .select(lit("big.csv"), "id", line_text)
        .toDF("file_name", "line_no", "line_text")
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1500",
    }
    with session_settings(spark, small_partition_conf):
        write_text_files(lines_df.repartition(7), str(tmp_path), lines_per_part=1000)
        df = parse_entries(read_uploads(spark, str(tmp_path)))
    assert len(list(tmp_path.rglob("part-*"))) > 2
    assert_rows(
        df.select("file_name", "line_no", "employee_id"),
        [("big.csv", n, str(n)) for n in range(2, 5001)],
    )


def test_all_jobs_preserve_long_file_names_and_byte_order_marks(spark, frame, tmp_path):
    header = "employee_id,work_date,hours_worked"
    entry = "1,2024-01-05,8"
    unicode_name = "é" * 125 + "x.csv"
    ascii_name = "x" * 251 + ".csv"
    files = {
        unicode_name: [header, entry],
        ascii_name: [header, entry],
        "marked.csv": [f"\ufeff{header}", entry],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    frame("file_name STRING, line_no INT, line_text STRING", lines).write.parquet(
        f"{tmp_path}/timesheet_lines.parquet"
    )
    frame("employee_id BIGINT", [(1,)]).write.parquet(f"{tmp_path}/employees.parquet")

    def assert_per_file(job, column, expected, expected_with_bom):
        result_df = job(spark, str(tmp_path)).select("file_name", column)
        assert_rows(
            result_df,
            [
                (unicode_name, expected),
                (ascii_name, expected),
                ("marked.csv", expected_with_bom),
            ],
        )

    assert_per_file(timesheet_text_scan, "char_count", 48, 49)
    assert_per_file(timesheet_csv_read, "employee_id", "1", None)
    assert_per_file(timesheet_validated_load, "verdict", "ok", "bad_id")
    assert_per_file(stream_timesheet_files, "ok_lines", 1, 0)


def test_byte_order_mark_is_preserved_at_start_of_each_part_file(
    spark, frame, tmp_path
):
    lines = [("a.txt", line_no, "\ufeff" * line_no) for line_no in range(1, 6)]
    write_text_files(
        frame("file_name STRING, line_no INT, line_text STRING", lines),
        str(tmp_path),
        lines_per_part=2,
    )
    assert_rows(read_uploads(spark, str(tmp_path)).drop("header"), lines)
