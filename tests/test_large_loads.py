"""Large-table loads: long keys stay out of shuffles, task sizes are bounded, and results are unchanged."""

import re
from contextlib import contextmanager
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    isnull,
    lit,
    nullif,
    regexp_extract,
    spark_partition_id,
    when,
)

from starmart.audits.loading import check_integrity
from starmart.config import standard_targets
from starmart.functions.keys import (
    hash_key,
    pending_key,
    pending_keys,
    with_hashed_keys,
)
from starmart.operators import asof, salting, sifting, sizing
from starmart.operators.dedup import deduplicate_by_max
from starmart.plans.batch_load import build_facts, run_load
from starmart.plans.data_model import read_model_file
from starmart.plans.load_runs import (
    extracts_config,
    warehouse_full_load,
    warehouse_missing_sources,
    warehouse_restart,
)
from starmart.plans.model_load import STAR_MODEL, load_model, model_driven_warehouse
from starmart.reports.payroll import payroll_site_allocation
from starmart.session import session_settings
from starmart.sources.extracts import extract_path, read_extract, read_sources
from starmart.sources.source_set import Sources
from starmart.storage.loads import (
    append_new,
    delete_matching,
    upsert_with_reducer,
    sync_table,
)
from starmart.storage.spec import TableSpec
from starmart.storage.table import Table
from starmart.streaming.warehouse import WorkFactStream, stream_work_fact
from starmart.warehouse.erasure import ERASED_EMPLOYEES, exclude_erased_employees
from starmart.warehouse.facts import aggregate_employee_months, fact_employee_work
from starmart.warehouse.incremental import (
    fact_work_lookback_append,
    fact_work_restatement,
)
from starmart.warehouse.table_loads import (
    fact_employee_month_load,
    fact_employee_work_load,
    load_target,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    data_files,
    local_path,
    physical_plan,
)
from tests.test_jobs_against_sql import EXPECTED_SQL
from tests.test_plans import count, executed_operators

pytestmark = pytest.mark.usefixtures("no_broadcasts")

ROW_COUNT = 40_000
KEY_BYTES = 64


@pytest.fixture
def work(spark, monkeypatch):
    """Return a factory of work fact rows for a range of IDs, and treat ``ROW_COUNT`` rows as a large table."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROW_COUNT // 8)

    def build_work_rows(
        start=0,
        end=ROW_COUNT,
        hours="8",
        day="DATE'2024-03-04' + CAST(nullif(id % 3, 0) AS INT)",
    ):
        return spark.range(start, end, numPartitions=2).select(
            expr(day).alias("work_date"),
            pending_key(nullif("id", lit(0)), "employee_hk"),
            pending_key(col("id") % 5, "job_hk"),
            expr(hours).cast("decimal(10,2)").alias("hours_worked"),
            lit(None).cast("decimal(10,2)").alias("leave_hours"),
        )

    return build_work_rows


@pytest.fixture
def fact(database, work):
    table = database.table(standard_targets()["fact_employee_work"])
    table.append(with_hashed_keys(work()))
    return table


@pytest.fixture
def small_tasks(spark, awkward_dir, monkeypatch) -> int:
    """Treat the edge-case extracts as large, and return the task count required for their attendance data."""
    attendance_count = read_extract(spark, awkward_dir, "attendance").count()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", attendance_count // 20)
    monkeypatch.setattr(salting, "_MIN_SAMPLED_ROWS", 1)
    return max(
        ceil(attendance_count / sizing.ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


@pytest.fixture
def appended_keys(monkeypatch) -> list[list[str]]:
    """Record which key columns are still unhashed on each append to a work fact table."""
    keys_per_append = []
    original_append = Table.append

    def spy_append(table, rows):
        if table.name.endswith("fact_employee_work"):
            keys_per_append.append(pending_keys(rows))
        return original_append(table, rows)

    monkeypatch.setattr(Table, "append", spy_append)
    return keys_per_append


@pytest.fixture
def rewrite_scans(monkeypatch) -> list[int]:
    """Record how many inputs of each table rewrite scan the table being rewritten."""
    scan_counts, original_replace = [], Table.replace

    def spy_replace(table, rows, partitions=None, kept=None):
        input_files = [
            set(map(local_path, df.inputFiles()))
            for df in (rows, kept)
            if df is not None
        ]
        scan_counts.append(
            sum(bool(files & data_files(table)) for files in input_files)
        )
        return original_replace(table, rows, partitions, kept)

    monkeypatch.setattr(Table, "replace", spy_replace)
    return scan_counts


@pytest.fixture
def busy_day(spark, monkeypatch) -> Sources:
    """Return employees and ``ROW_COUNT`` skewed attendance rows that require twenty tasks.

    Half of the rows share one date, and some have a null date.
    """
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROW_COUNT // 20)
    ids_df = spark.range(ROW_COUNT, numPartitions=2)
    date_expr = "DATE'2024-03-04' + CAST(IF(id % 2 = 0, 0, nullif(id % 40, 1)) AS INT)"
    attendance_df = ids_df.selectExpr(
        "id AS employee_id", f"{date_expr} AS work_date", "8 AS hours_worked"
    )
    return Sources(
        spark,
        {"employees": attendance_df.select("employee_id"), "attendance": attendance_df},
    )


def get_max_rows_per_task(table: Table) -> int:
    """Return the maximum number of rows sorted and written by one task, identified by its file name prefix."""
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    return max(
        row["count"]
        for row in table.read()
        .select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


@contextmanager
def shuffling_under(spark, bytes_per_row):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    yield
    # Java reports a length of 0 for files that Spark has cleaned up since they were listed.
    assert (
        sum(
            spark._jvm.java.io.File(str(path)).length()
            for path in list_shuffle_files() - files_before
        )
        < ROW_COUNT * bytes_per_row
    )


def test_stored_key_size_is_close_to_digest_size(fact):
    assert sum(path.stat().st_size for path in data_files(fact)) < ROW_COUNT * 40


def test_sync_shuffles_only_checksums_and_changed_rows(spark, fact, work):
    source_df = work(1, ROW_COUNT + 1, "IF(id = 7, NULL, 8)").union(
        work(1, 3, day="DATE'2024-04-01'")
    )
    source_df = source_df.withColumn(
        "leave_hours", when(isnull("hours_worked"), lit(8).cast("decimal(10,2)"))
    )
    with shuffling_under(spark, KEY_BYTES):
        changes_df = sync_table(fact, source_df).rows
    assert_rows(
        changes_df.groupBy("change_kind").count(),
        [("deleted", 1), ("inserted", 3), ("updated", 1)],
    )
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(source_df)
    )
    assert sync_table(fact, source_df).rows.isEmpty()


@pytest.mark.parametrize("filter_words", [sifting._FILTER_WORDS, 2])
def test_sync_copies_unchanged_rows_in_one_scan(
    fact, work, rewrite_scans, monkeypatch, filter_words
):
    monkeypatch.setattr(sifting, "_FILTER_WORDS", filter_words)
    unchanged_day_df = work(0, 100, day="DATE'2024-04-01'")
    duplicates_df = work(200, 203)
    fact.append(unchanged_day_df.union(duplicates_df))
    untouched_files = {path for path in data_files(fact) if "2024-04-01" in str(path)}
    source_df = (
        work(0, ROW_COUNT - 3, "IF(id < 30, NULL, 8)")
        .union(work(ROW_COUNT, ROW_COUNT + 2))
        .union(unchanged_day_df)
    )
    changes_df = sync_table(fact, source_df).rows
    assert_rows(
        changes_df.groupBy("change_kind").count(),
        [("deleted", 3), ("inserted", 2), ("updated", 30)],
    )
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(source_df.union(duplicates_df))
    )
    assert untouched_files < data_files(fact)
    assert rewrite_scans == [1]


@pytest.mark.parametrize("deletes", [True, False])
def test_partial_sync_of_large_table_preserves_other_rows(fact, work, deletes):
    out_of_scope_df = work(ROW_COUNT, ROW_COUNT + 9, "1")
    fact.append(out_of_scope_df)
    source_df = work(hours="IF(id < 3, 9, 8)")
    changes = sync_table(
        fact,
        source_df,
        deletes=deletes,
        replacing=fact.read().filter("hours_worked = 8") if deletes else None,
    )
    assert_rows(changes.rows.select("change_kind"), [("updated",)] * 3)
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(source_df.union(out_of_scope_df))
    )


def test_sync_with_empty_source_empties_large_table(fact, work):
    assert_rows(
        sync_table(fact, work(0, 0)).rows.groupBy("change_kind").count(),
        [("deleted", ROW_COUNT)],
    )
    assert fact.read().isEmpty()


@pytest.mark.usefixtures("small_tasks")
def test_large_restatement_is_correct_with_saturated_filter(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sifting, "_FILTER_WORDS", 2)
    assert_matches_sql(
        fact_work_restatement(spark, awkward_dir),
        EXPECTED_SQL[fact_work_restatement],
        awkward_dir,
    )


def test_small_upsert_does_not_shuffle_existing_rows(spark, fact, work):
    new_day_df = work(1, 3, day="DATE'2024-04-01'")
    batch_df = work(0, 6, "IF(id < 3, 9, 1)").union(new_day_df)
    with shuffling_under(spark, 4):
        upsert_with_reducer(
            fact, batch_df, lambda df: deduplicate_by_max(df, fact.keys), reduced=True
        )
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(work(hours="IF(id < 3, 9, 8)").union(new_day_df))
    )


@pytest.mark.usefixtures("small_tasks")
def test_large_stream_batches_match_batch_load(spark, awkward_dir):
    assert_matches_sql(
        stream_work_fact(spark, awkward_dir),
        EXPECTED_SQL[fact_employee_work_load],
        awkward_dir,
    )


def test_small_delete_does_not_shuffle_remaining_rows(spark, fact, work):
    delete_keys_df = with_hashed_keys(work(0, 10)).select("employee_hk")
    with shuffling_under(spark, 4):
        assert delete_matching(fact, delete_keys_df) == 9
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(work(0, 1).union(work(10)))
    )


@pytest.mark.parametrize("filter_words", [sifting._FILTER_WORDS, 2])
def test_delete_copies_remaining_rows_in_one_scan(
    fact, work, rewrite_scans, monkeypatch, filter_words
):
    monkeypatch.setattr(sifting, "_FILTER_WORDS", filter_words)
    extra_df = (
        work(0, 1).union(work(200, 300)).union(work(300, 400, day="DATE'2024-04-01'"))
    )
    fact.append(extra_df.union(work(1, 3)))
    untouched_files = {path for path in data_files(fact) if "2024-04-01" in str(path)}
    delete_keys_df = with_hashed_keys(work(0, 100).union(work(0, 5))).select(
        "employee_hk"
    )
    assert [
        delete_matching(fact, keys_df)
        for keys_df in (delete_keys_df.limit(0), delete_keys_df, delete_keys_df)
    ] == [0, 101, 0]
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(work(0, 1).union(work(100)).union(extra_df))
    )
    assert untouched_files < data_files(fact)
    assert rewrite_scans == [1]


@pytest.mark.parametrize(
    ("filter_words", "scans"), [(sifting._FILTER_WORDS, 1), (2, 2)]
)
def test_erasure_scans_input_twice_only_if_register_exceeds_filter_size(
    spark, database, frame, monkeypatch, filter_words, scans
):
    monkeypatch.setattr(sifting, "_FILTER_WORDS", filter_words)
    source_df = spark.range(40).selectExpr(
        "id AS reading", "nullif(id % 10, 0) AS employee_id"
    )
    erased_ids_df = frame("employee_id BIGINT", [(1,), (1,), (2,), (77,), (None,)])
    database.table(ERASED_EMPLOYEES).append(
        erased_ids_df.withColumn("employee_hk", hash_key("employee_id"))
    )
    filtered_df = exclude_erased_employees(database, source_df)
    assert physical_plan(filtered_df, "simple").count("Range (") == scans
    assert filtered_df.dtypes == source_df.dtypes
    assert collect_multiset(filtered_df) == collect_multiset(
        source_df.filter("employee_id > 2 OR employee_id IS NULL")
    )


@pytest.mark.parametrize("filter_words", [sifting._FILTER_WORDS, 16])
def test_large_erasure_register_does_not_shuffle_other_employees(
    spark, database, monkeypatch, filter_words
):
    monkeypatch.setattr(sifting, "_FILTER_WORDS", filter_words)
    source_df = spark.range(ROW_COUNT).select(
        nullif("id", lit(0)).alias("employee_id"), hash_key("id").alias("employee_hk")
    )
    database.table(ERASED_EMPLOYEES).append(source_df.filter("employee_id < 10"))
    with shuffling_under(spark, 4):
        assert collect_multiset(
            exclude_erased_employees(database, source_df)
        ) == collect_multiset(
            source_df.filter("employee_id >= 10 OR employee_id IS NULL")
        )


def test_reload_shuffles_no_keys_and_still_detects_new_keys(spark, fact, work):
    with shuffling_under(spark, 4):
        assert append_new(fact, work(), unique=True) == 0
    same_daily_counts_df = work(3, ROW_COUNT + 3)
    assert append_new(fact, same_daily_counts_df, unique=True) == 3
    assert collect_multiset(fact.read()) == collect_multiset(
        with_hashed_keys(work(0, ROW_COUNT + 3))
    )


def test_duplicate_keys_are_counted_without_shuffling_all_keys(
    spark, database, fact, work
):
    fact.append(work(0, 4).union(work(0, 2)))
    dimension_schemas = {
        "dim_employee": "employee_hk STRING",
        "dim_job": "job_hk STRING",
        "dim_date": "date_value DATE",
    }
    dimensions = {
        name: database.table(TableSpec(name, schema))
        for name, schema in dimension_schemas.items()
    }
    # Each employee has a single row here, so the employee foreign key check shuffles every key once.
    with shuffling_under(spark, KEY_BYTES * 1.6):
        failure_counts = dict(
            check_integrity({**dimensions, "fact_employee_work": fact})
            .drop("target_table")
            .collect()
        )
    assert failure_counts["repeated key"] == 6


def test_payroll_load_does_not_shuffle_hash_keys(spark, database):
    payroll_df = spark.range(ROW_COUNT).selectExpr(
        "id + 1 AS payroll_id", "10.0 AS gross_pay", "1.0 AS tax_amount"
    )
    sources = Sources(spark, {"payroll_transactions": payroll_df})
    with shuffling_under(spark, KEY_BYTES):
        load_target(database, "fact_payroll", sources)
        stored_df = load_target(database, "fact_payroll", sources).read()
    assert collect_multiset(stored_df.select("payroll_fact_hk")) == collect_multiset(
        payroll_df.select(hash_key("payroll_id"))
    )


def test_lookback_append_hashes_keys_of_new_days_on_write(
    spark, small_dir, appended_keys
):
    assert_matches_sql(
        fact_work_lookback_append(spark, small_dir),
        EXPECTED_SQL[fact_work_lookback_append],
        small_dir,
    )
    assert appended_keys[:2] == [["employee_hk", "job_hk"]] * 2


@pytest.mark.parametrize(
    ("longest_joined", "shuffles"), [(asof.MAX_JOINED_ROWS_PER_KEY * 100, 1), (0, 2)]
)
def test_work_fact_task_count_scales_with_row_count(
    spark, awkward_dir, small_tasks, monkeypatch, longest_joined, shuffles
):
    monkeypatch.setattr(asof, "MAX_JOINED_ROWS_PER_KEY", longest_joined)
    fact_df = fact_employee_work(read_sources(spark, awkward_dir))
    operators = executed_operators(fact_df)
    scan_index = next(
        i for i, line in enumerate(operators) if line.startswith("FileScan")
    )
    task_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", "\n".join(operators[:scan_index])
    )
    assert [int(task_count) >= small_tasks for task_count in task_counts] == [
        True
    ] * shuffles
    assert count(operators, r"FileScan.*hours_worked") == 1
    assert_matches_sql(fact_df, EXPECTED_SQL[fact_employee_work_load], awkward_dir)


@pytest.mark.usefixtures("small_tasks")
def test_batch_load_hashes_keys_on_write(spark, awkward_dir, appended_keys):
    assert_matches_sql(
        warehouse_full_load(spark, awkward_dir),
        EXPECTED_SQL[warehouse_full_load],
        awkward_dir,
    )
    assert appended_keys == [["employee_hk", "job_hk"]]
    assert (
        dict(
            build_facts(read_sources(spark, awkward_dir))["fact_employee_work"].dtypes
        )["employee_hk"]
        == "string"
    )


def test_full_load_limits_work_fact_rows_per_write_task(
    spark, awkward_dir, busy_day, tmp_path
):
    sources = Sources(spark, read_sources(spark, awkward_dir) | busy_day)
    for name, df in sources.items():
        df.write.parquet(extract_path(tmp_path, name))
    fact_table = run_load(spark, extracts_config(spark, str(tmp_path))).tables[
        "fact_employee_work"
    ]
    assert get_max_rows_per_task(fact_table) < 2 * sizing.ROWS_PER_TASK
    assert collect_multiset(fact_table.read()) == collect_multiset(
        fact_employee_work(sources)
    )


def test_model_load_limits_fact_rows_per_write_task(
    spark, database, awkward_dir, busy_day
):
    sources = Sources(spark, read_sources(spark, awkward_dir) | busy_day)
    model = {table.name: table for table in read_model_file(spark, STAR_MODEL)}
    targets = [
        model[name] for name in ("dim_employee", "dim_job", "fact_employee_work")
    ]
    fact_table = load_model(database, targets, sources)["fact_employee_work"]
    assert get_max_rows_per_task(fact_table) < 2 * sizing.ROWS_PER_TASK
    assert collect_multiset(fact_table.read()) == collect_multiset(
        fact_employee_work(sources)
    )


def test_large_stream_batch_limits_rows_per_write_task(database, busy_day):
    job = WorkFactStream(database, busy_day)
    job.apply(busy_day["attendance"])
    assert get_max_rows_per_task(job.fact) < 2 * sizing.ROWS_PER_TASK
    assert collect_multiset(job.fact.read()) == collect_multiset(
        fact_employee_work(busy_day)
    )


@pytest.mark.parametrize(
    ("new_day", "is_split"), [("2024-03-04", True), ("2024-03-07", False)]
)
def test_reload_sizes_tasks_by_new_partition_row_count(
    spark, database, busy_day, new_day, is_split
):
    initial_df = busy_day["attendance"].filter(
        f"work_date IS DISTINCT FROM DATE'{new_day}'"
    )
    files_before = data_files(
        load_target(
            database,
            "fact_employee_work",
            Sources(spark, busy_day | {"attendance": initial_df}),
        )
    )
    fact_table = load_target(database, "fact_employee_work", busy_day)
    assert (len(data_files(fact_table) - files_before) > 1) == is_split
    assert collect_multiset(fact_table.read()) == collect_multiset(
        fact_employee_work(busy_day)
    )


@pytest.mark.usefixtures("small_tasks")
def test_large_load_succeeds_without_optional_sources(
    spark, awkward_dir, appended_keys
):
    assert_matches_sql(
        warehouse_missing_sources(spark, awkward_dir),
        EXPECTED_SQL[warehouse_missing_sources],
        awkward_dir,
    )
    assert appended_keys == [["employee_hk", "job_hk"]]


def test_load_without_optional_sources_splits_skewed_partition_across_tasks(
    spark, busy_day, tmp_path
):
    for name, df in busy_day.items():
        df.write.parquet(extract_path(tmp_path, name))
    fact_table = run_load(spark, extracts_config(spark, str(tmp_path))).tables[
        "fact_employee_work"
    ]
    assert get_max_rows_per_task(fact_table) < 2 * sizing.ROWS_PER_TASK
    assert len(data_files(fact_table)) < len(
        fact_table.partitions()
    ) + sizing.estimate_task_count(busy_day["attendance"])
    expected_df = busy_day["attendance"].select(
        "work_date", hash_key("employee_id"), lit(None), "hours_worked", lit(0)
    )
    assert collect_multiset(fact_table.read()) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    ("is_broadcast", "buckets"), [(False, 1), (False, 3), (True, 1)]
)
def test_attendance_is_shuffled_once_and_buffered_once(
    busy_day, monkeypatch, is_broadcast, buckets
):
    monkeypatch.setattr(asof, "fits_broadcast", lambda *tables: is_broadcast)
    fact_df = fact_employee_work(busy_day, salting.Salting(default=buckets))
    operators = executed_operators(fact_df)
    operators_above_scan = operators[
        : next(i for i, line in enumerate(operators) if line.startswith("Range"))
    ]
    assert (
        count(
            operators_above_scan,
            "BroadcastHashJoin" if is_broadcast else "SortMergeJoin",
        )
        == 1
    )
    assert count(operators_above_scan, "Exchange") == 1
    assert count(operators_above_scan, r"Sort \[|\w*HashAggregate") == 1
    expected_df = busy_day["attendance"].select(
        "work_date", hash_key("employee_id"), lit(None), "hours_worked", lit(0)
    )
    assert collect_multiset(fact_df) == collect_multiset(expected_df)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    ("is_broadcast", "buckets", "partitions"),
    [(False, 1, 64), (False, 3, 8), (True, 1, 64)],
)
def test_only_unmatched_attendance_is_aggregated_twice(
    spark, awkward_dir, monkeypatch, is_broadcast, buckets, partitions
):
    monkeypatch.setattr(asof, "MAX_JOINED_ROWS_PER_KEY", ROW_COUNT)
    monkeypatch.setattr(asof, "fits_broadcast", lambda *tables: is_broadcast)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        fact_df = fact_employee_work(
            read_sources(spark, awkward_dir), salting.Salting(default=buckets)
        )
        operators = executed_operators(fact_df)
    assert re.search(
        r"^Sort .*\nProject .*\nFilter isnull\(is_listed.*\n\w+HashJoin",
        "\n".join(operators),
        re.M,
    )
    assert count(operators, r"FileScan.*hours_worked") == 1
    assert_matches_sql(fact_df, EXPECTED_SQL[fact_employee_work_load], awkward_dir)


def test_large_load_without_employees_yields_one_row_per_day(spark, busy_day):
    fact_df = fact_employee_work(
        Sources(
            spark,
            busy_day | {"employees": busy_day["employees"].filter("employee_id < 0")},
        )
    )
    dates_df = busy_day["attendance"].select("work_date").distinct()
    assert collect_multiset(fact_df) == collect_multiset(
        dates_df.select("work_date", lit(None), lit(None), lit(8), lit(0))
    )


@pytest.mark.usefixtures("small_tasks")
def test_restart_sizes_tasks_from_logged_row_counts(spark, awkward_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    counted_files = []
    original_count = dataframe_cls.count

    def spy_count(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    assert_matches_sql(
        warehouse_restart(spark, awkward_dir),
        EXPECTED_SQL[warehouse_restart],
        awkward_dir,
    )
    assert not [path for path in counted_files if "attendance" in path]


@pytest.mark.parametrize("badge", ["id", "0", "NULL"])
def test_lookup_task_size_is_bounded_with_or_without_key_skew(spark, badge):
    ids_df = spark.range(ROW_COUNT, numPartitions=2)
    plan = asof.LookupPlan("shuffle", tasks=100)
    attendance_df = ids_df.selectExpr(
        f"IF(id % 4 = 0, {badge}, id) AS id",
        "DATE'2024-03-04' + CAST(id % 999 AS INT) AS day",
    )
    lookup_df = spark.range(ROW_COUNT).withColumn("is_listed", lit(True))
    daily_df = asof.aggregate_and_join_timelines(
        attendance_df, lambda grouped: grouped.count(), [lookup_df], "id", "day", plan
    )
    rows_per_task = dict(
        daily_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .sum("count")
        .collect()
    )
    assert sum(rows_per_task.values()) == ROW_COUNT
    assert max(rows_per_task.values()) < 3 * ROW_COUNT / plan.tasks


@pytest.mark.usefixtures("small_tasks")
def test_model_load_hashes_keys_on_write(spark, awkward_dir, appended_keys):
    assert_matches_sql(
        model_driven_warehouse(spark, awkward_dir),
        EXPECTED_SQL[model_driven_warehouse],
        awkward_dir,
    )
    assert appended_keys == [["employee_hk", "job_hk"]]


def test_weekly_totals_task_count_scales_with_row_count(
    spark, awkward_dir, small_tasks
):
    monthly_df = aggregate_employee_months(read_sources(spark, awkward_dir))
    assert re.search(
        rf"hashpartitioning\(employee_id\S* week_start\S* {small_tasks}\)",
        physical_plan(monthly_df),
    )
    assert_matches_sql(
        fact_employee_month_load(spark, awkward_dir),
        EXPECTED_SQL[fact_employee_month_load],
        awkward_dir,
    )


def test_site_allocation_task_count_scales_with_row_count(
    spark, awkward_dir, small_tasks
):
    allocation_df = payroll_site_allocation(spark, awkward_dir)
    assert re.search(
        rf"hashpartitioning\(employee_id\S* \S* {small_tasks}\)",
        physical_plan(allocation_df),
    )
    assert_matches_sql(
        allocation_df, EXPECTED_SQL[payroll_site_allocation], awkward_dir
    )
