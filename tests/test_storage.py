import math
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, raise_error, when

from starmart.concurrency import run_concurrently
from starmart.storage import versions
from starmart.storage.layout import compact, sized_table_write, write_sized_files
from starmart.storage.loads import (
    append_new,
    delete_matching,
    upsert_with_reducer,
    sync_table,
    upsert,
)
from starmart.storage.scratch import shared_folder, stage, unique_name
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from tests.comparison import (
    assert_rows,
    collect_multiset,
    data_files,
    connect_duckdb,
    local_path,
)

SCHEMA = "k INT, v STRING"
UNPARTITIONED_SPEC = TableSpec("items", SCHEMA, ("k",))
PARTITIONED = replace(
    UNPARTITIONED_SPEC,
    partitioning=Partitioning.by_id_block("k", block_size=1),
    cluster_by="v",
)
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, partitioning=Partitioning.by_column("k"))
EXISTING_ROWS = [(1, "a"), (2, "b"), (None, "n")]
INCOMING_ROWS = [(2, None), (3, "c"), (3, "d"), (None, "m")]


@pytest.fixture(
    params=[UNPARTITIONED_SPEC, PARTITIONED, PARTITIONED_SPEC],
    ids=["plain", "partitioned", "by key"],
)
def spec(request):
    return request.param


@pytest.fixture
def table(database, spec, frame):
    seeded_table = database.table(spec)
    seeded_table.append(frame(SCHEMA, EXISTING_ROWS))
    return seeded_table


def open_in_new_catalog(database: Database, spec: TableSpec) -> Table:
    return Database.ensure(database.spark, unique_name("test"), database.root).table(
        spec
    )


def test_upsert_updates_and_inserts_idempotently(table, frame):
    for _ in range(2):
        upsert(table, frame(SCHEMA, INCOMING_ROWS))
        assert_rows(
            table.spark.table(table.name), [(1, "a"), (2, None), (3, "d"), (None, "m")]
        )


def test_append_new_skips_existing_keys(table, frame):
    files_before = data_files(table)
    assert [append_new(table, frame(SCHEMA, INCOMING_ROWS)) for _ in range(2)] == [1, 0]
    assert_rows(table.read(), [*EXISTING_ROWS, (3, "d")])
    assert files_before <= data_files(table)


def test_append_matches_columns_by_name_and_preserves_schema(table, frame):
    table.append(frame("extra INT, v INT, k BIGINT", [(0, 7, 1)]))
    assert table.spark.table(table.name).dtypes == [("k", "int"), ("v", "string")]
    assert_rows(table.read(), [*EXISTING_ROWS, (1, "7")])


def test_upsert_with_reducer_combines_existing_and_incoming_rows(table, frame):
    upsert_with_reducer(
        table,
        frame(SCHEMA, INCOMING_ROWS),
        lambda df: df.groupBy("k").agg(F.max("v").alias("v")),
    )
    assert_rows(table.read(), [*EXISTING_ROWS, (3, "d")])


def test_sync_table_reports_and_applies_inserts_updates_and_deletes(
    database, spec, table, frame
):
    source_rows = [(2, "B"), (3, "c"), (None, "n")]
    changes_df = sync_table(table, frame(SCHEMA, source_rows)).rows
    assert_rows(
        changes_df, [(1, "a", "deleted"), (2, "B", "updated"), (3, "c", "inserted")]
    )
    assert_rows(table.read(), source_rows)
    assert_rows(open_in_new_catalog(database, spec).read(), source_rows)

    files_after_sync = data_files(table)
    assert sync_table(table, frame(SCHEMA, source_rows)).rows.isEmpty()
    assert data_files(table) == files_after_sync


def test_empty_batch_is_noop(table, frame):
    upsert(table, frame(SCHEMA, []))
    append_new(table, frame(SCHEMA, []))
    assert_rows(table.read(), EXISTING_ROWS)


def test_upsert_rewrites_only_affected_partitions(database, frame):
    table = database.table(PARTITIONED)
    table.append(frame(SCHEMA, EXISTING_ROWS))
    files_before = data_files(table)
    upsert(table, frame(SCHEMA, [(2, "B")]))
    assert [path.parent.name for path in files_before - data_files(table)] == [
        "id_block=2"
    ]


def test_loads_skip_unchanged_rows_and_append_new_keys_without_rewriting(
    database, table, frame
):
    def max_per_key(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    for key, load in enumerate(
        (upsert, append_new, lambda *args: upsert_with_reducer(*args, max_per_key)), 5
    ):
        files_before = set(local_path(database.root).rglob("*.parquet"))
        assert load(table, frame(SCHEMA, EXISTING_ROWS)) == 0
        assert set(local_path(database.root).rglob("*.parquet")) == files_before
        assert load(table, frame(SCHEMA, [*EXISTING_ROWS, (key, "new")])) == 1
        assert files_before < data_files(table)


def test_upsert_retry_recovers_from_failure_after_append(database, spec, table, frame):
    table.replace = Mock(side_effect=OSError("power cut"))
    with pytest.raises(OSError, match="power cut"):
        upsert(table, frame(SCHEMA, INCOMING_ROWS))
    upsert(database.table(spec), frame(SCHEMA, INCOMING_ROWS))
    assert_rows(table.read(), [(1, "a"), (2, None), (3, "d"), (None, "m")])


def test_delete_matching_rewrites_only_when_rows_match(table, frame):
    assert [
        delete_matching(table, frame("v STRING", [("b",), ("b",), ("z",)]))
        for _ in range(2)
    ] == [1, 0]
    assert_rows(table.read(), [(1, "a"), (None, "n")])
    assert len(table.superseded_folders()) == 1


def test_upsert_moves_rows_between_partitions_declared_in_ddl(spark, frame, tmp_path):
    database = Database.ensure(spark, unique_name("test"), str(tmp_path / "a folder"))
    ddl = f"CREATE TABLE {{database}}.items ({SCHEMA}) USING parquet PARTITIONED BY (v) LOCATION '{{root}}/items'"
    table = database.table(replace(UNPARTITIONED_SPEC, ddl=ddl))
    table.append(frame(SCHEMA, [*EXISTING_ROWS, (4, "it's a/b=50%"), (5, None)]))
    updates = [(2, None), (3, "d"), (4, "a"), (5, "x y:z")]
    assert [upsert(table, frame(SCHEMA, updates)) for _ in range(2)] == [5, 0]
    for handle in (
        table,
        open_in_new_catalog(database, replace(UNPARTITIONED_SPEC, ddl=ddl)),
    ):
        assert_rows(
            database.spark.table(handle.name), [(1, "a"), (None, "n"), *updates]
        )
    assert [
        column.name
        for column in database.spark.catalog.listColumns(table.name)
        if column.isPartition
    ] == ["v"]
    assert table.expire() == table.superseded_folders() != []


def test_concurrent_appends_preserve_session_config(spark, database, frame):
    tables = [
        database.table(replace(UNPARTITIONED_SPEC, name=f"items_{n}")) for n in range(8)
    ]
    df = frame(SCHEMA, EXISTING_ROWS)
    original_conf = spark.conf.getAll
    assert run_concurrently(spark, lambda table: table.append(df), tables) == [3] * 8
    assert spark.conf.getAll == original_conf


def test_expire_removes_only_old_folders_created_by_current_process(
    database, spec, table, frame, monkeypatch
):
    monkeypatch.setattr(versions, "_made_by_this_process", set())
    for value in "xyz":
        upsert(table, frame(SCHEMA, [(1, value)]))
    preexisting, older, newer = table.superseded_folders()
    assert table.expire(keep=1) == table.superseded_folders() == [preexisting, newer]
    assert not local_path(older).exists()
    assert_rows(
        open_in_new_catalog(database, spec).read(), [(1, "z"), *EXISTING_ROWS[1:]]
    )


def test_failed_rewrite_preserves_existing_rows(database, spec, table, frame):
    failing_df = table.read().withColumn(
        "v", when(col("k") == 2, raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    frame(SCHEMA, [(9, "never published")]).write.parquet(table.next_folder())
    for handle in (table, database.table(spec), open_in_new_catalog(database, spec)):
        assert_rows(handle.read(), EXISTING_ROWS)
    upsert(database.table(spec), frame(SCHEMA, [(3, "c")]))
    assert_rows(table.read(), [*EXISTING_ROWS, (3, "c")])


def test_reopening_table_recovers_from_crash_before_catalog_update(
    database, spec, table, frame, monkeypatch
):
    monkeypatch.setattr(table, "_point_at", lambda version: None)
    upsert(table, frame(SCHEMA, INCOMING_ROWS))
    appended_rows = [(3, "d")] if spec.partitioning else []
    assert_rows(table.read(), EXISTING_ROWS + appended_rows)
    assert_rows(
        database.table(spec).read(), [(1, "a"), (2, None), (3, "d"), (None, "m")]
    )


def test_orphaned_task_output_from_killed_append_is_not_committed(table, frame):
    data_file = min(data_files(table))
    version_dir = next(
        folder for folder in data_file.parents if folder.name == "v000000"
    )
    orphaned_dir = (
        version_dir
        / "_temporary/0/task_1_0001_m_000000"
        / data_file.parent.relative_to(version_dir)
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(data_file, orphaned_dir / "part-killed.parquet")
    table.append(frame(SCHEMA, EXISTING_ROWS))
    assert_rows(table.read(), EXISTING_ROWS * 2)


def test_new_catalog_reads_rows_appended_after_rewrites(database, spec, table, frame):
    upsert(table, frame(SCHEMA, [(1, "A")]))
    upsert(table, frame(SCHEMA, [(2, "B")]))
    table.append(frame(SCHEMA, [(1, "again"), (7, "new")]))
    assert_rows(
        open_in_new_catalog(database, spec).read(),
        [(1, "A"), (1, "again"), (2, "B"), (7, "new"), (None, "n")],
    )


def test_superseded_folders_contain_all_stale_files_and_no_active_files(table, frame):
    all_files = data_files(table)
    for value in "xy":
        upsert(table, frame(SCHEMA, [(1, value)]))
        all_files |= data_files(table)
    folders = [Path(urlparse(uri).path) for uri in table.superseded_folders()]
    assert {
        path for folder in folders for path in folder.rglob("*.parquet")
    } == all_files - data_files(table)


def test_existing_table_keeps_its_schema(database, table):
    assert (
        database.table(replace(UNPARTITIONED_SPEC, columns="other DATE")).schema
        == table.schema
    )


def test_existing_partitioning_takes_precedence_over_spec(database, spec, table, frame):
    other_spec = UNPARTITIONED_SPEC if spec.partitioning else PARTITIONED
    assert (
        database.table(other_spec).partitioning
        == table.partitioning
        != other_spec.partitioning
    )
    upsert(open_in_new_catalog(database, other_spec), frame(SCHEMA, [(3, "c")]))
    assert_rows(open_in_new_catalog(database, spec).read(), [*EXISTING_ROWS, (3, "c")])


def test_replace_rejects_rows_outside_target_partitions(database, frame):
    table = database.table(PARTITIONED)
    table.append(frame(SCHEMA, EXISTING_ROWS))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(frame(SCHEMA, INCOMING_ROWS), [3])
    assert_rows(database.table(PARTITIONED).read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    "layout", ["USING json", "USING parquet CLUSTERED BY (v) INTO 2 BUCKETS"]
)
def test_json_and_bucketed_tables_allow_appends_but_reject_rewrites(
    database, frame, layout
):
    table = database.table(
        replace(
            UNPARTITIONED_SPEC,
            ddl=f"CREATE TABLE {database.name}.items ({SCHEMA}) {layout}",
        )
    )
    for _ in range(2):
        append_new(table, frame(SCHEMA, EXISTING_ROWS))
    with pytest.raises(ValueError, match="to be rewritten"):
        upsert(table, frame(SCHEMA, INCOMING_ROWS))
    assert_rows(table.read(), EXISTING_ROWS)


def test_upsert_uses_merge_into_when_provider_supports_it(database, frame, monkeypatch):
    """No built-in Spark format supports MERGE, so only check that the statement resolves and fails as unsupported."""
    monkeypatch.setattr("starmart.storage.loads.MERGING_PROVIDERS", ("parquet",))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        upsert(database.table(UNPARTITIONED_SPEC), frame(SCHEMA, INCOMING_ROWS))


def test_compaction_reduces_file_count_and_preserves_rows(table, frame):
    for _ in range(3):
        table.append(frame(SCHEMA, EXISTING_ROWS))
    compact(table)
    assert len(data_files(table)) == (3 if table.partitioning else 1)
    assert_rows(table.spark.table(table.name), EXISTING_ROWS * 4)


@pytest.mark.parametrize("input_partitions", [1, 37])
@pytest.mark.parametrize("folder_column", [None, "folder"])
def test_sized_files_are_non_empty_and_bounded_in_size_and_count(
    spark, tmp_path, input_partitions, folder_column
):
    part_col = when(col("id") < 700, 1).when(col("id") < 701, 2)
    df = (
        spark.range(0, 1000, 1, input_partitions)
        .select(greatest("id", lit(400)), part_col)
        .toDF("id", "folder")
    )
    write_sized_files(df, str(tmp_path / "out"), 100, folder_column)

    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_multiset(df)
    sizes = {
        path: pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    }
    assert all(0 < size <= 100 for size in sizes.values())
    for parent, file_count in Counter(path.parent for path in sizes).items():
        assert file_count <= 2 * math.ceil(
            sum(size for path, size in sizes.items() if path.parent == parent) / 100
        )


def test_sized_table_write_reports_monthly_attendance_and_file_stats(
    spark, awkward_dir
):
    report_df = sized_table_write(spark, awkward_dir, max_file_rows=120)
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT date_trunc('month', work_date)::DATE, count(*), coalesce(sum(hours_worked), 0),
                  coalesce(sum(length(note)), 0) FROM attendance GROUP BY ALL"""
    )
    assert_rows(report_df.drop("file_count", "largest_file_rows"), expected.fetchall())
    assert report_df.filter(
        "largest_file_rows > 120 OR file_count > 2 * ceil(row_count / 120)"
    ).isEmpty()


def test_stage_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    other_staged = stage(spark.range(3))
    with stage(spark.range(5), total=F.sum("id")) as staged:
        staging_dir = Path(urlparse(staged.rows.inputFiles()[0]).path).parent
        assert staged.metrics == {"total": 10}
        assert staging_dir.parent == Path(urlparse(shared_folder(spark)).path)
    assert not staging_dir.exists()
    assert other_staged.rows.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)
