"""Pre-load source profiling: column statistics, duplicate keys, orphaned references and key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.columns import quoted
from starmart.functions.numbers import sum_or_zero
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import Sources, union_tables, union_with_labels

NATURAL_KEYS = {
    "employees": ["employee_id"],
    "employee_personal": ["employee_id"],
    "employee_contact": ["employee_id"],
    "departments": ["department_id"],
    "jobs": ["job_id"],
    "office_locations": ["location_id"],
    "attendance": ["employee_id", "work_date"],
    "leave_records": ["employee_id", "work_date"],
    "job_history": ["employee_id", "start_date"],
    "payroll_transactions": ["payroll_id"],
}

# Record-entry metadata. Rows that differ only in these columns don't count as conflicts.
METADATA_COLUMNS = ("recorded_at", "attendance_id", "leave_id")

# Maps each parent table to the (table, column) foreign keys that reference it.
REFERENCES = {
    "employees": [
        ("employees", "manager_id"),
        ("employee_personal", "employee_id"),
        ("employee_contact", "employee_id"),
        ("attendance", "employee_id"),
        ("leave_records", "employee_id"),
        ("job_history", "employee_id"),
        ("payroll_transactions", "employee_id"),
    ],
    "jobs": [("job_history", "job_id")],
    "departments": [
        ("employees", "department_id"),
        ("departments", "parent_department_id"),
    ],
    "office_locations": [("employees", "location_id"), ("attendance", "location_id")],
}

LARGE_SOURCES = ("attendance", "leave_records", "job_history", "payroll_transactions")


def value_counts(df: DataFrame, first_number: int = 0) -> DataFrame:
    """Count the occurrences of each distinct value in every column in one scan. ``number`` identifies the column.

    Values are unpivoted into one column per data type to avoid casting them to strings.
    """
    types = list(dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)]))
    value_columns = [f"value_{position}" for position in range(len(types))]
    stack_args = []
    for index, (name, data_type) in enumerate(df.dtypes, first_number):
        stack_args += [
            str(index),
            *(quoted(name) if t == data_type else f"CAST(NULL AS {t})" for t in types),
        ]
    unpivoted = df.select(
        expr(f"stack({len(df.columns)}, {', '.join(stack_args)})").alias(
            "number", *value_columns
        )
    )
    string_value = col(value_columns[0])
    return (
        unpivoted.groupBy("number", *value_columns)
        .count()
        .select(
            "number",
            "count",
            reduce(or_, (col(column).isNotNull() for column in value_columns)).alias(
                "filled"
            ),
            (string_value.startswith(" ") | string_value.endswith(" ")).alias("padded"),
            length(string_value).alias("length"),
        )
    )


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus padded counts and max length for strings."""
    columns, table_value_counts = [], []
    for table, df in sources.items():
        table_value_counts.append(value_counts(df, first_number=len(columns)))
        columns += [(table, name, data_type) for name, data_type in df.dtypes]
    totals = (
        union_tables(table_value_counts)
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~col("filled"), col("count"))).alias("null_count"),
            count_if("filled").alias("distinct_count"),
            F.sum(when(col("padded"), col("count"))).alias("padded_count"),
            F.max("length").alias("max_length"),
        )
    )
    labels = _numbered_labels(
        sources.spark, columns, ["source_table", "column_name", "data_type"]
    )
    return labels.join(totals, "number", "left").select(
        "source_table",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("data_type") == "string", zeroifnull("padded_count")).alias(
            "padded_count"
        ),
        "max_length",
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column before a load, counting rows, nulls, distinct values and untrimmed strings."""
    return profile_columns(read_sources(spark, data_dir))


def count_duplicate_keys(
    df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return a one-row summary of exact duplicate rows and keys with conflicting values."""
    compared_columns = [
        name for name in df.columns if name in keys or name not in ignore
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("_rows", "_distinct")]
    distinct_rows = df.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_rows"), lit(1).alias("_distinct")
    )
    variants = distinct_rows.groupBy(*map(quoted, compared_columns)).agg(*sum_exprs)
    per_key = variants.groupBy(*keys).agg(*sum_exprs, count("*").alias("_variants"))
    return per_key.agg(
        sum_or_zero("_rows").alias("row_count"),
        sum_or_zero(col("_rows") - col("_distinct")).alias("repeated_rows"),
        count("*").alias("key_count"),
        count_if(col("_variants") > 1).alias("conflicting_keys"),
        zeroifnull(F.max("_rows")).alias("largest_key_rows"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and conflicts in each source that deduplicating by key would hide."""
    sources = read_sources(spark, data_dir)
    audits = {
        name: count_duplicate_keys(df, NATURAL_KEYS[name])
        for name, df in sources.items()
    }
    return union_with_labels("source_table", audits)


def orphan_references(
    sources: Sources, references: Mapping[str, Sequence[tuple[str, str]]] = REFERENCES
) -> DataFrame:
    """Count the rows, nulls, orphaned rows and distinct orphaned ids for each foreign key column.

    Rows are aggregated by id before the join, so ids are unique on both sides for each foreign key.
    """
    foreign_keys = [reference for group in references.values() for reference in group]

    def join_to_parent(parent: str) -> DataFrame:
        (key,) = NATURAL_KEYS[parent]
        parent_ids = (
            sources.optional(parent, key)
            .select(col(key).alias("id"))
            .distinct()
            .withColumn("known", lit(True))
        )
        referenced_ids = union_tables(
            sources.optional(table, column).select(
                lit(foreign_keys.index((table, column))).alias("number"),
                col(column).alias("id"),
            )
            for table, column in references[parent]
        )
        return (
            referenced_ids.groupBy("number", "id")
            .count()
            .join(parent_ids, "id", "left")
        )

    is_orphan = col("id").isNotNull() & col("known").isNull()
    totals = (
        union_tables(map(join_to_parent, references))
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("id").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )
    labels = _numbered_labels(
        sources.spark, foreign_keys, ["source_table", "column_name"]
    )
    return labels.join(totals, "number", "left").drop("number").fillna(0)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned employee, job, department and location ids that the load would drop or set to null."""
    return orphan_references(read_sources(spark, data_dir))


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of the rows with a non-null key, without a full shuffle.

    The first pass collects at most ``2 / min_share`` candidates in a frequent-items sketch, which has no
    false negatives. The second pass counts each candidate and aggregates all other keys as one group.
    """
    keys_df = df.select(key).filter(col(key).isNotNull())
    candidates = (
        keys_df.freqItems([key], min_share / 2)
        .toDF("items")
        .select(explode("items").alias("candidate"))
    )
    counts = (
        keys_df.join(broadcast(candidates), col(key) == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    counts_array = collect_list(
        struct(col("candidate").alias(key), col("count").alias("row_estimate"))
    )
    return (
        counts.agg(counts_array.alias("counts"), F.sum("count").alias("table_rows"))
        .select(inline("counts"), "table_rows")
        .filter(
            col(key).isNotNull()
            & (col("row_estimate") / col("table_rows") >= min_share)
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Report skewed employee ids in each large source to show where joins need salting."""
    sources = read_sources(spark, data_dir, LARGE_SOURCES)
    hot_keys = {
        name: find_hot_keys(df, "employee_id", min_share)
        for name, df in sources.items()
    }
    return union_with_labels("source_table", hot_keys)


def _numbered_labels(
    spark: SparkSession, labels: Sequence[Sequence[str]], column_names: Sequence[str]
) -> DataFrame:
    """Build one row per label, indexed by ``number``, so that reports also list the columns of empty tables."""
    index = col("id").cast("int")
    label_columns = (
        lit([label[i] for label in labels])[index].alias(name)
        for i, name in enumerate(column_names)
    )
    return spark.range(0, len(labels), 1, 1).select(
        index.alias("number"), *label_columns
    )
