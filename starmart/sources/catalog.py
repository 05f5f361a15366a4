"""Read source tables from the catalog and register temporary views."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.source_set import SourceError, Sources, lower_case_columns

log = logging.getLogger(__name__)


def scan_table(
    spark: SparkSession,
    name: str,
    predicate: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Read a catalog table with an optional SQL predicate, which Spark pushes down to the file scan.

    The predicate may reference ``:run_date``, which defaults to today.
    """
    if not predicate:
        return spark.table(name)
    sql_params = {"table": name, "run_date": run_date or date.today()}
    return spark.sql(
        f"SELECT * FROM IDENTIFIER(:table) WHERE {predicate}", args=sql_params
    )


def scan_sources(
    spark: SparkSession,
    names: Iterable[str],
    filters: Mapping[str, str] | None = None,
    run_date: date | None = None,
    suffix: str = "",
) -> Sources:
    """Read tables by qualified name and return them keyed by source name, with lower-case column names.

    The source name omits the database and ``suffix``. Filters are looked up by qualified name first,
    then by source name. Missing tables are skipped; any other read error is raised.
    """
    filters = filters or {}
    qualified_names: dict[str, str] = {}
    for name in names:
        source_name = bare_name(name, suffix)
        if qualified_names.setdefault(source_name, name) != name:
            raise SourceError(
                f"the sources {qualified_names[source_name]} and {name} are both named {source_name}"
            )
    if unused_filters := set(filters) - {*qualified_names, *qualified_names.values()}:
        log.warning("filters name no source: %s", ", ".join(sorted(unused_filters)))

    tables = {}
    for source_name, name in qualified_names.items():
        if spark.catalog.tableExists(name):
            predicate = filters.get(name, filters.get(source_name))
            tables[source_name] = lower_case_columns(
                scan_table(spark, name, predicate, run_date), name
            )
        else:
            log.warning("source %s is absent", name)
    return Sources(spark, tables)


def bare_name(name: str, suffix: str = "") -> str:
    return name.rpartition(".")[2].strip("`").lower().removesuffix(suffix.lower())


def expose_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any existing view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
