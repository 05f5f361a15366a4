"""Config-driven batch load that builds five dimensions and two fact tables from ten sources.

:func:`run_load` runs the stages in order, and each can also be called on its own. Stages don't checkpoint their
progress. Every write is idempotent, so an interrupted load can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.config import (
    ConfigurationError,
    LoadConfig,
    read_config,
    standard_targets,
)
from starmart.functions.keys import with_hashed_keys
from starmart.operators.salting import Salting
from starmart.session import session_settings
from starmart.sources.catalog import bare_name, scan_sources
from starmart.sources.schemas import SOURCE_NAMES
from starmart.sources.source_set import Sources, row_counts
from starmart.storage.loads import can_upsert
from starmart.storage.table import Database, Table
from starmart.warehouse.erasure import exclude_erased_from_sources
from starmart.warehouse.table_loads import (
    DIMENSIONS,
    FACTS,
    store_dimension,
    store_fact,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """All target tables keyed by bare name, and the names of the tables written by this load."""

    tables: Mapping[str, Table]
    loaded: tuple[str, ...]


def run_load(
    spark: SparkSession,
    config: LoadConfig | None = None,
    on_stored: Callable[[str], None] | None = None,
) -> LoadResult:
    """Run all load stages. If ``config`` is omitted, read the configuration files specified in the session.

    ``on_stored`` is called with each table's bare name after it is written; an exception there aborts the load.
    """
    config = config or read_config(spark)
    log.info("loading %s in environment %s", config.target_database, config.env_name)
    with session_settings(spark, config.spark_settings):
        tables = create_targets(spark, config)
        sources = load_sources(spark, config)
        filtered_sources = exclude_erased_from_sources(
            target_database(spark, config), sources
        )
        dimensions = build_dimensions(filtered_sources)
        counts = log_row_counts(sources)
        facts = build_facts_for_write(
            filtered_sources, config.settings.get("salt_buckets", 1), counts
        )
        return LoadResult(
            tables, store_targets(spark, tables, dimensions, facts, on_stored)
        )


def target_database(spark: SparkSession, config: LoadConfig) -> Database:
    return Database.ensure(
        spark, f"{config.target_catalog}.{config.target_database}", config.target_root
    )


def create_targets(spark: SparkSession, config: LoadConfig) -> dict[str, Table]:
    """Create the database and any missing target tables that have a definition, leaving existing ones unchanged.

    DDL statements run in their configured order, after the tables defined by column lists are created. A keyed
    dimension that doesn't support upserts is rejected here, before any rows are written.
    """
    database = target_database(spark, config)
    if not any(spec.columns or spec.ddl for spec in config.target_tables):
        log.warning("the configuration defines no target tables")
    valid_specs = []
    for spec in config.target_tables:
        if spec.columns or spec.ddl or database.has_table(spec.name):
            valid_specs.append(spec)
        else:
            log.warning("skipping target %s, which has no definition", spec.name)
    targets = run_concurrently(
        spark, database.table, [spec for spec in valid_specs if not spec.ddl]
    )
    for spec in (spec for spec in valid_specs if spec.ddl):
        if spec.name:
            targets.append(database.table(spec))
        else:
            database.execute(spec.ddl)
    tables = {bare_name(table.name, config.table_suffix): table for table in targets}
    for name in DIMENSIONS.keys() & tables.keys():
        if tables[name].keys and not can_upsert(tables[name]):
            raise ConfigurationError(
                f"{name} can't be upserted: it needs Parquet, no buckets, one partition column"
            )
    return tables


def load_sources(
    spark: SparkSession, config: LoadConfig, names: Sequence[str] = SOURCE_NAMES
) -> Sources:
    """Read the configured source tables that exist in the catalog, applying each table's filter."""
    tables = config.qualified_sources(names)
    return scan_sources(
        spark, tables, config.source_filters, config.run_date, config.table_suffix
    )


def log_row_counts(sources: Sources) -> dict[str, int]:
    """Log and return the row count of each source."""
    counts = dict(row_counts(sources).collect())
    for name, count in counts.items():
        log.info("source %s: read %d rows", name, count)
    return counts


def build_dimensions(sources: Sources) -> dict[str, DataFrame]:
    """Build the dimensions whose main source is present. Only ``employees`` is required."""
    sources.required("employees")
    return {
        name: builder.build(sources)
        for name, builder in DIMENSIONS.items()
        if builder.main_source in sources
    }


def build_facts(sources: Sources, salt_buckets: int = 1) -> dict[str, DataFrame]:
    """Build the facts whose main source is present. The job lookup uses ``salt_buckets`` buckets per employee."""
    return {
        name: with_hashed_keys(df)
        for name, df in build_facts_for_write(sources, salt_buckets).items()
    }


def build_facts_for_write(
    sources: Sources, salt_buckets: int = 1, counts: Mapping[str, int] | None = None
) -> dict[str, DataFrame]:
    """Like :func:`build_facts`, but defer key hashing until write time. Pass source row ``counts`` to avoid a scan."""
    builders = {
        name: builder.build
        for name, builder in FACTS.items()
        if builder.main_source in sources
    }
    if build_work_fact := builders.get("fact_employee_work"):
        builders["fact_employee_work"] = partial(
            build_work_fact, salting=Salting(default=salt_buckets), counts=counts
        )
    return {name: build(sources) for name, build in builders.items()}


def store_targets(
    spark: SparkSession,
    tables: Mapping[str, Table],
    dimensions: Mapping[str, DataFrame],
    facts: Mapping[str, DataFrame],
    on_stored: Callable[[str], None] | None = None,
) -> tuple[str, ...]:
    """Upsert the dimensions concurrently, then append the facts, so no fact is written before its dimension rows."""

    def store_table(name: str) -> str:
        # Builders guarantee uniqueness on the standard key, but not necessarily on a custom configured key.
        is_unique = name in standard_targets() and set(
            standard_targets()[name].keys
        ) <= set(tables[name].keys)
        if name in dimensions:
            store_dimension(tables[name], dimensions[name], is_unique)
        else:
            store_fact(tables[name], facts[name], is_unique)
        if on_stored:
            on_stored(name)
        return name

    for name in sorted({*dimensions, *facts} - set(tables)):
        log.warning("%s isn't stored, because no such target is configured", name)
    stored_dimensions = run_concurrently(
        spark, store_table, [name for name in dimensions if name in tables]
    )
    return (
        *stored_dimensions,
        *(store_table(name) for name in facts if name in tables),
    )
