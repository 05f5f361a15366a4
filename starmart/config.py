"""Warehouse load configuration, read from TOML, JSON or YAML files."""

import json
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from starmart.sources.catalog import bare_name
from starmart.storage import files
from starmart.storage.spec import Partitioning, TableSpec

CONFIG_SETTING = "spark.starmart.config"
CONF_FOLDER = Path(__file__).parent / "conf"
STANDARD_CONFIG = str(CONF_FOLDER / "hr_warehouse.toml")
RECURRING_CONFIG = str(CONF_FOLDER / "recurring_load.toml")

# Maps tuning options in the ``settings`` section to Spark config keys.
_SPARK_SETTINGS = {
    "shuffle_partitions": "spark.sql.shuffle.partitions",
    "broadcast_threshold": "spark.sql.autoBroadcastJoinThreshold",
    "max_file_rows": "spark.sql.files.maxRecordsPerFile",
}
_DATE_LAYOUTS = {
    "partition_by_month": Partitioning.by_month,
    "partition_by_day": Partitioning.by_day,
}
_LAYOUTS = {
    "partition_by": Partitioning.by_column,
    "partition_by_id_block": Partitioning.by_id_block,
} | _DATE_LAYOUTS
_CREATED_TABLE = re.compile(
    r"(?i)\bCREATE\s+(?:\w+\s+){0,2}?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?(?:[\w`{}]+\.)*`?(\w+)"
)


class ConfigurationError(ValueError):
    """Raised when the configuration is missing or invalid."""


@dataclass(frozen=True)
class LoadConfig:
    """Source and target configuration for a load. See the README for each setting."""

    target_database: str
    target_catalog: str = "spark_catalog"
    target_root: str | None = None
    target_tables: tuple[TableSpec, ...] = ()
    source_database: str = "default"
    source_tables: tuple[str, ...] = ()
    source_filters: Mapping[str, str] = field(default_factory=dict)
    table_suffix: str = ""
    run_date: date | None = None
    data_model_csv_path: str | None = None
    env_name: str = "dev"
    settings: Mapping[str, int] = field(default_factory=dict)

    def qualified_sources(self, names: Sequence[str]) -> tuple[str, ...]:
        """Return ``source_tables`` if set, otherwise ``names`` with the source database and table suffix added."""
        defaults = (
            f"{self.source_database}.{name}{self.table_suffix}" for name in names
        )
        return tuple(self.source_tables or defaults)

    @property
    def spark_settings(self) -> dict[str, str]:
        tuning = {
            option: str(self.settings[name])
            for name, option in _SPARK_SETTINGS.items()
            if name in self.settings
        }
        return {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            **tuning,
        }


def read_config(spark: SparkSession, *paths: str, **overrides: Any) -> LoadConfig:
    """Read and merge config files in order. Later files take precedence, and ``overrides`` are applied last.

    ``paths`` defaults to the files listed in the Spark setting ``spark.starmart.config``.
    """
    paths = paths or tuple(filter(None, spark.conf.get(CONFIG_SETTING, "").split(",")))
    if not paths:
        raise ConfigurationError(
            f"no configuration file is named: pass one, or set {CONFIG_SETTING}"
        )
    values: dict[str, Any] = {}
    for layer in [*(read_document(spark, path) for path in paths), overrides]:
        for name, value in layer.items():
            if value is not None:
                values[name] = (
                    {**values.get(name, {}), **value}
                    if isinstance(value, Mapping)
                    else value
                )

    unknown = set(values) - {config_field.name for config_field in fields(LoadConfig)}
    unknown |= set(values.get("settings", {})) - {*_SPARK_SETTINGS, "salt_buckets"}
    if unknown:
        raise ConfigurationError(f"unknown settings: {', '.join(sorted(unknown))}")
    if "target_database" not in values:
        raise ConfigurationError("the configuration names no target_database")
    suffix = values.get("table_suffix", "")
    values["target_tables"] = tuple(
        _target(entry, suffix) for entry in values.get("target_tables", ())
    )
    values["settings"] = {
        name: int(value) for name, value in values.get("settings", {}).items()
    }
    if isinstance(values.get("run_date"), str):
        values["run_date"] = date.fromisoformat(values["run_date"])
    return LoadConfig(**values)


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Parse a config file from a local path or a URI on any file system Spark can access."""
    path = str(path)
    if ":/" in path:
        text = files.read_text(spark, path)
    else:
        text = Path(path).read_text(encoding="utf-8") if Path(path).is_file() else None
    if text is None:
        raise ConfigurationError(f"there is no file {path}")
    if path.endswith(".toml"):
        return tomllib.loads(text)
    if path.endswith(".json"):
        return json.loads(text)
    if not path.endswith((".yaml", ".yml")):
        raise ConfigurationError(f"{path} must end in .toml, .json, .yaml or .yml")
    try:
        import yaml
    except ImportError as error:
        raise ConfigurationError(f"reading {path} needs the PyYAML package") from error
    return yaml.safe_load(text) or {}


@cache
def standard_targets() -> dict[str, TableSpec]:
    """Return the seven table specs in the standard configuration, keyed by name."""
    entries = tomllib.loads(Path(STANDARD_CONFIG).read_text(encoding="utf-8"))[
        "target_tables"
    ]
    return {entry["name"]: _table_spec(entry) for entry in entries}


def _target(entry: Mapping[str, Any], suffix: str) -> TableSpec:
    """Build and validate a target spec. If omitted, ``keys`` is inherited from the standard table of the same name."""
    spec = _table_spec(entry)
    standard_spec = standard_targets().get(bare_name(spec.name, suffix))
    if standard_spec and "keys" not in entry:
        spec = replace(spec, keys=standard_spec.keys)
    if spec.keys and any(
        entry[name] not in spec.keys for name in _DATE_LAYOUTS if name in entry
    ):
        raise ConfigurationError(
            f"target {spec.name} can be partitioned only by one of its keys"
        )
    return spec


def _table_spec(entry: Mapping[str, Any]) -> TableSpec:
    """Build a table spec. The name defaults to the table created by ``ddl``, or is empty for other statements."""
    if not (entry.get("name") or entry.get("ddl")):
        raise ConfigurationError(
            f"a target table has neither a name nor a ddl statement: {dict(entry)}"
        )
    ddl_match = _CREATED_TABLE.search(entry.get("ddl") or "")
    return TableSpec(
        name=entry.get("name") or (ddl_match[1] if ddl_match else ""),
        columns=entry.get("columns"),
        keys=tuple(entry.get("keys") or ()),
        partitioning=next(
            (layout(entry[name]) for name, layout in _LAYOUTS.items() if name in entry),
            None,
        ),
        cluster_by=entry.get("cluster_by"),
        ddl=entry.get("ddl"),
    )
