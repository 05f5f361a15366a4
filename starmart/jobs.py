"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "warehouse",
    "storage",
    "timesheets",
    "audits",
    "reports",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Each job reads a directory of extracts and returns a DataFrame."""
    jobs = {}
    for package in (importlib.import_module(f"starmart.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(
                {
                    name: obj
                    for name, obj in vars(module).items()
                    if _is_job(obj, module_info.name)
                }
            )
    return jobs


def _is_job(obj: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module_name
        or obj.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(obj)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
