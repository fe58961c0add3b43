"""Batch job discovery. A job is a public function that takes ``spark`` and ``source`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("feeds", "orders", "plans", "serving", "reports", "models")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    jobs_by_name = {}
    for package in (
        importlib.import_module(f"ledgerloom.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs_by_name[name] = function
    return jobs_by_name
