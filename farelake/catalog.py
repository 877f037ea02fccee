"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "operators",
    "plans",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "estimates",
    "network",
    "models",
)


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions of `module` in definition order, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Return the queries from each package's `queries` module, keyed by name."""
    modules = (import_module(f"farelake.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
