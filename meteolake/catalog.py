"""Catalog of named queries. Each takes a SparkSession and a directory of lake tables and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "quality",
    "analytics",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"meteolake.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
