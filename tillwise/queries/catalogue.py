"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in vars(importlib.import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and not name.startswith("_")
    }
