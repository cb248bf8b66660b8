"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import pitchwire.queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all functions defined in the query subpackages, keyed by name."""
    modules = pkgutil.iter_modules(pitchwire.queries.__path__, "pitchwire.queries.")
    return {
        name: function
        for module_info in modules
        if module_info.ispkg
        for name, function in vars(import_module(module_info.name)).items()
        if inspect.isfunction(function) and function.__module__ == module_info.name
    }
