"""Registry of security event queries, discovered from each subpackage's ``queries`` module."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from doorward import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name.

    Each takes a SparkSession and a data directory; those that write tables also take ``out_dir``.
    """
    module_infos = (
        info
        for pkg in (plans, streaming)
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    )
    modules = [
        import_module(info.name)
        for info in module_infos
        if info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
