"""Discovery of predefined queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "reports",
    "analytics",
    "models",
    "audits",
    "plans",
    "maintenance",
    "streaming",
    "sources",
    "operators",
    "functions",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name. Each takes a session and a data directory, and returns a DataFrame."""
    modules = [
        import_module(f"viewledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
