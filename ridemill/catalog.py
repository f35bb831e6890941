"""All named queries. A query takes a session and the folder of input tables, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "sinks",
    "plans",
    "reports",
    "graph",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        importlib.import_module(f"ridemill.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
