"""Predefined queries over a directory of input tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "archive",
    "history",
    "registry",
    "observations",
    "dashboards",
    "spatial",
    "training",
    "scoring",
    "verification",
    "live",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
