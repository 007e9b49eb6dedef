"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from clickdex.plans import (
    clicks,
    indexing,
    listing,
    logs,
    performance,
    searching,
    subjects,
    visitors,
)

QUERY_MODULES = (
    logs,
    clicks,
    performance,
    visitors,
    indexing,
    listing,
    searching,
    subjects,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` (``QUERY_MODULES`` by default), keyed by name."""
    return {
        name: function
        for module in modules or QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
