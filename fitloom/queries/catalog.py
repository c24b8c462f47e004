"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fitloom.queries import (
    classification,
    clustering,
    evaluation,
    ingest,
    preparation,
    regression,
    statistics,
    streams,
)

_MODULES = (
    ingest,
    preparation,
    statistics,
    regression,
    classification,
    clustering,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
