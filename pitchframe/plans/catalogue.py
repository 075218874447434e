"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchframe.plans import (
    ingestion,
    market,
    matches,
    models,
    names,
    odds,
    players,
    quality,
    refresh,
    standings,
    streams,
)

_MODULES = (
    ingestion,
    quality,
    players,
    market,
    names,
    matches,
    standings,
    odds,
    models,
    streams,
    refresh,
)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
