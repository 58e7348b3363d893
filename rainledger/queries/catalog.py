"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rainledger.queries import (
    alert_steps,
    calendar_steps,
    estimates,
    feeds,
    hydrology,
    jobs,
    load_steps,
    network,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    feeds,
    quality,
    reports,
    hydrology,
    network,
    estimates,
    streams,
    load_steps,
    calendar_steps,
    alert_steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
