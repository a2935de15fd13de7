"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import forecasts, league, matches, models, preparation, streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in (matches, league, preparation, models, forecasts, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
