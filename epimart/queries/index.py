"""Registry of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epimart.queries import (
    cleaning,
    ingest,
    loads,
    mart,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, cleaning, loads, mart, quality, reports, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }
