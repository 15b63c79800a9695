"""Registry of the built-in queries. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import queries as reports
from chartlake.models import queries as models
from chartlake.plans import queries as jobs
from chartlake.quality import queries as audits
from chartlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the `queries` modules, keyed by name."""
    return {
        name: function
        for module in (jobs, audits, reports, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
