"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries import (
    files,
    generation,
    jobs,
    model,
    panel,
    prices,
    scenarios,
    trends,
    updates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        files,
        generation,
        prices,
        panel,
        trends,
        model,
        scenarios,
        jobs,
        updates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
