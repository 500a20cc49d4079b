"""Discovery of named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from spokehouse import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    topics = [
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    ]
    modules = [import_module(f"{plans.__name__}.{topic}.queries") for topic in topics]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
