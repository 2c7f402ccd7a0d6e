"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadmood.plans import (
    collection,
    communities,
    distributions,
    maintenance,
    posts,
    scoring,
    streams,
    text,
    trends,
)

_QUERY_MODULES = (
    trends,
    communities,
    distributions,
    posts,
    text,
    scoring,
    collection,
    maintenance,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
