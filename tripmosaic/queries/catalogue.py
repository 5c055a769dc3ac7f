"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmosaic.queries import (
    cleaning,
    exploration,
    features,
    models,
    runs,
    segments,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in (runs, exploration, cleaning, features, models, segments, streams)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
