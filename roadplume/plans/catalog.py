"""Catalog of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadplume.plans import (
    analyst,
    bridges,
    cells,
    hotspot,
    lanes,
    models,
    shapes,
    stores,
    street_map,
    vehicles,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            hotspot,
            lanes,
            bridges,
            cells,
            shapes,
            street_map,
            vehicles,
            models,
            stores,
            analyst,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
