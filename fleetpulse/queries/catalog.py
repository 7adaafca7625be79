"""Discover the predefined queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.queries import (
    activity,
    answering,
    grounding,
    ingest,
    quality,
    reliability,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            activity,
            quality,
            reliability,
            grounding,
            answering,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }
