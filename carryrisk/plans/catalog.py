"""Catalog of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carryrisk.plans import (
    evaluation,
    loans,
    losses,
    modelling,
    prices,
    ratings,
    report,
    storage,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            prices,
            storage,
            loans,
            ratings,
            evaluation,
            losses,
            modelling,
            report,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
