"""Discovery of predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "alerting",
    "loading",
    "coverage",
    "schedules",
    "history",
    "patterns",
    "live",
    "predictions",
    "checker",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"gapwatch.plans.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
