"""Caching for column expressions, since building each subexpression requires a JVM call."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Columns = TypeVar("Columns")


def built_once(build: Callable[Arguments, Columns]) -> Callable[Arguments, Columns]:
    """Memoize a column builder per JVM. Cached columns are valid in any session on that JVM."""
    cached_build = cache(lambda _jvm, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Columns:
        return cached_build(SparkContext._jvm, *args, **kwargs)

    return wrapper
