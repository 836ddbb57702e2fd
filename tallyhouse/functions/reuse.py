"""Memoization of large, constant column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def reused[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder, keyed by its arguments and the active SparkContext.

    Each expression node takes several JVM calls, which adds up to a second per reconciliation,
    and streaming jobs reconcile every micro-batch. Only expressions are cached, not data.
    """

    @lru_cache
    def cached_build(context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
