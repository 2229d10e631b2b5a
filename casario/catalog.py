"""Registry of all runnable queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casario.plans import (
    crawl,
    estimates,
    extraction,
    harvest,
    market,
    monitoring,
    predictions,
    stages,
    storage,
    warehouse,
)
from casario.streaming import bronze, captures

MODULES = (
    harvest,
    extraction,
    crawl,
    storage,
    warehouse,
    monitoring,
    market,
    estimates,
    predictions,
    stages,
)
STREAM_MODULES = (captures, bronze)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions by name. Each takes ``(spark, data_dir)`` and optional settings."""
    return {
        name: function
        for module in (*MODULES, *STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
