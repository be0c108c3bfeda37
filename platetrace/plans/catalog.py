"""Registry of the built-in queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from platetrace.plans import (
    companions,
    detection,
    estimates,
    exports,
    flow,
    loading,
    models,
    movement,
    operation,
    quality,
    steps,
    streams,
    suspects,
)

MODULES = (
    operation,
    loading,
    detection,
    suspects,
    flow,
    companions,
    movement,
    quality,
    exports,
    streams,
    estimates,
    models,
    steps,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
