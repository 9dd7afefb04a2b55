"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from valence.plans import (
    changes,
    degrees,
    estimates,
    loading,
    models,
    report,
    streams,
    structure,
    traversals,
)

_MODULES = (
    report,
    loading,
    degrees,
    structure,
    changes,
    streams,
    traversals,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
