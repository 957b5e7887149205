"""Registry of the batch jobs that run on input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rankseat.jobs import (
    allocation,
    audits,
    enrolment,
    intake,
    learning,
    maintenance,
    planning,
    relief,
    reports,
)

_MODULES = (
    intake,
    planning,
    allocation,
    enrolment,
    reports,
    relief,
    maintenance,
    audits,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
