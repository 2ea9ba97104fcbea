"""Discover the built-in jobs and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.plans import (
    amounts,
    ingest,
    lending,
    model_choice,
    monitoring,
    prediction,
    preparation,
    quality,
    risk_factors,
    scorers,
    segments,
    shares,
    streams,
    study,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    study,
    ingest,
    quality,
    preparation,
    shares,
    amounts,
    risk_factors,
    prediction,
    lending,
    model_choice,
    segments,
    scorers,
    monitoring,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name, in module and definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
