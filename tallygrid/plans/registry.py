"""Registry of built-in jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygrid.plans import (
    analyses,
    audits,
    estimates,
    reports,
    requests,
    stored,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (reports, requests, audits, analyses, estimates, stored, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
