"""Registry of reports, dry runs and replays by name. Each takes ``(spark, data_dir)``."""

from collections.abc import Callable
from inspect import getdoc, signature

from pyspark.sql import DataFrame

from tapeline import jobs, plans, streaming
from tapeline.jobs.nightly import DAILY_REPORTS

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, plans, streaming)
    for name in package.__all__
}


def get_report_summary(name: str) -> str:
    """Return the first line of the report's docstring."""
    return getdoc(REPORTS[name]).splitlines()[0]


def accepts_date(name: str) -> bool:
    """Return whether the report accepts a trade date or a training cutoff date."""
    return name in DAILY_REPORTS or len(signature(REPORTS[name]).parameters) > 2
