"""The catalogue of jobs that can be run by name."""

import functools
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortmill.session import apply_job_settings

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("cohortmill.plans", "cohortmill.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function of `(spark, data_dir)` in the catalogue, and run it with the job settings.

    Jobs that write also take `out_dir`, and those with random starts a `seed`.
    """

    @functools.wraps(function)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        apply_job_settings(spark)
        return function(spark, data_dir, *args, **options)

    _jobs[function.__name__] = run
    return run


def get_job_registry() -> dict[str, Job]:
    """All jobs by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))
