"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tablefit.plans import (
    classifiers,
    clustering,
    components,
    diagnostics,
    experiments,
    features,
    histories,
    ingest,
    personal,
    pictures,
    recognition,
    recommender,
    similarity,
)
from tablefit.streaming import pages as page_streams
from tablefit.streaming import pictures as picture_streams
from tablefit.streaming import ratings as rating_streams

Job = Callable[..., DataFrame]

MODULES = (
    ingest,
    features,
    classifiers,
    experiments,
    diagnostics,
    histories,
    recommender,
    personal,
    similarity,
    clustering,
    pictures,
    components,
    recognition,
    page_streams,
    rating_streams,
    picture_streams,
)


def _is_job(function: Callable) -> bool:
    """Check that a function is public, takes `spark, source` first and returns a DataFrame."""
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = discover_jobs(MODULES)
