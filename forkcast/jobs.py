"""All jobs by name: each is a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forkcast.plans import comparison, encoding, feed, models, profiling, refresh, roundtrips, serving, similar, streams, suggestions

_MODULES = [profiling, encoding, roundtrips, similar, feed, models, streams, serving, refresh, comparison, suggestions]
_EXCLUDED = {"catalog", "training_rows", "fit_all", "holdout", "tune", "add_users", "encoded_ratings",
             "encode_from_csv", "write_training_csv", "quarantine_reviews"}


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plans modules, by function name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and name not in _EXCLUDED
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
            ):
                jobs[name] = fn
    return dict(sorted(jobs.items()))
