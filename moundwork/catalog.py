"""Every job by name.

A job is a function of a session and an input folder that returns a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from moundwork import jobs, models, plans, quality, scouting, streaming

PACKAGES = (jobs, plans, quality, scouting, models, streaming)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
