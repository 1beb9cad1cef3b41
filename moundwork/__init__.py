"""Opening-pitch analytics for pitch-by-pitch baseball data, built on PySpark."""

from moundwork.season import Season
from moundwork.session import build_session

__all__ = ["Season", "build_session"]
