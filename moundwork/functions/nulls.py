"""Null checks and nulls-last sort expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, isnull, when


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the names of the null columns as a comma-separated string."""
    return concat_ws(",", *(when(isnull(name), name) for name in columns))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return when(F.abs(name) < float("inf"), col(name)).alias(name)


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]
