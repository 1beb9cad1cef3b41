"""Rank and number rows in groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when

PITCHER_DAY_KEY = ["pitcher", "game_date"]


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark applies the limit before the shuffle as well as after it, so a key with millions of
    rows shuffles only ``n`` of them from each input split.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_ties_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows for each key, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def sum_before(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the running sum of ``value`` over the key's preceding rows; 0 on its first row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_by_date(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Number each pitcher's rows from 1 by ``game_date``, then ``order_by``.

    Adds ``position`` and ``previous_date``, the preceding row's date. Rows are numbered within
    each day and offset by the row counts of earlier days, so no task sorts a whole career.
    """
    daily_offsets = (
        df.groupBy(*PITCHER_DAY_KEY)
        .count()
        .select(
            *PITCHER_DAY_KEY,
            sum_before("count", ["pitcher"], ["game_date"]).alias("_offset"),
            lag("game_date")
            .over(Window.partitionBy("pitcher").orderBy("game_date"))
            .alias("_previous_day"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*PITCHER_DAY_KEY).orderBy(*order_by)
    )
    previous_date = when(col("_place") == 1, col("_previous_day")).otherwise(
        col("game_date")
    )
    return (
        df.withColumn("_place", row_number)
        .join(daily_offsets, PITCHER_DAY_KEY)
        .select(
            *df.columns,
            (col("_offset") + col("_place")).alias("position"),
            previous_date.alias("previous_date"),
        )
    )
