"""A mergeable quantile sketch stored as DataFrame rows of counts in logarithmically spaced bins.

Implements DDSketch (Masson, Rim and Lee, 2019). Every quantile has a relative error of at most
``ACCURACY``. Sketches merge by summing counts, so the result is independent of partitioning and
task retries, and a group of any size needs at most about two thousand bins.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

ACCURACY = 0.01
# Values below this threshold are treated as zero and go in the null bin.
SMALLEST = 1e-6

_GAMMA = (1 + ACCURACY) / (1 - ACCURACY)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` for each group, ignoring nulls."""
    value = col(value_col)
    bin_index = when(value >= SMALLEST, ceil(log(value) / math.log(_GAMMA)))
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial sketches, such as per-source or per-delivery ones, into one per group."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketch: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*group_cols)
    bin_value = coalesce(2 * F.pow(lit(_GAMMA), "bin") / (1 + _GAMMA), lit(0.0))
    cumulative_df = sketch.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bin"))
            / F.sum("count").over(window),
            "value": bin_value,
        }
    )
    quantile_cols = [
        F.min(when(col("reached") >= probability, col("value"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
