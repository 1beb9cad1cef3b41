"""Aggregate pitches into pitch mix summaries.

Rows are aggregated before any window function runs, so each window partition has one row per
pitch name regardless of the pitcher's volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moundwork.functions.shares import rounded_pct, share_within

SUMMARY_KEY = ["pitcher", "bucket", "pitch_name"]


def count_openers(detail: DataFrame, owner: Sequence[str] = ("pitcher",)) -> DataFrame:
    """Count detail rows by the ``owner`` columns, bucket and pitch name, excluding null names."""
    named_openers = detail.filter(col("pitch_name").isNotNull())
    return named_openers.groupBy(*owner, "bucket", "pitch_name").count()


def with_pct(counts: DataFrame, owner: Sequence[str] = ("pitcher",)) -> DataFrame:
    """Add ``pct``: each count as a percentage of the total for its ``owner`` and bucket."""
    return counts.withColumn("pct", rounded_pct(share_within(*owner, "bucket")))


def summarize(detail: DataFrame, owner: Sequence[str] = ("pitcher",)) -> DataFrame:
    """Compute the count and percentage of each opening pitch per ``owner`` and bucket."""
    return with_pct(count_openers(detail, owner), owner)


def compute_pitch_mix(
    df: DataFrame, keys: Sequence[str], name_column: str = "pitch_name"
) -> DataFrame:
    """Compute each name's ``count`` and unrounded ``share`` within each group of ``keys``."""
    return (
        df.groupBy(*keys, name_column).count().withColumn("share", share_within(*keys))
    )


def diff_summaries(**summaries: DataFrame) -> DataFrame:
    """Return the rows that differ between two summaries passed as keyword arguments.

    A summary passed as ``old`` appears as ``old_count`` and ``old_pct``, null where it has no row.
    """
    left_prefix, right_prefix = summaries
    left, right = (
        summary.withColumnsRenamed({"count": f"{prefix}_count", "pct": f"{prefix}_pct"})
        for prefix, summary in summaries.items()
    )
    same_count = col(f"{left_prefix}_count").eqNullSafe(col(f"{right_prefix}_count"))
    same_pct = col(f"{left_prefix}_pct").eqNullSafe(col(f"{right_prefix}_pct"))
    return left.join(right, SUMMARY_KEY, "full").filter(~(same_count & same_pct))
