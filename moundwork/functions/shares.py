"""Group totals, shares and percentage rounding for published output."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, struct, try_divide


def total_within(*keys: str, of: Column | str = "count") -> Column:
    """Sum a column over a window partitioned by ``keys``. Intended for pre-aggregated rows."""
    return F.sum(of).over(Window.partitionBy(*keys))


def share_within(*keys: str, of: str = "count") -> Column:
    """Return each value as an unrounded fraction of its group total; null if the total is 0."""
    return try_divide(col(of), total_within(*keys, of=of))


def rounded_pct(share: Column) -> Column:
    """Convert a fraction to a one-decimal percentage, rounding half to even: 5/16 gives 31.2.

    The order of the two multiplications is part of the published format. Using ``bround`` or
    multiplying by 1000 changes some results by 0.1, such as 17/2000 and 23/80.
    """
    return rint(share * 100 * 10) / 10


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and precision loss."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def most_frequent_sort_key(count_col: str = "count", *extra_cols: str) -> Column:
    """Build a struct sort key whose minimum is the highest count; ties break on ``pitch_name``."""
    return struct((-col(count_col)).alias("rank"), "pitch_name", count_col, *extra_cols)
