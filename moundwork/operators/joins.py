"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from moundwork.operators.sizing import fits_broadcast

NUM_SALTS = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` with few rows per key, as an inner or left-sided join.

    A lookup table within the broadcast threshold is broadcast. A larger one is replicated once per
    salt, and ``df`` is salted with a hash of its ``spread`` columns. Hashing keeps task retries
    deterministic. No downstream operator can reuse the salted partitioning, which leaves adaptive
    query execution free to split partitions that are still skewed.

    Spark's size estimates for derived tables are unreliable. If a stored table is known to be at
    least as large, pass it as ``sized_like`` to use its size for the broadcast check instead.
    """
    if fits_broadcast(lookup if sized_like is None else sized_like):
        return df.join(broadcast(lookup), list(join_keys), how)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    salted = df.withColumn("_salt", pmod(xxhash64(*spread), lit(NUM_SALTS)).cast("int"))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
