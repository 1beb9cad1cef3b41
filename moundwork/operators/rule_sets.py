"""Assign openers to buckets using situation rule sets stored in a table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
)

from moundwork.operators.joins import lookup_join
from moundwork.operators.naming import resolve_names
from moundwork.operators.sequence import is_fresh_opener
from moundwork.operators.summary import SUMMARY_KEY, with_pct
from moundwork.storage.workspace import materialize

# The only opener columns that a rule can match on.
SITUATION_COLUMNS = ["inning", "pa_order", "slot_seq"]

# Rules are joined to situations by inning, with the join key clamped to these bounds.
_FIRST_KEY, _LAST_KEY = 0, 10


def summarize_rule_sets(
    starts: DataFrame, codes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build one summary per rule set in a single pass over the sequenced ``starts``."""
    counts = materialize(
        resolve_names(starts.filter(is_fresh_opener()), codes)
        .filter(col("pitch_name").isNotNull())
        .groupBy("pitcher", "pitch_name", *SITUATION_COLUMNS)
        .count()
    )
    labels = materialize(
        label_situations(counts.select(*SITUATION_COLUMNS).distinct(), rules)
    )
    totals = (
        lookup_join(counts, labels, SITUATION_COLUMNS, spread=["pitcher"])
        .groupBy("rule_set", *SUMMARY_KEY)
        .agg(F.sum("count").alias("count"))
    )
    return with_pct(totals, ["rule_set", "pitcher"])


def label_situations(situations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``bucket`` of the lowest-id matching rule for each situation and ``rule_set``."""
    min_key = _inning_key(coalesce("inning_min", lit(_FIRST_KEY)))
    max_key = _inning_key(coalesce("inning_max", lit(_LAST_KEY)))
    slot = col("slot_seq")
    return (
        rules.withColumn("inning_key", explode(sequence(min_key, max_key)))
        .join(
            situations.withColumn("inning_key", _inning_key(col("inning"))),
            "inning_key",
        )
        .filter(
            _within_rule_bounds("inning")
            & _within_rule_bounds("pa_order")
            & (slot == coalesce("slot_wanted", slot))
        )
        .groupBy(*SITUATION_COLUMNS, "rule_set")
        .agg(min_by("bucket_label", "rule_id").alias("bucket"))
        .filter(col("bucket").isNotNull())
    )


def _inning_key(inning: Column) -> Column:
    return least(greatest(inning, lit(_FIRST_KEY)), lit(_LAST_KEY))


def _within_rule_bounds(name: str) -> Column:
    return col(name).between(
        coalesce(f"{name}_min", name), coalesce(f"{name}_max", name)
    )
