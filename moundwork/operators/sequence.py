"""Sequence the events within each outing.

Pitch rows are reduced to one candidate per plate appearance before any shuffle. Window functions
then run over the candidates of one outing, so partition size is bounded by the length of a game
regardless of duplicate pitches.

``scope`` lists extra partition columns, such as a run date, whose values are processed separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    dense_rank,
    lit,
    row_number,
    when,
)

from moundwork.functions.nulls import nulls_last
from moundwork.functions.outcomes import is_zero_zero_count
from moundwork.operators.naming import is_identified
from moundwork.operators.ranking import first_rows
from moundwork.schema import APPEARANCE_KEY, HALF_INNING_KEY, OUTING_KEY

# Sort order within a plate appearance. Columns after the first break ties between versions.
PITCH_ORDER = ["pitch_number", "balls", "strikes", "pitch_name", "pitch_type"]

# The game context of a plate appearance. Its rows nearly always agree on these columns.
CONTEXT_COLUMNS = ["game_date", "inning", "inning_topbot"]


def opener_order(pitches: DataFrame) -> list[Column]:
    """Return a sort order that puts the earliest identified pitch first."""
    order_columns = [name for name in PITCH_ORDER if name in pitches.columns]
    return [is_identified(pitches).desc(), *nulls_last(order_columns)]


def select_opener_candidates(
    pitches: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the single opener candidate for each plate appearance and game context.

    A plate appearance without an identified pitch keeps a row, because it still counts in the
    sequence. Reapplying this to candidates, alone or with more pitches, is lossless.
    """
    keys = [*APPEARANCE_KEY, *CONTEXT_COLUMNS, *scope]
    order_columns = [name for name in PITCH_ORDER if name in pitches.columns]
    return first_rows(
        pitches.select(*keys, *order_columns), keys, opener_order(pitches)
    )


def with_start_flag(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``in_start``: whether the outing has a first-inning row, even for a reliever."""
    # Match the ordering that with_pa_order needs so that both windows share one sort.
    outing_window = (
        Window.partitionBy(*scope, *OUTING_KEY)
        .orderBy("inning", "inning_topbot", "at_bat_number")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumn("in_start", bool_or(col("inning") == 1).over(outing_window))


def with_pa_order(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``pa_order``: the plate appearance's 1-based rank within the pitcher's half-inning."""
    half_inning_window = Window.partitionBy(*scope, *HALF_INNING_KEY).orderBy(
        "at_bat_number"
    )
    return df.withColumn(
        "pa_order", dense_rank().over(half_inning_window).cast("bigint")
    )


def with_first_pitch(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``first_pitch``: true on the earliest identified pitch of each plate appearance."""
    appearance_window = Window.partitionBy(*scope, *APPEARANCE_KEY).orderBy(
        *opener_order(df), *nulls_last(CONTEXT_COLUMNS)
    )
    is_first = row_number().over(appearance_window) == 1
    return df.withColumn("first_pitch", is_identified(df) & is_first)


def is_fresh_opener() -> Column:
    """Return true for a plate appearance's first pitch if it was thrown on a 0-0 count."""
    return col("first_pitch") & is_zero_zero_count()


def is_leadoff() -> Column:
    """Return true for the 0-0 opener to the pitcher's first batter of a half-inning."""
    return is_fresh_opener() & (col("pa_order") == 1)


def with_slot_seq(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``slot_seq``: each leadoff's 0-based index in the outing, and -1 on every other row."""
    cumulative_window = (
        Window.partitionBy(*scope, *OUTING_KEY)
        .orderBy("at_bat_number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slot = when(
        is_leadoff(), count_if(is_leadoff()).over(cumulative_window) - 1
    ).otherwise(-1)
    return df.withColumn("slot_seq", slot)


def sequence_outings(candidates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``pa_order``, ``first_pitch`` and ``slot_seq``.

    Candidates that are already partitioned by outing are not shuffled again.
    """
    return with_slot_seq(
        with_first_pitch(with_pa_order(candidates, scope), scope), scope
    )


def sequence_starts(candidates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Filter to starts and apply ``sequence_outings``, using a single shuffle."""
    starts = with_start_flag(candidates, scope).filter("in_start").drop("in_start")
    return sequence_outings(starts, scope)


def flag_first_pitches(pitches: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add ``first_pitch`` to unreduced pitch rows without dropping any.

    The ``id_columns`` distinguish duplicate rows. Joining the first pitches back on them spreads
    even a pitch with millions of duplicates across all tasks, which a window could not do.
    """
    join_keys = [*id_columns, *APPEARANCE_KEY]
    first_pitches = first_rows(
        pitches.filter(is_identified(pitches)),
        APPEARANCE_KEY,
        [*opener_order(pitches), *id_columns],
    ).select(*join_keys, lit(True).alias("first_pitch"))
    return pitches.join(first_pitches.hint("merge"), join_keys, "left").select(
        *pitches.columns, col("first_pitch").isNotNull().alias("first_pitch")
    )
