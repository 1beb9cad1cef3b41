"""Applying later changes to single pitches.

A corrected pitch table remembers which correction decided each row, and keeps withdrawn pitches
as marked rows. Corrections can therefore be applied in any order and any number of times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from moundwork.functions.nulls import all_not_null, nulls_last
from moundwork.operators.ranking import first_rows
from moundwork.schema import (
    PITCH_KEY,
    DECLARED_SCHEMA,
    FETCHED_PITCHES_SCHEMA,
    PITCH_CORRECTIONS_SCHEMA,
    PLACEMENT_COLUMNS,
)

# A row of a corrected table is either a correction or a fetched pitch.
CORRECTED_PITCHES_SCHEMA = PITCH_CORRECTIONS_SCHEMA | FETCHED_PITCHES_SCHEMA


def correction_rejection_reason() -> Column:
    """Return the reason a correction is invalid, or null if it is valid."""
    change_kind = col("change_kind")
    return (
        when(~all_not_null(PITCH_KEY), "incomplete_address")
        .when(
            change_kind.isNull() | ~change_kind.isin("upsert", "delete"), "unknown_kind"
        )
        .when(
            (change_kind == "upsert") & ~all_not_null(PLACEMENT_COLUMNS),
            "incomplete_pitch",
        )
    )


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.filter(correction_rejection_reason().isNull())


def filter_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the invalid corrections, with the rejection reason in ``problem``."""
    return corrections.withColumn("problem", correction_rejection_reason()).filter(
        "problem IS NOT NULL"
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by pitch key, keeping the latest correction or, if none, the latest fetch."""
    tiebreakers = [
        desc_nulls_last("change_kind"),
        desc("fetched_at"),
        *nulls_last(DECLARED_SCHEMA),
    ]
    return _deduplicate_by_precedence(versions, *tiebreakers)


def apply_pitch_corrections(
    pitches: DataFrame, valid_corrections: DataFrame
) -> DataFrame:
    """Apply ``valid_corrections`` to uncorrected current pitches and return the declared columns."""
    unchanged = pitches.join(
        valid_corrections.select(*PITCH_KEY).distinct(), PITCH_KEY, "left_anti"
    )
    upserted = filter_active_pitches(_deduplicate_by_precedence(valid_corrections))
    # A union inherits task sizing from its first input, and pitches far outnumber corrections.
    return unchanged.select(*DECLARED_SCHEMA).unionByName(
        upserted.select(*DECLARED_SCHEMA)
    )


def filter_active_pitches(corrected_pitches: DataFrame) -> DataFrame:
    """Return the non-deleted pitches, with the ``correction_id`` that last set each one."""
    is_deleted = col("change_kind").eqNullSafe("delete")
    return corrected_pitches.filter(~is_deleted).select(
        *DECLARED_SCHEMA, "correction_id"
    )


def _deduplicate_by_precedence(versions: DataFrame, *tiebreakers: Column) -> DataFrame:
    precedence = [desc_nulls_last("corrected_at"), desc_nulls_last("correction_id")]
    return first_rows(versions, PITCH_KEY, [*precedence, *tiebreakers])
