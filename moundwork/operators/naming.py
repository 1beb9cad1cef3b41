"""Resolve pitch names from the feed and the pitch code lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from moundwork.functions.names import stripped
from moundwork.operators.joins import lookup_join


def is_identified(pitches: DataFrame) -> Column:
    """Return true where the feed identified the pitch.

    This requires a non-null name, which may be blank. A code is sufficient only when the feed has
    no ``pitch_name`` column.
    """
    return col(
        "pitch_name" if "pitch_name" in pitches.columns else "pitch_type"
    ).isNotNull()


def with_full_name(
    pitches: DataFrame, codes: DataFrame, spread: str = "game_pk"
) -> DataFrame:
    """Add the lookup's ``full_name`` by exact match on ``pitch_type``; null for unknown codes."""
    return lookup_join(pitches, codes, ["pitch_type"], "left", spread=[spread])


def decoded_name() -> Column:
    """Return the lookup's name, falling back to the raw code. Requires ``with_full_name``."""
    return coalesce("full_name", "pitch_type")


def resolved_name() -> Column:
    """Return the feed's name if non-blank, else the decoded name. Requires ``with_full_name``."""
    return coalesce(stripped("pitch_name"), decoded_name())


def resolve_names(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Set ``pitch_name`` to the display name used in reports, which may be null."""
    name = resolved_name() if "pitch_name" in pitches.columns else decoded_name()
    return (
        with_full_name(pitches, codes).withColumn("pitch_name", name).drop("full_name")
    )


def ensure_names_from_codes(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``pitch_name`` if the column is missing, so the feed can be unioned with named rows."""
    return pitches if "pitch_name" in pitches.columns else resolve_names(pitches, codes)


def fill_missing_names(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Derive names from codes for rows whose source had no name column (``has_pitch_name``)."""
    name = when(col("has_pitch_name"), col("pitch_name")).otherwise(decoded_name())
    named_pitches = with_full_name(pitches, codes).withColumn("pitch_name", name)
    return named_pitches.drop("full_name", "has_pitch_name")
