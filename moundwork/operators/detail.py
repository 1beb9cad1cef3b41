"""Build the detail table: the opening pitch of each early-game situation in each start."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from moundwork.functions.buckets import (
    STANDARD_BUCKETS,
    BucketRule,
    first_matching_label,
)
from moundwork.operators.naming import resolve_names
from moundwork.operators.roster import reduce_for_roster
from moundwork.operators.sequence import (
    is_fresh_opener,
    select_opener_candidates,
    sequence_starts,
)
from moundwork.operators.starts import filter_season_pitches
from moundwork.schema import DETAIL_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season


def sequence_season_starts(
    pitches: DataFrame, season: Season, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the sequenced plate appearances of every start in the season."""
    return sequence_starts(
        select_opener_candidates(filter_season_pitches(pitches, season), scope), scope
    )


def sequence_roster_starts(
    pitches: DataFrame, roster: DataFrame, season: Season
) -> DataFrame:
    """Apply ``sequence_season_starts`` to the pitchers on the roster."""
    return reduce_for_roster(
        pitches, roster, lambda df: sequence_season_starts(df, season)
    )


def with_bucket(
    sequenced: DataFrame, rules: Sequence[BucketRule] = STANDARD_BUCKETS
) -> DataFrame:
    """Add ``bucket``: the first matching rule's label for a 0-0 opener, and null otherwise."""
    return sequenced.withColumn(
        "bucket", when(is_fresh_opener(), first_matching_label(rules))
    )


def filter_bucketed(
    sequenced: DataFrame, rules: Sequence[BucketRule] = STANDARD_BUCKETS
) -> DataFrame:
    """Add ``bucket`` and drop the rows where it is null."""
    return with_bucket(sequenced, rules).filter(col("bucket").isNotNull())


def build_league_detail(
    pitches: DataFrame,
    codes: DataFrame,
    season: Season = DEFAULT_SEASON,
    scope: Sequence[str] = (),
    rules: Sequence[BucketRule] = STANDARD_BUCKETS,
) -> DataFrame:
    """Build the detail table for every pitcher in ``pitches``, separately for each ``scope``."""
    bucketed = filter_bucketed(sequence_season_starts(pitches, season, scope), rules)
    return resolve_names(bucketed, codes).select(*scope, *DETAIL_SCHEMA)


def build_roster_detail(
    pitches: DataFrame,
    roster: DataFrame,
    codes: DataFrame,
    season: Season = DEFAULT_SEASON,
    scope: Sequence[str] = (),
    rules: Sequence[BucketRule] = STANDARD_BUCKETS,
) -> DataFrame:
    """Apply ``build_league_detail`` to the pitchers on the roster."""
    return reduce_for_roster(
        pitches, roster, lambda df: build_league_detail(df, codes, season, scope, rules)
    )
