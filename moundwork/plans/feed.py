"""Derived tables shared by most reports."""

from pyspark.sql import DataFrame

from moundwork.operators.appearances import aggregate_plate_appearances
from moundwork.operators.detail import sequence_roster_starts, build_roster_detail
from moundwork.operators.naming import ensure_names_from_codes
from moundwork.operators.summary import count_openers
from moundwork.operators.versions import current_pitches, select_fresh_openers
from moundwork.schema import APPEARANCE_KEY
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.responses import parse_named_pitches
from moundwork.sources.tables import Tables, declared_columns, with_name_column


class Feed(Tables):
    """Lazy query plans over the input tables. Request only the columns needed to prune the scan."""

    def starts(self, season: Season = DEFAULT_SEASON) -> DataFrame:
        """Return the sequenced plate appearances from roster pitchers' starts."""
        return sequence_roster_starts(self.pitches, self.roster, season)

    def detail(self, season: Season = DEFAULT_SEASON) -> DataFrame:
        """Return the bucketed opening pitches for roster pitchers."""
        return build_roster_detail(self.pitches, self.roster, self.codes, season)

    def counts(self, season: Season = DEFAULT_SEASON) -> DataFrame:
        """Count detail rows by pitcher, bucket and pitch name."""
        return count_openers(self.detail(season))

    def current(self, *columns: str) -> DataFrame:
        """Return the latest version of each pitch. ``pitch_name`` is null if the feed lacks it."""
        return current_pitches(with_name_column(self.pitches), columns)

    def current_named(self) -> DataFrame:
        """Return the declared columns of ``current``, deriving names from codes if the feed has none."""
        return ensure_names_from_codes(
            self.current(*declared_columns(self.pitches)), self.codes
        )

    def openers(self, *context_columns: str) -> DataFrame:
        """Return the 0-0 opening pitch of every regular-season plate appearance."""
        return select_fresh_openers(self.pitches, self.codes, context_columns)

    def appearances(self, *fact_columns: str) -> DataFrame:
        """Return one row per regular-season plate appearance."""
        return aggregate_plate_appearances(self.pitches, fact_columns)


def build_run_details(
    responses: DataFrame, roster: DataFrame, codes: DataFrame, season: Season
) -> DataFrame:
    """Build detail rows for each of the selected ``responses``, tagged with its ``run_date``."""
    pitches = parse_named_pitches(responses, codes, season)
    return build_roster_detail(pitches, roster, codes, season, scope=["run_date"])


def join_on_appearance(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two tables that each have one row per plate appearance.

    Both inputs are already partitioned by the join key, so a sort-merge join needs no shuffle.
    The hint stops Spark from broadcasting a narrow table whose size it underestimates.
    """
    return left.join(right.hint("merge"), APPEARANCE_KEY, "left")
