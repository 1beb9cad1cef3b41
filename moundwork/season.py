"""Date range and game type filters that select the games a job reports on."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Season:
    """An inclusive date range and an exact game type. ``None`` leaves a field unconstrained."""

    start: date | None = date(2026, 3, 1)
    end: date | None = date(2026, 12, 31)
    game_type: str | None = "R"

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the season starts on {self.start}, after its end on {self.end}"
            )

    def covers_date(self) -> Column:
        """Return a predicate that is true where ``game_date`` is non-null and in range."""
        game_date = col("game_date")
        in_range = game_date.isNotNull()
        if self.start:
            in_range &= game_date >= self.start
        if self.end:
            in_range &= game_date <= self.end
        return in_range

    def covers_game_type(self) -> Column:
        """Return a predicate for an exact match on ``game_type``, if one is configured."""
        return (
            lit(True) if self.game_type is None else col("game_type") == self.game_type
        )

    def covers(self) -> Column:
        """Return a predicate that is true where both the date and game type match this season."""
        return self.covers_date() & self.covers_game_type()


DEFAULT_SEASON = Season()
ALL_REGULAR_SEASONS = Season(start=None, end=None)
ALL_GAMES = Season(start=None, end=None, game_type=None)
