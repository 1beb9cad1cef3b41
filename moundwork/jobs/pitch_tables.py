"""Load and compact the pitch table."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.functions.nulls import all_not_null, null_column_names
from moundwork.operators.roster import filter_to_roster
from moundwork.plans.feed import Feed
from moundwork.schema import PITCHES_SCHEMA, PLACEMENT_COLUMNS, ROW_INDEX
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.tables import declared_columns
from moundwork.storage.results import write_result
from moundwork.storage.workspace import new_scratch_path


def scan_pitches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    pitchers: DataFrame | None = None,
) -> DataFrame:
    """Load pitches in the season's date range for ``pitchers`` (default: the roster).

    Rows missing values required to assign them to an outing go to ``<out_dir>/quarantine``
    without failing the job. ``missing_columns`` lists the required columns that are null.
    """
    feed = Feed(spark, data_dir)
    invalid_pitches = feed.pitches.filter(~all_not_null(PLACEMENT_COLUMNS)).select(
        declared_columns(feed.pitches)
    )
    write_result(
        invalid_pitches.withColumn(
            "missing_columns", null_column_names(PLACEMENT_COLUMNS)
        ),
        f"{out_dir or new_scratch_path(spark, 'scan')}/quarantine",
    )
    return filter_season_pitches(
        feed.pitches, feed.roster if pitchers is None else pitchers, season
    )


def latest_pitches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the feed into ``<out_dir>/pitches.parquet``: one row per pitch, the newest fetch."""
    feed = Feed(spark, data_dir)
    current = feed.current(
        *(name for name in PITCHES_SCHEMA if name in feed.pitches.columns)
    )
    return write_result(
        current, f"{out_dir or new_scratch_path(spark, 'compacted')}/pitches.parquet"
    )


def filter_season_pitches(
    pitches: DataFrame, pitchers: DataFrame, season: Season
) -> DataFrame:
    """Return the given pitchers' valid rows in the season's date range, across all game types."""
    valid_pitches = pitches.filter(
        all_not_null(PLACEMENT_COLUMNS) & season.covers_date()
    )
    return filter_to_roster(valid_pitches, pitchers, spread=ROW_INDEX).select(
        declared_columns(valid_pitches)
    )
