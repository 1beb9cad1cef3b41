"""Replace stored seasons with data refetched from the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moundwork.jobs.pitch_tables import filter_season_pitches
from moundwork.operators.joins import lookup_join
from moundwork.operators.roster import filter_to_roster
from moundwork.schema import DECLARED_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.responses import (
    FETCH_KEY,
    parse_named_pitches,
    select_used_responses,
)
from moundwork.sources.tables import Tables
from moundwork.storage.intake import LoadLog, Load
from moundwork.storage.live import require_season
from moundwork.storage.versioned import VersionedTable
from moundwork.storage.workspace import materialize, new_scratch_path, temporary_steps

# run_date identifies the fetch run that supplied a row; it is null for rows from the stored feed.
REFETCHED_PITCHES_SCHEMA = DECLARED_SCHEMA | {"run_date": "date"}

# One row per rostered pitcher. horizon is their fetch's exclusive high-water mark, if they have one.
HORIZONS_SCHEMA = {"pitcher": "bigint", "horizon": "date"}


def merge_refetched_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Replace each rostered pitcher's season-to-date rows with their latest successful fetch.

    A fetch covers only dates before its run date, so feed rows on or after that date are kept, as
    are all rows for pitchers with no fetched data. Subsequent merges into ``<out_dir>/pitches``
    recompute pitchers who have new responses or who joined or left the roster, and append new
    pitches for the rest. Returns the table after the merge.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "refetched")
    require_season(spark, output_path, season)
    table = VersionedTable(
        spark, f"{output_path}/pitches", REFETCHED_PITCHES_SCHEMA, "pitcher", "pitcher"
    )
    watermarks = VersionedTable(spark, f"{output_path}/horizons", HORIZONS_SCHEMA)

    def merge_load(load: Load) -> None:
        to_recompute = materialize(
            _find_pitchers_to_recompute(tables, load, watermarks.read(load.number - 1))
        )
        rostered = to_recompute.filter("listed").select("pitcher")
        responses = filter_to_roster(tables.responses, rostered, spread="response_id")
        fetched = get_latest_fetched_pitches(responses, tables.codes, season)
        new_watermarks = fetched.groupBy("pitcher").agg(
            F.max("run_date").alias("horizon")
        )
        keys = to_recompute.select("pitcher")
        watermarks.revise(
            load.number,
            keys,
            lambda _: rostered.join(new_watermarks, "pitcher", "left"),
        )

        append_only = tables.roster.join(to_recompute, "pitcher", "left_anti")
        feed_rows = filter_season_pitches(
            load.new_rows("pitches", tables.pitches), append_only, season
        )
        if not rostered.isEmpty():
            feed_rows = feed_rows.union(
                filter_season_pitches(tables.pitches, rostered, season)
            )
        with_watermark = lookup_join(
            feed_rows, watermarks.read(load.number), ["pitcher"], spread=["game_pk"]
        )
        retained_rows = with_watermark.filter(
            ~(col("game_date") < col("horizon")).eqNullSafe(True)
        )
        refetched_rows = fetched.filter(col("game_date") < col("run_date"))
        merged = refetched_rows.unionByName(retained_rows, allowMissingColumns=True)
        table.revise(load.number, keys, lambda _: merged, spread=["game_pk"])

    with temporary_steps(spark):
        load_log = LoadLog(tables, output_path, ["pitches", "feed_responses", "roster"])
        load_log.take_in(table.latest_version(), merge_load)
    return table.read()


def get_latest_fetched_pitches(
    responses: DataFrame, codes: DataFrame, season: Season
) -> DataFrame:
    """Return the pitches from each pitcher's latest non-empty fetch run.

    Older runs are parsed only for pitchers whose latest run returned no pitches.
    """

    def parse_responses(df: DataFrame) -> DataFrame:
        return materialize(
            parse_named_pitches(select_used_responses(df), codes, season)
        )

    latest = parse_responses(_filter_latest_run(responses, "response_id"))
    fetched_pitchers = latest.select("pitcher").distinct()
    fallback = parse_responses(
        lookup_join(
            responses,
            fetched_pitchers,
            ["pitcher"],
            "left_anti",
            spread=["response_id"],
        )
    )
    return latest.unionByName(_filter_latest_run(fallback, "game_pk"))


def _filter_latest_run(df: DataFrame, spread_col: str) -> DataFrame:
    latest_runs = df.groupBy("pitcher").agg(F.max("run_date").alias("run_date"))
    return lookup_join(df, latest_runs, FETCH_KEY, "left_semi", spread=[spread_col])


def _find_pitchers_to_recompute(
    tables: Tables, load: Load, watermarks: DataFrame
) -> DataFrame:
    """Return pitchers that cannot be updated by appending, with a roster membership flag."""
    all_pitchers = tables.roster.select("pitcher", lit(True).alias("listed")).join(
        watermarks.select("pitcher", lit(True).alias("known")), "pitcher", "full"
    )
    if load.lost_files("pitches") or load.lost_files("feed_responses"):
        return all_pitchers
    response_counts = (
        load.new_rows("feed_responses", tables.responses).groupBy("pitcher").count()
    )
    roster_changed = col("listed").isNull() | col("known").isNull()
    return all_pitchers.join(response_counts, "pitcher", "left").filter(
        roster_changed | (col("count") > 0)
    )
