"""Merge corrections into the pitch table and republish the affected summaries."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.functions.nulls import all_not_null
from moundwork.jobs.publish import get_pitches_output_folder
from moundwork.operators import corrections as rules
from moundwork.operators.detail import build_roster_detail
from moundwork.operators.roster import filter_to_roster
from moundwork.operators.summary import SUMMARY_KEY, summarize, diff_summaries
from moundwork.operators.versions import PITCH_IDENTITY_COLUMNS
from moundwork.plans.feed import Feed
from moundwork.schema import FETCHED_PITCHES_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.tables import with_name_column
from moundwork.storage.intake import LoadLog, Load
from moundwork.storage.published import SUMMARY_CSV, PublishedFolder
from moundwork.storage.quarantine import write_quarantine
from moundwork.storage.versioned import create_game_table
from moundwork.storage.workspace import materialize, new_scratch_path


def merge_pitch_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert, replace and withdraw single pitches without fetching the season again.

    The table in ``<out_dir>/pitches`` takes in the pitch files and the correction files that are
    new since the last merge, and only files that hold their games are rewritten. Corrections that
    cannot be applied go to ``<out_dir>/quarantine``. Returns what the table then holds.
    """
    feed = Feed(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "corrected")
    table = create_game_table(
        spark, f"{output_path}/pitches", rules.CORRECTED_PITCHES_SCHEMA
    )

    def merge_load(load: Load) -> None:
        corrections = load.new_rows("pitch_corrections", feed.corrections)
        write_quarantine(
            rules.filter_invalid_corrections(corrections), output_path, load.number
        )
        incoming = (
            with_name_column(load.new_rows("pitches", feed.pitches))
            .filter(all_not_null(PITCH_IDENTITY_COLUMNS))
            .select(*FETCHED_PITCHES_SCHEMA)
            .unionByName(
                rules.filter_valid_corrections(corrections), allowMissingColumns=True
            )
        )
        table.revise(
            load.number,
            incoming.select("game_pk").distinct(),
            # A union inherits task sizing from its first input; the feed's sizing suits these rows.
            lambda existing: rules.merge_versions(incoming.unionByName(existing)),
        )

    LoadLog(feed, output_path, ["pitches", "pitch_corrections"]).take_in(
        table.latest_version(), merge_load
    )
    return rules.filter_active_pitches(table.read())


def summary_changes_after_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish the summaries, republish those affected by corrections, and return the diff.

    A correction can shift other batters' buckets, create or remove a start, or reassign a pitch to
    another pitcher. These effects stay within its game, so only corrected games are recomputed.
    """
    feed = Feed(spark, data_dir)
    folder = get_pitches_output_folder(spark, out_dir)
    current = materialize(feed.current_named().filter(season.covers()))
    old_detail = materialize(
        build_roster_detail(current, feed.roster, feed.codes, season)
    )
    folder.write(SUMMARY_CSV, summarize(old_detail), pitchers=old_detail)

    corrections = rules.filter_valid_corrections(feed.corrections)
    games = corrections.select("game_pk").distinct()
    corrected = rules.apply_pitch_corrections(
        current.join(games, "game_pk", "left_semi"), corrections
    )
    recomputed = materialize(
        build_roster_detail(corrected, feed.roster, feed.codes, season)
    )
    new_detail = old_detail.join(games, "game_pk", "left_anti").unionByName(recomputed)
    return republish_changed(folder, old_detail, new_detail)


def republish_changed(
    folder: PublishedFolder, old_detail: DataFrame, new_detail: DataFrame
) -> DataFrame:
    """Overwrite summary files that differ between the old and new detail, and return the diff.

    As with any update, a pitcher with no remaining rows keeps their existing file.
    """
    new_summary = materialize(summarize(new_detail))
    diff = materialize(diff_summaries(old=summarize(old_detail), new=new_summary))
    stale_pitchers = materialize(
        new_detail.select("pitcher").distinct().join(diff, "pitcher", "left_semi")
    )
    folder.write(
        SUMMARY_CSV,
        filter_to_roster(new_summary, stale_pitchers, spread="pitch_name"),
        stale_pitchers,
    )
    return diff.select(*SUMMARY_KEY, "old_count", "new_count", "old_pct", "new_pct")
