"""Incrementally maintain the detail and summary tables for rostered pitchers as the roster changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moundwork.jobs.roster import apply_edits, edit_rejection_reason
from moundwork.operators.detail import build_league_detail
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.summary import summarize
from moundwork.schema import DETAIL_SCHEMA, ROSTER_SCHEMA, SUMMARY_SCHEMA, to_ddl
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.tables import Tables
from moundwork.storage import files
from moundwork.storage.intake import LoadLog, Load
from moundwork.storage.live import prepare_candidate_state, require_season
from moundwork.storage.versioned import VersionedTable
from moundwork.storage.workspace import (
    materialize,
    new_scratch_path,
    create_empty_df,
    temporary_steps,
    write_table,
)


@dataclass(frozen=True)
class Run:
    """Exclusive cutoffs on pitch fetch time and roster edit time. ``None`` means no cutoff."""

    pitches_before: datetime | None = None
    edits_before: datetime | None = None


# Through April with the unedited roster, through July, and with all available data.
SEASON_RUNS = (
    Run(datetime(2026, 5, 1), datetime.min),
    Run(datetime(2026, 8, 1), datetime(2026, 8, 1)),
    Run(),
)


def follow_roster_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    runs: Sequence[Run] = SEASON_RUNS,
) -> DataFrame:
    """Apply roster edits to the detail and summary tables, and return the summary of each run.

    Added pitchers are backfilled for the season to date, renamed pitchers only have their name
    updated, and removed pitchers are deleted from both tables. A run older than the stored state
    returns its historical version. For a daily update, pass the single run ``Run()``.
    """
    store = _RosterSeasonTables(
        Tables(spark, data_dir), out_dir or new_scratch_path(spark, "listed"), season
    )
    summaries = []
    for run_number, run in enumerate(runs, start=1):
        with temporary_steps(spark):
            version = store.bring_up_to(run)
        summaries.append(
            store.summary.read(version).select(lit(run_number).alias("run_number"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)


class _RosterSeasonTables:
    """Opener ``candidates`` for all pitchers, and ``detail`` and ``summary`` for rostered ones.

    Each version of the last two is logged, with its roster and latest load, before it is written.
    """

    def __init__(self, tables: Tables, folder: str, season: Season) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.season = season
        require_season(self.spark, folder, season)
        schemas = {
            "candidates": dict(
                prepare_candidate_state(tables.pitches, season, folder).dtypes
            ),
            "detail": ROSTER_SCHEMA | DETAIL_SCHEMA,
            "summary": ROSTER_SCHEMA | SUMMARY_SCHEMA,
        }
        self.candidates, self.detail, self.summary = (
            VersionedTable(self.spark, f"{folder}/{name}", schema, "pitcher", "pitcher")
            for name, schema in schemas.items()
        )

    def bring_up_to(self, run: Run) -> int:
        """Apply pending changes up to the cutoffs of ``run``, and return the resulting version."""
        version = files.get_latest_metadata_number(self.spark, f"{self.folder}/runs")
        if version > self.summary.latest_version():
            self._write(version)
        cutoff = (run.pitches_before or datetime.max).isoformat()
        if cutoff < self._note(version)["until"]:
            versions_desc = range(version, -1, -1)
            return next(v for v in versions_desc if self._note(v)["until"] <= cutoff)

        load_log = LoadLog(self.tables, self.folder, ["pitches"])
        load = load_log.take_in(
            self.candidates.latest_version(), self._remember, run.pitches_before
        )
        roster = materialize(self._roster_of(run))
        pitches_unchanged = load == self._note(version)["load"]
        if (
            pitches_unchanged
            and _find_changed_pitchers(self._roster(version), roster).isEmpty()
        ):
            return version
        metadata = {"load": load, "until": cutoff, "roster": f"roster-{uuid4().hex}"}
        write_table(roster, f"{self.folder}/runs/{metadata['roster']}")
        files.write_note(self.spark, f"{self.folder}/runs/{version + 1}.json", metadata)
        self._write(version + 1)
        return version + 1

    def _remember(self, load: Load) -> None:
        new_pitches = load.new_rows("pitches", self.tables.pitches)
        new_candidates = prepare_candidate_state(new_pitches, self.season, self.folder)
        self.candidates.append(load.number, new_candidates)

    def _write(self, version: int) -> None:
        """Recompute only the pitchers with a changed roster entry or new pitches."""
        roster = self._roster(version)
        load = self._note(version)["load"]
        affected = _find_changed_pitchers(self._roster(version - 1), roster)
        for load_number in range(self._note(version - 1)["load"] + 1, load + 1):
            loaded_pitchers = (
                self.candidates.written_by(load_number).select("pitcher").distinct()
            )
            affected = affected.union(
                loaded_pitchers.join(roster.select("pitcher"), "pitcher")
            )
        affected = materialize(affected.distinct())

        candidates = self.candidates.matching(load, affected, spread=["game_pk"])
        detail = build_league_detail(candidates, self.tables.codes, self.season)
        named_detail = materialize(with_pitcher_name(detail, roster))
        self.detail.revise(
            version, affected, lambda _: named_detail, spread=["game_pk"]
        )
        self.summary.revise(
            version, affected, lambda _: summarize(named_detail, list(ROSTER_SCHEMA))
        )

    def _roster_of(self, run: Run) -> DataFrame:
        edits = self.tables.roster_edits.filter(edit_rejection_reason().isNull())
        if run.edits_before:
            cutoff = lit(run.edits_before.isoformat()).cast("timestamp_ntz")
            edits = edits.filter(col("edited_at") < cutoff)
        return apply_edits(self.tables.roster, edits)

    def _roster(self, version: int) -> DataFrame:
        if not version:
            return create_empty_df(self.spark, ROSTER_SCHEMA)
        path = f"{self.folder}/runs/{self._note(version)['roster']}"
        return self.spark.read.schema(to_ddl(ROSTER_SCHEMA)).parquet(path)

    def _note(self, version: int) -> dict:
        if not version:
            return {"load": 0, "until": ""}
        return files.read_metadata(self.spark, f"{self.folder}/runs/{version}.json")


def _find_changed_pitchers(old_roster: DataFrame, new_roster: DataFrame) -> DataFrame:
    """Return the pitchers who were added, removed or renamed."""
    return (
        old_roster.union(new_roster)
        .groupBy(*ROSTER_SCHEMA)
        .count()
        .filter("count = 1")
        .select("pitcher")
    )
