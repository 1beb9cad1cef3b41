"""Stored detail and summary tables that are updated incrementally as pitches arrive.

Writes are idempotent: each takes a target version and skips anything already written for it. If a
job fails between two table writes, rerun it with the same input to complete the update.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moundwork.operators.detail import build_league_detail
from moundwork.operators.sequence import select_opener_candidates
from moundwork.operators.starts import filter_season_pitches
from moundwork.operators.summary import SUMMARY_KEY, with_pct
from moundwork.schema import DETAIL_SCHEMA, OUTING_KEY, SUMMARY_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage import files
from moundwork.storage.versioned import VersionedTable, create_game_table
from moundwork.storage.workspace import materialize


def require_season(spark: SparkSession, folder: str, season: Season) -> None:
    """Raise ``ValueError`` if ``folder`` was initialized for a different season."""
    coverage = {key: str(value) for key, value in asdict(season).items()}
    files.require_same_settings(spark, f"{folder}/coverage.json", coverage)


def prepare_candidate_state(
    pitches: DataFrame, season: Season, folder: str
) -> DataFrame:
    """Reduce pitches to the state needed to recompute their outings later.

    Pitches are identified by name or by code; mixing the two in one folder raises an error.
    """
    candidates = select_opener_candidates(
        filter_season_pitches(pitches, season), scope=["game_type"]
    )
    files.require_same_settings(
        pitches.sparkSession, f"{folder}/columns.json", dict(candidates.dtypes)
    )
    return candidates


def apply_count_deltas(
    table: VersionedTable,
    version: int,
    deltas: DataFrame,
    group_cols: Sequence[str],
    add_percentages: Callable[[DataFrame], DataFrame],
) -> None:
    """Add signed ``deltas`` to a table's ``count`` and recompute percentages for affected groups.

    Rows whose count drops to 0 are deleted.
    """
    deltas = materialize(deltas)

    def merge_counts(existing: DataFrame) -> DataFrame:
        totals = (
            existing.select(*deltas.columns)
            .unionByName(deltas)
            .groupBy(*deltas.drop("count").columns)
            .agg(F.sum("count").alias("count"))
        )
        return add_percentages(totals.filter(col("count") > 0))

    table.revise(version, deltas.select(*group_cols), merge_counts)


class IncrementalSeason:
    """Maintains the ``candidates``, ``detail`` and ``summary`` tables under ``folder``.

    Each batch appends one row per plate appearance to ``candidates``. This is the only state
    needed to recompute an outing when one of its pitches arrives late.

    The tables cover every starter and are filtered by roster at read time, so the roster can
    change at any time without recomputation. The season must stay the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        codes: DataFrame,
        season: Season = DEFAULT_SEASON,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.codes = codes
        self.season = season
        self.detail = create_game_table(spark, f"{folder}/detail", DETAIL_SCHEMA)
        self.summary = VersionedTable(
            spark, f"{folder}/summary", SUMMARY_SCHEMA, "pitcher", "pitcher"
        )
        require_season(spark, folder, season)

    def add_pitches(self, version: int, pitches: DataFrame) -> None:
        """Ingest newly fetched pitches and recompute the detail rows for the affected outings."""
        batch = prepare_candidate_state(pitches, self.season, self.folder)
        candidates = create_game_table(
            self.spark, f"{self.folder}/candidates", dict(batch.dtypes)
        )
        candidates.append(version, batch)
        new_rows = candidates.written_by(version)
        outings = new_rows.select(*OUTING_KEY).distinct()
        existing_rows = candidates.matching(version - 1, outings)
        self.redo_detail(version, outings, new_rows.unionByName(existing_rows))

    def detail_of(self, pitches: DataFrame) -> DataFrame:
        """Build detail rows from already deduplicated pitches, which needs only one shuffle."""
        return build_league_detail(
            pitches.repartition(*OUTING_KEY), self.codes, self.season
        )

    def redo_detail(self, version: int, keys: DataFrame, pitches: DataFrame) -> None:
        """Recompute detail for the games or outings in ``keys``, given all their ``pitches``."""
        self.detail.revise(version, keys, lambda _: self.detail_of(pitches))

    def update_summary(self, version: int) -> None:
        """Apply this version's detail count deltas to the summary without a full recompute."""
        deltas = self.detail.count_changes(version, SUMMARY_KEY)
        named_deltas = deltas.filter(col("pitch_name").isNotNull())
        apply_count_deltas(
            self.summary, version, named_deltas, ["pitcher", "bucket"], with_pct
        )
