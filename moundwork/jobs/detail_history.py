"""Version history (SCD Type 2) of the detail table, for reproducing point-in-time output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lead,
    max_by,
    posexplode,
    row_number,
    sort_array,
    when,
)

from moundwork.operators.detail import build_league_detail
from moundwork.operators.roster import reduce_for_roster
from moundwork.operators.sequence import (
    CONTEXT_COLUMNS,
    select_opener_candidates,
    opener_order,
)
from moundwork.operators.starts import filter_season_pitches
from moundwork.schema import APPEARANCE_KEY, DETAIL_SCHEMA, OUTING_KEY
from moundwork.season import DEFAULT_SEASON, ALL_GAMES, Season
from moundwork.sources.tables import Tables
from moundwork.storage.results import write_result
from moundwork.storage.workspace import new_scratch_path

_VERSION_COLUMNS = [
    "pitcher",
    "game_pk",
    "at_bat_number",
    "game_date",
    "bucket",
    "pitch_name",
]


def detail_version_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Write all detail row versions and their validity intervals to ``<out_dir>/detail_history``.

    ``valid_from`` and ``valid_to`` are fetch timestamps; ``valid_to`` is null for current versions.
    ``ended_by`` is 'revised' if another row for the same plate appearance immediately superseded
    the version, or 'withdrawn' if it ended without a replacement.
    """
    tables = Tables(spark, data_dir)
    history = reduce_for_roster(
        filter_season_pitches(tables.pitches, season),
        tables.roster,
        lambda pitches: build_detail_history(pitches, tables.codes),
    )
    return write_result(
        history, f"{out_dir or new_scratch_path(spark, 'versions')}/detail_history"
    )


def build_detail_history(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Build the detail version history from one season's pitches.

    An outing is recomputed only at the timestamps when one of its opening pitches changed,
    regardless of how often its pitches were fetched.
    """
    change_times = sort_array(
        collect_set("since").over(Window.partitionBy(*OUTING_KEY))
    )
    as_of = col("moment")
    snapshots = (
        _build_candidate_history(pitches)
        .withColumn("moments", change_times)
        .select("*", posexplode("moments").alias("step", "moment"))
        .filter((as_of >= col("since")) & ~(as_of >= col("until")).eqNullSafe(True))
        .withColumn("next_moment", get("moments", col("step") + 1))
    )
    details = build_league_detail(
        snapshots, codes, ALL_GAMES, ["step", "moment", "next_moment"]
    )

    # Gaps and islands: step minus row number is constant across a version's consecutive steps.
    island_id = col("step") - row_number().over(
        Window.partitionBy(*DETAIL_SCHEMA).orderBy("step")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*APPEARANCE_KEY).orderBy("valid_from")
    )
    valid_to = col("valid_to")
    ended_by = when(valid_to == next_valid_from, "revised").when(
        valid_to.isNotNull(), "withdrawn"
    )
    return (
        details.withColumn("stretch", island_id)
        .groupBy(*_VERSION_COLUMNS, "stretch")
        .agg(
            F.min("moment").alias("valid_from"),
            max_by("next_moment", "step").alias("valid_to"),
        )
        .select(*_VERSION_COLUMNS, "valid_from", "valid_to", ended_by.alias("ended_by"))
    )


def _build_candidate_history(pitches: DataFrame) -> DataFrame:
    """Return each plate appearance's opener candidates, valid from ``since`` to ``until``."""
    candidates = select_opener_candidates(pitches, scope=["fetched_at"])
    higher_ranked_window = (
        Window.partitionBy(*APPEARANCE_KEY, *CONTEXT_COLUMNS)
        .orderBy(*opener_order(candidates))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.groupBy(*candidates.drop("fetched_at").columns)
        .agg(F.min("fetched_at").alias("since"))
        .repartition(*OUTING_KEY)
        .withColumn("until", F.min("since").over(higher_ranked_window))
        .filter(~(col("until") <= col("since")).eqNullSafe(True))
    )
