"""Streaming job that applies pitch corrections to the summary."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.operators import corrections as rules
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.summary import summarize
from moundwork.plans.feed import Feed
from moundwork.schema import DECLARED_SCHEMA, PITCH_CORRECTIONS_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.storage.live import IncrementalSeason
from moundwork.storage.quarantine import write_quarantine
from moundwork.storage.versioned import create_game_table
from moundwork.storage.workspace import new_scratch_path
from moundwork.streaming.arrivals import DEFAULT_STREAM_SOURCE, StreamSource


def stream_corrected_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Incrementally update ``<out_dir>/summary`` as corrections arrive, and return it.

    The season's current pitches are stored once as an immutable snapshot. Each batch is appended
    to a correction log, and the affected games are recomputed from the snapshot and the full log.
    Counts can therefore decrease, and an out-of-order correction never overrides a newer one.
    """
    feed = Feed(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "corrected")
    season_state = IncrementalSeason(spark, output_path, feed.codes, season)
    base_table = create_game_table(spark, f"{output_path}/uncorrected", DECLARED_SCHEMA)
    log_table = create_game_table(
        spark, f"{output_path}/corrections", PITCH_CORRECTIONS_SCHEMA
    )
    if not season_state.summary.has(1):
        base_table.append(1, feed.current_named().filter(season.covers()))
        season_state.detail.append(1, season_state.detail_of(base_table.read()))
        season_state.summary.append(1, summarize(season_state.detail.read()))

    def apply_corrections(batch_df: DataFrame, batch_number: int) -> None:
        write_quarantine(
            rules.filter_invalid_corrections(batch_df), output_path, batch_number
        )
        log_table.append(batch_number, rules.filter_valid_corrections(batch_df))
        game_keys = log_table.written_by(batch_number).select("game_pk").distinct()
        corrected_df = rules.apply_pitch_corrections(
            base_table.matching(1, game_keys),
            log_table.matching(batch_number, game_keys),
        )
        # Offset by one because version 1 of the detail and summary holds the uncorrected data.
        season_state.redo_detail(batch_number + 1, game_keys, corrected_df)
        season_state.update_summary(batch_number + 1)

    source.process(
        source.read(feed, "pitch_corrections", PITCH_CORRECTIONS_SCHEMA),
        output_path,
        apply_corrections,
    )
    return with_pitcher_name(season_state.summary.read(), feed.roster)
