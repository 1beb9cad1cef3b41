"""Streaming jobs that update the pitch, detail and summary tables as pitch files arrive."""

from pyspark.sql import DataFrame, SparkSession

from moundwork.functions.nulls import all_not_null, null_column_names
from moundwork.operators.roster import with_pitcher_name
from moundwork.operators.versions import PITCH_IDENTITY_COLUMNS, current_pitches
from moundwork.schema import DECLARED_SCHEMA, FETCHED_PITCHES_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.tables import Tables
from moundwork.storage.live import IncrementalSeason
from moundwork.storage.quarantine import write_quarantine
from moundwork.storage.versioned import create_game_table
from moundwork.storage.workspace import materialize, new_scratch_path
from moundwork.streaming.arrivals import DEFAULT_STREAM_SOURCE, StreamSource


def stream_pitch_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Upsert incoming pitches into ``<out_dir>/pitches`` and return the resulting table.

    The latest fetch of each pitch is kept regardless of arrival order. Rows with a null key
    column are written to ``<out_dir>/quarantine``.
    """
    output_path = out_dir or new_scratch_path(spark, "ingest")
    pitch_table = create_game_table(
        spark, f"{output_path}/pitches", FETCHED_PITCHES_SCHEMA
    )

    def upsert_pitches(batch_df: DataFrame, version: int) -> None:
        invalid_df = batch_df.filter(~all_not_null(PITCH_IDENTITY_COLUMNS))
        write_quarantine(
            invalid_df.withColumn(
                "missing_columns", null_column_names(PITCH_IDENTITY_COLUMNS)
            ),
            output_path,
            version,
        )
        pitch_table.revise(
            version,
            materialize(batch_df.select("game_pk").distinct()),
            lambda existing_df: current_pitches(
                existing_df.unionByName(batch_df), FETCHED_PITCHES_SCHEMA
            ),
        )

    stream_df = source.read(Tables(spark, data_dir), "pitches", FETCHED_PITCHES_SCHEMA)
    source.process(stream_df, output_path, upsert_pitches)
    return pitch_table.read()


def stream_first_pitch_detail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Incrementally update ``<out_dir>/detail`` as pitches arrive, and return it.

    A late pitch can replace an opening pitch, shift the batting order or turn an outing into a
    start. The affected outing is then recomputed, which removes its stale rows.
    """
    tables = Tables(spark, data_dir)
    season_state = _open_incremental_season(tables, out_dir, season)
    source.process(
        _read_season_stream(tables, season, source),
        season_state.folder,
        lambda batch_df, version: season_state.add_pitches(
            version, source.as_landed(tables, batch_df)
        ),
    )
    return with_pitcher_name(season_state.detail.read(), tables.roster)


def stream_first_pitch_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Incrementally update ``<out_dir>/summary`` and its detail table, and return the summary."""
    tables = Tables(spark, data_dir)
    season_state = _open_incremental_season(tables, out_dir, season)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        season_state.add_pitches(version, source.as_landed(tables, batch_df))
        season_state.update_summary(version)

    source.process(
        _read_season_stream(tables, season, source), season_state.folder, process_batch
    )
    return with_pitcher_name(season_state.summary.read(), tables.roster)


def _open_incremental_season(
    tables: Tables, out_dir: str | None, season: Season
) -> IncrementalSeason:
    output_path = out_dir or new_scratch_path(tables.spark, "live")
    return IncrementalSeason(tables.spark, output_path, tables.codes, season)


def _read_season_stream(
    tables: Tables, season: Season, source: StreamSource
) -> DataFrame:
    """Stream the season's pitches, filtering here because foreachBatch blocks filter pushdown."""
    return source.read(tables, "pitches", DECLARED_SCHEMA).filter(season.covers())
