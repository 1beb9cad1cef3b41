"""Streaming monitors for daily data quality and the league's rolling 0-0 pitch mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    trunc,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.outcomes import is_zero_zero_count
from moundwork.functions.shares import share_within
from moundwork.operators.naming import (
    ensure_names_from_codes,
    resolve_names,
    with_full_name,
)
from moundwork.schema import DECLARED_SCHEMA, FETCHED_PITCHES_SCHEMA, PLACEMENT_COLUMNS
from moundwork.season import ALL_REGULAR_SEASONS
from moundwork.session import clone_session
from moundwork.sources.tables import Tables
from moundwork.storage.live import apply_count_deltas
from moundwork.storage.versioned import VersionedTable, create_game_table
from moundwork.storage.workspace import materialize, new_scratch_path
from moundwork.streaming.arrivals import DEFAULT_STREAM_SOURCE, StreamSource

LATE_AFTER_DAYS = 2
WINDOW_WEEKS = 4

# Kept low because each state partition writes a file per batch, and state is one row per day.
HEALTH_STATE_PARTITIONS = 4

FRESH_PITCHES_SCHEMA = {
    "game_pk": "bigint",
    "at_bat_number": "int",
    "game_date": "date",
    "pitch_name": "string",
}
ROLLING_MIX_SCHEMA = {
    "window_start": "date",
    "pitch_name": "string",
    "count": "bigint",
    "share": "double",
}


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Write daily counts of incomplete, unnamed, unknown and late pitches to ``<out_dir>/health``.

    Running totals are kept in the state store, with one row per day regardless of feed size.
    """
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(HEALTH_STATE_PARTITIONS)}
    )
    tables = Tables(stream_session, data_dir)
    output_path = out_dir or new_scratch_path(spark, "health")
    daily_metrics = compute_daily_health(
        source.read(tables, "pitches", FETCHED_PITCHES_SCHEMA), tables.codes
    )
    health_table = VersionedTable(
        spark, f"{output_path}/health", dict(daily_metrics.dtypes)
    )

    def upsert_metrics(batch_df: DataFrame, version: int) -> None:
        updates_df = materialize(batch_df)
        health_table.revise(
            version, updates_df.select("fetch_date"), lambda _: updates_df
        )

    source.process(daily_metrics, output_path, upsert_metrics)
    return health_table.read()


def compute_daily_health(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute row counts and data quality metrics per fetch date, including duplicate rows."""
    fetch_date = col("fetched_at").cast("date")
    delay_days = datediff(fetch_date, "game_date")
    has_unknown_code = col("pitch_type").isNotNull() & col("full_name").isNull()
    return (
        with_full_name(pitches, codes)
        .groupBy(fetch_date.alias("fetch_date"))
        .agg(
            count("*").alias("pitch_rows"),
            count_if(~all_not_null(PLACEMENT_COLUMNS)).alias("incomplete"),
            count_if(col("pitch_name").isNull()).alias("unnamed"),
            count_if(has_unknown_code).alias("unknown_code"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def stream_rolling_fresh_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Maintain the league's 0-0 pitch mix in ``<out_dir>/mix`` over four-week sliding windows.

    A window starts every Monday. Each batch is deduplicated against a table of previously seen
    pitches before updating the windows, so duplicate and late pitches are counted exactly once.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "rolling")
    seen_table = create_game_table(spark, f"{output_path}/seen", FRESH_PITCHES_SCHEMA)
    mix_table = VersionedTable(
        spark, f"{output_path}/mix", ROLLING_MIX_SCHEMA, "window_start", "window_start"
    )

    def update_mix(batch_df: DataFrame, version: int) -> None:
        pitches = ensure_names_from_codes(
            source.as_landed(tables, batch_df), tables.codes
        )
        incoming_df = materialize(
            select_fresh_pitches(pitches, tables.codes).distinct()
        )
        existing_df = seen_table.matching(
            version - 1, incoming_df.select("game_pk").distinct()
        )
        seen_table.append(
            version,
            incoming_df.join(existing_df, list(FRESH_PITCHES_SCHEMA), "left_anti"),
        )
        count_deltas = _count_by_window(seen_table.written_by(version))
        apply_count_deltas(
            mix_table, version, count_deltas, ["window_start"], _with_window_share
        )

    # Also filter the stream, because filters inside foreachBatch are not pushed down to the scan.
    scan_filter = ALL_REGULAR_SEASONS.covers() & is_zero_zero_count()
    source.process(
        source.read(tables, "pitches", DECLARED_SCHEMA).filter(scan_filter),
        output_path,
        update_mix,
    )
    return mix_table.read()


def select_fresh_pitches(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Return regular-season 0-0 pitches with resolved names, excluding unnamed pitches."""
    eligible_df = pitches.filter(
        ALL_REGULAR_SEASONS.covers()
        & is_zero_zero_count()
        & all_not_null(FRESH_PITCHES_SCHEMA)
    )
    return (
        resolve_names(eligible_df, codes)
        .filter(col("pitch_name").isNotNull())
        .select(*FRESH_PITCHES_SCHEMA)
    )


def _count_by_window(pitches: DataFrame) -> DataFrame:
    week_start = trunc("game_date", "week").alias("monday")
    window_starts = array(
        *(date_sub("monday", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )
    weekly_counts = pitches.groupBy(week_start, "pitch_name").count()
    return weekly_counts.select(
        explode(window_starts).alias("window_start"), "pitch_name", "count"
    )


def _with_window_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("share", share_within("window_start"))
