"""Streaming job that republishes a pitcher's files after a successful fetch of their season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, inline, struct

from moundwork.operators.ranking import first_rows
from moundwork.operators.roster import filter_to_roster
from moundwork.plans.feed import build_run_details
from moundwork.schema import (
    DETAIL_SCHEMA,
    FEED_RESPONSES_SCHEMA,
    SUMMARY_FILE_SCHEMA,
    to_ddl,
)
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.responses import ATTEMPT_ORDER, FETCH_KEY, select_used_responses
from moundwork.sources.tables import Tables
from moundwork.storage.published import SUMMARY_CSV, PublishedFolder
from moundwork.storage.versioned import VersionedTable
from moundwork.storage.workspace import materialize, new_scratch_path
from moundwork.streaming.arrivals import DEFAULT_STREAM_SOURCE, StreamSource

_DETAIL_ROW_SCHEMA = {
    name: sql_type for name, sql_type in DETAIL_SCHEMA.items() if name != "pitcher"
}

# One row per fetch per batch: the selected response and its detail rows, if any.
FETCHES_SCHEMA = {
    "pitcher": "bigint",
    "run_date": "date",
    "attempt": "int",
    "response_id": "bigint",
    "has_detail": "boolean",
    "detail": f"array<struct<{to_ddl(_DETAIL_ROW_SCHEMA)}>>",
}


def stream_refresh_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
    source: StreamSource = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Republish pitchers' files as responses arrive, and return the published summaries.

    A pitcher's files always come from their latest run with detail rows. Earlier runs are retained
    as a fallback, because a first attempt that arrives after the second supersedes it and may
    produce no rows. If a pitcher has no qualifying run left, their files contain only the header.
    """
    tables = Tables(spark, data_dir)
    output_folder = PublishedFolder(
        spark, out_dir or new_scratch_path(spark, "published")
    )
    output_folder.claim_for("streamed responses")
    fetch_table = VersionedTable(
        spark, f"{output_folder.root}/fetches", FETCHES_SCHEMA, "pitcher", "pitcher"
    )

    def republish(batch_df: DataFrame, version: int) -> None:
        fetch_table.append(version, _build_fetch_details(batch_df, tables, season))
        incoming_df = fetch_table.written_by(version)
        existing_df = fetch_table.matching(version - 1, incoming_df.select("pitcher"))
        changed_pitchers = materialize(
            _find_changed_pitchers(existing_df, existing_df.unionByName(incoming_df))
        )
        selected_fetches = fetch_table.matching(version, changed_pitchers)
        output_folder.publish(
            selected_fetches.select("pitcher", inline("detail")),
            pitchers=changed_pitchers,
        )

    stream_df = source.read(tables, "feed_responses", FEED_RESPONSES_SCHEMA)
    source.process(stream_df, output_folder.root, republish)
    published_runs = _select_published_fetches(fetch_table.read()).select(*FETCH_KEY)
    summaries = output_folder.read(SUMMARY_CSV).join(published_runs, "pitcher")
    return summaries.select("pitcher", "run_date", *SUMMARY_FILE_SCHEMA)


def _build_fetch_details(
    responses: DataFrame, tables: Tables, season: Season
) -> DataFrame:
    """Build ``FETCHES_SCHEMA`` rows from the selected responses of rostered pitchers.

    Each detail array comes from a single response, which bounds its size.
    """
    used_responses = materialize(
        filter_to_roster(
            select_used_responses(responses), tables.roster, spread="response_id"
        )
    )
    details = (
        build_run_details(used_responses, tables.roster, tables.codes, season)
        .groupBy(*FETCH_KEY)
        .agg(collect_list(struct(*_DETAIL_ROW_SCHEMA)).alias("detail"))
    )
    return used_responses.join(details, FETCH_KEY, "left").withColumn(
        "has_detail", col("detail").isNotNull()
    )


def _select_published_fetches(fetches: DataFrame) -> DataFrame:
    fetches_with_detail = first_rows(fetches, FETCH_KEY, ATTEMPT_ORDER).filter(
        "has_detail"
    )
    return first_rows(fetches_with_detail, ["pitcher"], [desc("run_date")])


def _find_changed_pitchers(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return pitchers whose published ``response_id`` was added, changed or removed."""
    previous_ids = _select_published_fetches(before_df).select(
        "pitcher", col("response_id").alias("earlier")
    )
    return (
        _select_published_fetches(after_df)
        .join(previous_ids, "pitcher", "full")
        .filter(~col("response_id").eqNullSafe(col("earlier")))
        .select("pitcher", "response_id")
    )
