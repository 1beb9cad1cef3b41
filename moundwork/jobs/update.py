"""Update jobs that parse raw source responses and publish the output files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    when,
)

from moundwork.operators.detail import build_roster_detail
from moundwork.operators.joins import lookup_join
from moundwork.operators.roster import filter_to_roster
from moundwork.plans.feed import build_run_details
from moundwork.schema import DETAIL_FILE_SCHEMA, to_ddl
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.responses import (
    FETCH_KEY,
    select_best_attempts,
    parse_named_pitches,
    select_used_responses,
)
from moundwork.sources.tables import Tables
from moundwork.storage import files
from moundwork.storage.published import DETAIL_CSV, PublishedFolder
from moundwork.storage.workspace import materialize, new_scratch_path, create_empty_df

# <root>/runs/ logs which runs published each pitcher. The current files come from the latest run.
RUN_LOG_SCHEMA = {"pitcher": "bigint", "run_date": "date", "published_at": "timestamp"}

SOURCE = "runs of responses"


def season_update_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish the latest run's responses, and report which pitchers were skipped and why.

    Returns one row per rostered pitcher. ``status`` is 'written', or names the first step that
    produced no rows: 'not_fetched', 'fetch_failed', 'no_pitches', 'no_starts' or 'no_buckets'.
    Skipped pitchers get no new files and keep any existing ones. The same applies to 'superseded'
    pitchers, whose files were already published by a later run.
    """
    tables = Tables(spark, data_dir)
    folder = PublishedFolder(spark, out_dir or new_scratch_path(spark, "published"))
    latest_run_date = tables.responses.agg(F.max("run_date")).first()[0]
    responses = tables.responses.filter(col("run_date") == lit(latest_run_date))
    return publish_run(folder, responses, tables.roster, tables.codes, season)


def publish_run(
    folder: PublishedFolder,
    responses: DataFrame,
    roster: DataFrame,
    codes: DataFrame,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish the ``responses`` of a single run and return its report."""
    folder.claim_for(SOURCE)
    attempts = filter_to_roster(
        select_best_attempts(responses), roster, spread="response_id"
    )
    # Materialize each pitcher's fetch status and pitches in one table, without the raw CSV text.
    fetch_status = attempts.select(
        *FETCH_KEY, col("csv_text").isNotNull().alias("fetched")
    )
    parsed = materialize(
        parse_named_pitches(attempts, codes, season).unionByName(
            fetch_status, allowMissingColumns=True
        )
    )
    detail = materialize(
        build_roster_detail(parsed, roster, codes, season, scope=["run_date"])
    )
    published = _publish_unless_superseded(folder, detail)
    return _build_run_report(roster, parsed, detail, published, season)


def refresh_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Apply every run to one folder in date order, and return the resulting published detail.

    A run overwrites both files of each pitcher it has rows for, which removes withdrawn pitches.
    Files of other pitchers, and files published by a later run, are left unchanged.
    """
    tables = Tables(spark, data_dir)
    folder = PublishedFolder(spark, out_dir or new_scratch_path(spark, "published"))
    apply_runs(folder, tables.responses, tables.roster, tables.codes, season)
    published = lookup_join(
        folder.read(DETAIL_CSV),
        read_published_runs(folder),
        ["pitcher"],
        "left",
        spread=["game_pk"],
    )
    return published.select("pitcher", "run_date", *DETAIL_FILE_SCHEMA)


def apply_runs(
    folder: PublishedFolder,
    responses: DataFrame,
    roster: DataFrame,
    codes: DataFrame,
    season: Season = DEFAULT_SEASON,
) -> None:
    """Compute the detail of all runs in ``responses`` in one pass, and publish them oldest first."""
    folder.claim_for(SOURCE)
    details = materialize(
        build_run_details(select_used_responses(responses), roster, codes, season),
        partition_by=["run_date"],
    )
    for run_date in _collect_run_dates(details):
        _publish_unless_superseded(folder, details.filter(col("run_date") == run_date))


def read_published_runs(folder: PublishedFolder) -> DataFrame:
    """Return the latest published ``run_date`` for each pitcher, as of this call."""
    if not files.exists(folder.spark, _run_log_path(folder)):
        return create_empty_df(folder.spark, RUN_LOG_SCHEMA).drop("published_at")
    run_log = folder.spark.read.schema(to_ddl(RUN_LOG_SCHEMA)).parquet(
        _run_log_path(folder)
    )
    return run_log.groupBy("pitcher").agg(F.max("run_date").alias("run_date"))


def _run_log_path(folder: PublishedFolder) -> str:
    return f"{folder.root}/runs"


def _collect_run_dates(details: DataFrame) -> list[date]:
    return sorted(
        row.run_date for row in details.select("run_date").distinct().collect()
    )


def _publish_unless_superseded(folder: PublishedFolder, detail: DataFrame) -> DataFrame:
    """Publish and return one run's detail, excluding pitchers already published by a later run."""
    if files.exists(folder.spark, _run_log_path(folder)):
        published_runs = materialize(
            read_published_runs(folder).withColumnRenamed("run_date", "published")
        )
        joined = lookup_join(
            detail, published_runs, ["pitcher"], "left", spread=["game_pk"]
        )
        is_superseded = (col("published") > col("run_date")).eqNullSafe(True)
        detail = joined.filter(~is_superseded).drop("published")
    folder.publish(detail)
    entries = (
        detail.select(*FETCH_KEY)
        .distinct()
        .withColumn("published_at", current_timestamp())
    )
    entries.write.mode("append").parquet(_run_log_path(folder))
    return detail


def _build_run_report(
    roster: DataFrame,
    parsed: DataFrame,
    detail: DataFrame,
    published: DataFrame,
    season: Season,
) -> DataFrame:
    started_game = when(
        season.covers_game_type() & (col("inning") == 1), col("game_pk")
    )
    input_stats = parsed.groupBy("pitcher").agg(
        F.max("fetched").alias("fetched"),
        count("game_pk").alias("pitch_rows"),
        count_distinct(started_game).alias("starts"),
    )
    output_stats = published.groupBy("pitcher").agg(
        count("*").alias("detail_rows"),
        count_distinct("bucket", "pitch_name").alias("summary_rows"),
    )
    bucketed = detail.select("pitcher", lit(True).alias("bucketed")).distinct()

    count_cols = ["pitch_rows", "starts", "detail_rows", "summary_rows"]
    status = (
        when(col("fetched").isNull(), "not_fetched")
        .when(~col("fetched"), "fetch_failed")
        .when(col("pitch_rows") == 0, "no_pitches")
        .when(col("starts") == 0, "no_starts")
        .when(col("bucketed").isNull(), "no_buckets")
        .when(col("detail_rows") == 0, "superseded")
        .otherwise("written")
    )
    return (
        roster.join(input_stats, "pitcher", "left")
        .join(bucketed, "pitcher", "left")
        .join(output_stats, "pitcher", "left")
        .fillna(0, count_cols)
        .select("pitcher", "pitcher_name", status.alias("status"), *count_cols)
    )
