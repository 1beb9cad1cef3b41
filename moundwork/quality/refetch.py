"""Change detection and freshness checks across successive fetches of a season."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lag, size, sort_array, struct, when

from moundwork.plans.feed import build_run_details
from moundwork.schema import PITCH_KEY
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.sources.responses import FETCH_KEY, parse_pitches, select_used_responses
from moundwork.sources.tables import Tables
from moundwork.storage.workspace import materialize


def refetch_changes(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Report late-arriving, updated and deleted pitches between consecutive fetches."""
    responses = select_used_responses(Tables(spark, data_dir).responses)
    return diff_fetches(parse_pitches(responses, season))


def diff_fetches(fetched_pitches: DataFrame) -> DataFrame:
    """Compare each of a pitcher's runs with their previous non-empty run.

    A pitch is 'late' if it is new but was thrown before the previous run, and 'changed' if its
    counts or codes differ. New pitches thrown since the previous run are not reported.
    """
    state = struct(
        F.min("game_date").alias("game_date"),
        F.min("pitch_type").alias("pitch_type"),
        sort_array(collect_set(struct("balls", "strikes", "pitch_type"))).alias(
            "readings"
        ),
    )
    snapshots = materialize(
        fetched_pitches.filter(col("pitch_number").isNotNull())
        .groupBy(*PITCH_KEY, *FETCH_KEY)
        .agg(state.alias("state"))
    )
    previous_run = lag("run_date").over(
        Window.partitionBy("pitcher").orderBy("run_date")
    )
    run_pairs = (
        snapshots.select(*FETCH_KEY)
        .distinct()
        .withColumn("previous_run", previous_run)
        .filter(col("previous_run").isNotNull())
    )
    new_snapshots = snapshots.withColumnRenamed("state", "new").join(
        run_pairs, FETCH_KEY
    )
    old_snapshots = snapshots.withColumnsRenamed(
        {"state": "old", "run_date": "previous_run"}
    ).join(run_pairs, ["previous_run", "pitcher"])

    join_keys = ["pitcher", "run_date", "previous_run", *PITCH_KEY]
    old, new = col("old"), col("new")
    change_type = (
        when(new.isNull(), "withdrawn")
        .when(old.isNull() & (new["game_date"] < col("previous_run")), "late")
        .when(old["readings"] != new["readings"], "changed")
    )
    return (
        new_snapshots.join(old_snapshots, join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change"),
            old["pitch_type"].alias("old_type"),
            new["pitch_type"].alias("new_type"),
        )
        .filter(col("change").isNotNull())
    )


def output_freshness(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Identify roster pitchers whose files are stale because recent runs skipped them.

    A skipped pitcher's existing files stay in place and carry no indication of their age.
    ``status`` is 'current', 'stale' or 'never_published'.
    """
    tables = Tables(spark, data_dir)
    details = build_run_details(
        select_used_responses(tables.responses), tables.roster, tables.codes, season
    )
    return compute_run_lag(tables.roster, details, tables.responses.select("run_date"))


def compute_run_lag(
    roster: DataFrame, details: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each pitcher's latest run with detail rows, its last game date and the count of later runs."""
    latest = F.max(struct("run_date", "game_date"))
    last_published = details.groupBy("pitcher").agg(
        latest["run_date"].alias("published_run"),
        latest["game_date"].alias("last_game"),
    )
    run_lag = size(
        F.filter("run_dates", lambda run_date: run_date > col("published_run"))
    )
    is_published = col("published_run").isNotNull()
    status = (
        when(~is_published, "never_published")
        .when(col("runs_behind") > 0, "stale")
        .otherwise("current")
    )
    return (
        roster.join(last_published, "pitcher", "left")
        .withColumn("run_dates", runs.agg(collect_set("run_date")).scalar())
        .withColumn("runs_behind", when(is_published, run_lag))
        .withColumn("status", status)
        .drop("run_dates")
    )
