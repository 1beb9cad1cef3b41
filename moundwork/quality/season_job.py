"""Audits of the season job's row filtering and start classification."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    first,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from moundwork.functions.buckets import MAIN_BUCKETS
from moundwork.functions.nulls import all_not_null
from moundwork.operators.detail import sequence_roster_starts, with_bucket
from moundwork.operators.naming import resolve_names
from moundwork.operators.ranking import first_rows
from moundwork.operators.roster import with_roster_flag
from moundwork.operators.sequence import is_fresh_opener
from moundwork.operators.starts import filter_season_pitches
from moundwork.plans.feed import Feed
from moundwork.schema import OUTING_KEY, PLACEMENT_COLUMNS
from moundwork.season import DEFAULT_SEASON, Season

# Filter stages in order: first on pitch rows, then on one opening pitch per plate appearance.
ROW_STAGES = [
    "input",
    "complete",
    "in_range",
    "on_roster",
    "regular_season",
    "in_start",
]
OPENER_STAGES = ["opener", "fresh", "bucketed", "named"]


def filter_funnel(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Count the input rows remaining after each filter stage of the season job."""
    feed = Feed(spark, data_dir)
    return count_rows_by_stage(feed.pitches, feed.roster, feed.codes, season)


def count_rows_by_stage(
    pitches: DataFrame, roster: DataFrame, codes: DataFrame, season: Season
) -> DataFrame:
    """Return ``rows_kept`` and ``rows_lost`` for every stage, even if no rows remain."""
    stages = [*ROW_STAGES, *OPENER_STAGES]
    totals = (
        _count_pitch_stages(pitches, roster, season)
        .unionByName(
            _count_opener_stages(pitches, roster, codes, season),
            allowMissingColumns=True,
        )
        .agg(*(coalesce(F.sum(stage), lit(0)).alias(stage) for stage in stages))
    )
    stage_structs = [
        struct(
            lit(stage_number).alias("stage_number"),
            lit(stage).alias("stage"),
            col(stage).alias("rows_kept"),
            (col(previous_stage) - col(stage)).alias("rows_lost"),
        )
        for stage_number, (previous_stage, stage) in enumerate(
            zip([stages[0], *stages], stages), start=1
        )
    ]
    return totals.select(inline(array(*stage_structs)))


def _count_pitch_stages(
    pitches: DataFrame, roster: DataFrame, season: Season
) -> DataFrame:
    counts = pitches.groupBy(
        *OUTING_KEY,
        all_not_null(PLACEMENT_COLUMNS).alias("complete"),
        season.covers_date().alias("in_range"),
        season.covers_game_type().alias("regular_season"),
    ).agg(count("*").alias("rows"), bool_or(col("inning") == 1).alias("in_start"))
    predicates = [lit(True), *map(col, ROW_STAGES[1:])]
    return with_roster_flag(counts, roster).select(
        _stage_count_columns(ROW_STAGES, predicates, col("rows"))
    )


def _count_opener_stages(
    pitches: DataFrame, roster: DataFrame, codes: DataFrame, season: Season
) -> DataFrame:
    bucketed = resolve_names(
        with_bucket(sequence_roster_starts(pitches, roster, season)), codes
    )
    predicates = [
        col("first_pitch"),
        is_fresh_opener(),
        col("bucket").isNotNull(),
        col("pitch_name").isNotNull(),
    ]
    return bucketed.select(_stage_count_columns(OPENER_STAGES, predicates, lit(1)))


def _stage_count_columns(
    stages: list[str], predicates: list[Column], row_count: Column
) -> list[Column]:
    """Build one column per stage: ``row_count`` if its predicate and all earlier ones hold, else null."""
    cumulative_predicate, columns = lit(True), []
    for stage, predicate in zip(stages, predicates, strict=True):
        cumulative_predicate &= predicate
        columns.append(when(cumulative_predicate, row_count).alias(stage))
    return columns


def roster_coverage(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Identify starters missing from the roster and roster pitchers with no starts."""
    feed = Feed(spark, data_dir)
    return compare_with_roster(filter_season_pitches(feed.pitches, season), feed.roster)


def compare_with_roster(pitches: DataFrame, roster: DataFrame) -> DataFrame:
    """Return outing and start counts and a ``status`` for each pitcher on the roster or with a start."""
    started_on = F.max(when(col("inning") == 1, col("game_date"))).alias("started_on")
    workloads = (
        pitches.groupBy(*OUTING_KEY)
        .agg(started_on)
        .groupBy("pitcher")
        .agg(
            count("*").alias("outings"),
            count("started_on").alias("starts"),
            F.max("started_on").alias("last_start"),
        )
    )
    on_roster = col("pitcher_name").isNotNull()
    status = (
        when(~on_roster, "unlisted_starter")
        .when(col("starts") > 0, "listed_starter")
        .when(col("outings") > 0, "listed_reliever")
        .otherwise("listed_idle")
    )
    return (
        roster.join(workloads, "pitcher", "full")
        .fillna(0, ["outings", "starts"])
        .filter(on_roster | (col("starts") > 0))
        .withColumn("status", status)
    )


def missing_bucket_reasons(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Report why starts are missing main buckets, which explains differences in bucket totals."""
    return explain_missing_buckets(Feed(spark, data_dir).starts(season))


def explain_missing_buckets(starts: DataFrame) -> DataFrame:
    """Return a reason per start and missing bucket: 'not_faced', 'unnamed' or 'count_not_fresh'."""
    bucket_reasons = [
        struct(
            lit(rule.label).alias("bucket"),
            _missing_bucket_reason(rule.matches()).alias("reason"),
        )
        for rule in MAIN_BUCKETS
    ]
    return (
        starts.groupBy("pitcher", "game_pk")
        .agg(
            F.min("game_date").alias("game_date"),
            array(*bucket_reasons).alias("verdicts"),
        )
        .select("pitcher", "game_pk", "game_date", inline("verdicts"))
        .filter(col("reason").isNotNull())
    )


def _missing_bucket_reason(matches_rule: Column) -> Column:
    return (
        when(~bool_or(matches_rule), "not_faced")
        .when(~bool_or(matches_rule & col("first_pitch")), "unnamed")
        .when(~bool_or(matches_rule & is_fresh_opener()), "count_not_fresh")
    )


def first_inning_relievers(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Find outings classified as starts even though another pitcher started the game."""
    feed = Feed(spark, data_dir)
    latest_pitches = feed.current(
        *PLACEMENT_COLUMNS, "pitch_number", "game_type"
    ).filter(season.covers())
    return with_roster_flag(find_first_inning_relievers(latest_pitches), feed.roster)


def find_first_inning_relievers(latest_pitches: DataFrame) -> DataFrame:
    """Return the at-bat and pitch at which each first-inning reliever entered, and the actual starter."""
    partition_keys = ["game_pk", "inning_topbot"]
    window = Window.partitionBy(*partition_keys).orderBy(
        "at_bat_number", "pitch_number"
    )
    is_mid_appearance = (
        lag("at_bat_number").over(window).eqNullSafe(col("at_bat_number"))
    )
    sequenced = latest_pitches.filter(col("inning") == 1).select(
        *partition_keys,
        "pitcher",
        first("pitcher").over(window).alias("starter"),
        col("at_bat_number").alias("entry_at_bat"),
        col("pitch_number").alias("entry_pitch"),
        (row_number().over(window) - 1).cast("bigint").alias("pitches_before"),
        is_mid_appearance.alias("mid_appearance"),
    )
    relief_pitches = sequenced.filter(col("pitcher") != col("starter"))
    return first_rows(relief_pitches, [*partition_keys, "pitcher"], ["pitches_before"])
