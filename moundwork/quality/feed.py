"""Checks for errors in the stored feed that can affect opening pitch selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.outcomes import (
    ADDS_BALL,
    ADDS_STRIKE,
    is_zero_zero_count,
    is_valid_count,
)
from moundwork.operators.ranking import sum_before
from moundwork.plans.feed import Feed
from moundwork.schema import PITCH_KEY, DECLARED_SCHEMA
from moundwork.sources.tables import with_name_column
from moundwork.storage.workspace import materialize

MIN_OUTAGE_PITCHES = 5


def pitch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate pitch keys, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_pitches(with_name_column(Feed(spark, data_dir).pitches))


def find_duplicate_pitches(pitches: DataFrame) -> DataFrame:
    """Count ``copies`` and ``versions`` per duplicate pitch key and list the columns that differ."""
    value_columns = [name for name in DECLARED_SCHEMA if name not in PITCH_KEY]
    versions = (
        _find_duplicate_candidates(pitches.filter(all_not_null(PITCH_KEY)))
        .groupBy(*PITCH_KEY, *value_columns)
        .agg(
            count("*").alias("copies"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .withColumn("stored", F.sum("copies").over(Window.partitionBy(*PITCH_KEY)))
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in value_columns
    ]
    return (
        versions.filter(col("stored") > 1)
        .groupBy(*PITCH_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched"),
        )
    )


def _find_duplicate_candidates(pitches: DataFrame) -> DataFrame:
    """Return the rows of plate appearances that have more rows than distinct pitch numbers.

    Pitch numbers are counted with a bitmask, so each appearance is shuffled as one small row.
    Bit or hash collisions can cause false positives, but never false negatives.
    """
    hashed = pitches.withColumn("_appearance", xxhash64("game_pk", "at_bat_number"))
    distinct_count = bit_count(bit_or(expr("shiftleft(1L, pitch_number & 63)")))
    surplus_counts = hashed.groupBy("_appearance").agg(
        (count("*") - distinct_count).alias("surplus")
    )
    candidates = materialize(
        surplus_counts.filter(col("surplus") > 0).select("_appearance")
    )
    return hashed.join(candidates, "_appearance", "left_semi")


def count_sequence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pitch numbers and ball-strike counts used to select opening pitches."""
    feed = Feed(spark, data_dir)
    return find_invalid_counts(
        feed.current(*PITCH_KEY, "pitcher", "balls", "strikes", "pitch_result")
    )


def find_invalid_counts(latest_pitches: DataFrame) -> DataFrame:
    """Return pitches with an 'illegal_count', 'number_gap' or 'wrong_count' error.

    A count is wrong if it is inconsistent with the previous pitch. After an illegal count or an
    unknown result, the expected count is undefined, so any legal count is accepted.
    """
    result = col("pitch_result")
    balls = col("balls")
    strikes = col("strikes")
    adds_strike = result.isin(ADDS_STRIKE) | ((result == "foul") & (strikes < 2))
    next_count = when(
        is_valid_count() & result.isNotNull(),
        array(
            balls + result.isin(ADDS_BALL).cast("int"),
            strikes + adds_strike.cast("int"),
        ),
    )
    window = Window.partitionBy("game_pk", "at_bat_number").orderBy("pitch_number")
    previous_number = col("previous_number")
    error = (
        when(~is_valid_count(), "illegal_count")
        .when(
            col("pitch_number") != coalesce(previous_number, lit(0)) + 1, "number_gap"
        )
        .when(previous_number.isNull() & ~is_zero_zero_count(), "wrong_count")
        .when(array(balls, strikes) != col("expected"), "wrong_count")
    )
    return (
        latest_pitches.withColumns(
            {
                "previous_number": lag("pitch_number").over(window).cast("bigint"),
                "expected": lag(next_count).over(window),
            }
        )
        .select(*PITCH_KEY, "pitcher", "balls", "strikes", error.alias("error"))
        .filter(col("error").isNotNull())
    )


def tracking_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unnamed pitches within a game, which silently drop or shift buckets."""
    feed = Feed(spark, data_dir)
    return find_null_name_runs(
        feed.current(*PITCH_KEY, "pitcher", "inning", "pitch_name")
    )


def find_null_name_runs(
    latest_pitches: DataFrame, min_pitches: int = MIN_OUTAGE_PITCHES
) -> DataFrame:
    """Return the first and last pitch of each run of at least ``min_pitches`` consecutive null names."""
    # Gaps and islands: all pitches in a run have the same number of preceding named pitches.
    island_id = sum_before("named", ["game_pk"], ["at_bat_number", "pitch_number"])
    position = struct(col("at_bat_number").alias("at_bat"), "pitch_number", "inning")
    boundary_columns = [
        agg_func(position)[field].alias(f"{prefix}_{field}")
        for prefix, agg_func in (("first", F.min), ("last", F.max))
        for field in ("at_bat", "pitch_number", "inning")
    ]
    return (
        latest_pitches.withColumn("named", col("pitch_name").isNotNull().cast("int"))
        .withColumn("stretch", island_id)
        .filter(col("named") == 0)
        .groupBy("game_pk", "stretch")
        .agg(
            *boundary_columns,
            count("*").alias("pitch_count"),
            count_distinct("pitcher").alias("pitchers"),
        )
        .filter(col("pitch_count") >= min_pitches)
        .drop("stretch")
    )
