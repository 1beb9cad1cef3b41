"""Opening pitch outcomes and breakdowns by batter and catcher."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.outcomes import is_strike, is_swing, reached_base
from moundwork.functions.shares import most_frequent_sort_key
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import first_rows
from moundwork.operators.roster import reduce_for_roster
from moundwork.operators.versions import select_fresh_openers
from moundwork.plans.feed import Feed, join_on_appearance
from moundwork.storage.workspace import materialize

RECENT_OPENERS = 3


def opening_pitch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strike, whiff and on-base rates for each opening pitch."""
    feed = Feed(spark, data_dir)
    return compute_outcome_rates(
        join_on_appearance(feed.openers("pitch_result"), feed.appearances("pa_result"))
    )


def compute_outcome_rates(openers: DataFrame) -> DataFrame:
    """Compute outcome rates per pitcher, season and pitch name, each ignoring null results."""
    is_whiff = when(is_swing(), col("pitch_result") == "swinging_strike")
    return openers.groupBy("pitcher", "season", "pitch_name").agg(
        count("*").alias("openers"),
        count("pitch_result").alias("judged"),
        _rate(is_strike()).alias("strike_rate"),
        _rate(is_whiff).alias("whiff_rate"),
        count("pa_result").alias("finished"),
        _rate(reached_base()).alias("on_base_rate"),
    )


def batter_first_pitch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batter's opening pitches faced and swing rates by pitcher handedness."""
    return build_batter_profiles(
        Feed(spark, data_dir).openers("batter", "p_throws", "pitch_result")
    )


def build_batter_profiles(openers: DataFrame) -> DataFrame:
    """Return the most frequent opener and the swing rates per batter and pitcher handedness."""
    keys = ["batter", "p_throws"]
    counts = _group_by_name_and_column(
        openers.filter(all_not_null(keys)), keys, "pitcher"
    ).agg(
        count("*").alias("count"),
        count("pitch_result").alias("judged"),
        count_if(is_swing()).alias("swings"),
    )
    top_pitch = F.min(
        _on_name_rows(most_frequent_sort_key("count", "judged", "swings"))
    )
    total, with_result, swings = (
        F.sum(_on_name_rows(col(c))) for c in ("count", "judged", "swings")
    )
    return counts.groupBy(*keys).agg(
        total.alias("openers"),
        count("pitcher").alias("pitchers"),
        top_pitch["pitch_name"].alias("top_pitch"),
        (top_pitch["count"] / total).alias("top_share"),
        try_divide(swings, with_result).alias("swing_rate"),
        try_divide(top_pitch["swings"], top_pitch["judged"]).alias(
            "top_pitch_swing_rate"
        ),
    )


def matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rostered pitcher's opening pitches against every batter they have faced."""
    feed = Feed(spark, data_dir)
    openers = reduce_for_roster(
        feed.pitches,
        feed.roster,
        lambda df: select_fresh_openers(df, feed.codes, ["batter"]),
    )
    return matchups(materialize(openers))


def matchups(openers: DataFrame) -> DataFrame:
    """Return the most frequent opener and the latest openers per pitcher and batter.

    Frequency ties are broken in favour of the most recently thrown pitch.
    """
    keys = ["pitcher", "batter"]
    order_cols = ["game_date", "game_pk", "at_bat_number"]
    with_batter = openers.filter(col("batter").isNotNull())

    top_pitch = F.max(_on_name_rows(struct("count", "latest", "pitch_name")))
    totals = (
        _group_by_name_and_column(with_batter, keys, "game_pk")
        .agg(count("*").alias("count"), F.max(struct(*order_cols)).alias("latest"))
        .groupBy(*keys)
        .agg(
            F.sum(_on_name_rows(col("count"))).alias("openers"),
            count("game_pk").alias("games"),
            F.max("latest.game_date").alias("last_date"),
            top_pitch["pitch_name"].alias("top_pitch"),
            top_pitch["count"].alias("top_count"),
        )
    )
    newest_first = sort_array(
        collect_list(struct(*order_cols, "pitch_name")), asc=False
    )
    recent_openers = (
        first_rows(
            with_batter, keys, [desc(name) for name in order_cols], RECENT_OPENERS
        )
        .groupBy(*keys)
        .agg(array_join(newest_first["pitch_name"], "|").alias("last_three"))
    )
    return totals.join(recent_openers.hint("merge"), keys)


def catcher_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catcher's opening pitch mix with the same pitchers' mix to other catchers."""
    return compare_observed_to_expected(Feed(spark, data_dir).openers("catcher"))


def compare_observed_to_expected(openers: DataFrame) -> DataFrame:
    """Compute observed and expected pitch counts per catcher and pitch name.

    Expected counts use each pitcher's mix with their other catchers, so pitchers with only one
    catcher are excluded.
    """
    counts = materialize(
        openers.filter(col("catcher").isNotNull())
        .groupBy("pitcher", "catcher", "pitch_name")
        .count()
    )
    pair_counts = _name_counts(counts, ["pitcher", "catcher"], "together")
    pitcher_counts = _name_counts(
        counts.groupBy("pitcher", "pitch_name").agg(F.sum("count").alias("count")),
        ["pitcher"],
        "overall",
    )
    pair_total = col("together.total")
    others_total = col("overall.total") - col("together.total")
    observed = coalesce(try_element_at("together.names", col("pitch_name")), lit(0))
    expected = pair_total * ((col("thrown") - observed) / others_total)
    return (
        lookup_join(pair_counts, pitcher_counts, ["pitcher"], spread=["catcher"])
        .filter(others_total > 0)
        .select("*", explode("overall.names").alias("pitch_name", "thrown"))
        .groupBy("catcher", "pitch_name")
        .agg(F.sum(observed).alias("observed"), F.sum(expected).alias("expected"))
        .withColumn("ratio", try_divide("observed", "expected"))
    )


def _name_counts(counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Aggregate each key into a struct of ``total`` and ``names``, a map of pitch name to count."""
    counts_by_name = map_from_entries(collect_list(struct("pitch_name", "count")))
    summary = struct(F.sum("count").alias("total"), counts_by_name.alias("names"))
    return counts.groupBy(*keys).agg(summary.alias(output_col))


def _group_by_name_and_column(
    df: DataFrame, keys: Sequence[str], column: str
) -> GroupedData:
    """Build two grouping sets: by pitch name, and by ``column`` to count its distinct values."""
    return df.groupingSets(
        [[*keys, "pitch_name"], [*keys, column]], *keys, "pitch_name", column
    )


def _on_name_rows(value: Column) -> Column:
    return when(col("pitch_name").isNotNull(), value)


def _rate(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))
