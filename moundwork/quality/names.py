"""Name checks for the manually maintained pitch code lookup and roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from moundwork.functions.names import folded, stripped
from moundwork.functions.shares import most_frequent_sort_key
from moundwork.operators.joins import lookup_join
from moundwork.operators.naming import resolved_name, with_full_name
from moundwork.sources.tables import Tables, with_name_column


def resolve_pitch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each code and name in the feed resolves, flagging lookup gaps and mismatches."""
    tables = Tables(spark, data_dir)
    return explain_names(with_name_column(tables.pitches), tables.codes)


def explain_names(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the resolved name and its ``source`` for each (code, name) pair."""
    pair_counts = pitches.groupBy("pitch_type", "pitch_name").agg(
        count("*").alias("pitch_rows")
    )
    code_known = col("full_name").isNotNull()
    source = (
        when(stripped("pitch_name").isNotNull(), "name")
        .when(code_known, "lookup")
        .when(col("pitch_type").isNotNull(), "code")
        .otherwise("none")
    )
    return with_full_name(pair_counts, codes, spread="pitch_name").select(
        "pitch_type",
        "pitch_name",
        resolved_name().alias("resolved_name"),
        source.alias("source"),
        code_known.alias("code_known"),
        (code_known & (col("full_name") != resolved_name())).alias(
            "differs_from_lookup"
        ),
        "pitch_rows",
    )


def suggest_pitch_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest updates to the code lookup based on the names the feed uses for each code.

    Blank pitch names fall back to the lookup, so a mismatch with the feed causes one pitch type
    to be counted under two names, such as 'ST' and 'Sweeper'.
    """
    tables = Tables(spark, data_dir)
    return compare_lookup_with_feed(with_name_column(tables.pitches), tables.codes)


def compare_lookup_with_feed(pitches: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the most frequent ``feed_name`` and a ``suggestion`` for each code.

    The suggestion is 'add' if the lookup lacks the code, 'respell' if the names differ, 'keep' if
    they match, and 'no_evidence' if the feed has no name for the code.
    """
    most_frequent = F.min(most_frequent_sort_key())
    name_stats = (
        pitches.filter(col("pitch_type").isNotNull())
        .groupBy("pitch_type", "pitch_name")
        .count()
        .groupBy("pitch_type", stripped("pitch_name").alias("pitch_name"))
        .agg(F.sum("count").alias("count"))
        .filter(col("pitch_name").isNotNull())
        .groupBy("pitch_type")
        .agg(
            most_frequent["pitch_name"].alias("feed_name"),
            F.sum("count").alias("named_rows"),
            (most_frequent["count"] / F.sum("count")).alias("agreement"),
        )
    )
    suggestion = (
        when(col("feed_name").isNull(), "no_evidence")
        .when(col("full_name").isNull(), "add")
        .when(col("full_name") != col("feed_name"), "respell")
        .otherwise("keep")
    )
    joined = codes.join(name_stats, "pitch_type", "full").fillna(0, ["named_rows"])
    return joined.withColumn("suggestion", suggestion)


def roster_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitchers whose names match after normalizing case, accents and punctuation.

    A collision means either one player has two IDs, or different players have ambiguous file names.
    """
    return find_name_collisions(Tables(spark, data_dir).roster)


def find_name_collisions(roster: DataFrame) -> DataFrame:
    """Return pitchers with a duplicate ``folded_name`` and the number of ``pitchers`` sharing it."""
    normalized = roster.withColumn("folded_name", folded("pitcher_name")).filter(
        "folded_name <> ''"
    )
    collisions = (
        normalized.groupBy("folded_name")
        .agg(count("*").alias("pitchers"))
        .filter("pitchers > 1")
    )
    return lookup_join(normalized, collisions, ["folded_name"], spread=["pitcher"])
