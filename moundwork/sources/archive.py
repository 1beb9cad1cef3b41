"""Legacy detail files, stored in a flat folder and named by player."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    convert_timezone,
    count,
    desc,
    forall,
    get,
    inline,
    inline_outer,
    left,
    length,
    lit,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from moundwork.functions import csv_text
from moundwork.functions.names import folded
from moundwork.operators.joins import lookup_join
from moundwork.operators.ranking import top_ties_per_key
from moundwork.operators.sizing import repartition_if_small
from moundwork.schema import DETAIL_FILE_SCHEMA, OUTING_KEY

# Detail files are named <player name><DETAIL_SUFFIX>.
DETAIL_SUFFIX = "_first_pitch.csv"

_DETAIL_LINE_PATTERN = r"\A[0-9]{1,18},[^,]+,[^,]+,[^,]*\z"


def read_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's detail files, one row per file, using the ``archived_files`` schema."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{DETAIL_SUFFIX}"
    )
    modified_at = col("modificationTime").cast("timestamp_ntz")
    return reader.load(folder).select(
        substring_index("path", "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), modified_at).alias("modified_at"),
        col("content").cast("string").alias("csv_text"),
    )


def parse_detail_files(archived_files: DataFrame) -> DataFrame:
    """Parse each detail file into one row with typed ``records``, null if the file is invalid.

    A file is valid if it has the detail header and all data lines match it. One malformed line
    invalidates the file, since a truncated file would produce misleading percentages.
    """
    lines = col("_lines")
    is_valid = (get(lines, 0) == ",".join(DETAIL_FILE_SCHEMA)) & forall(
        "records", lambda record: record["game_date"].isNotNull()
    )
    return (
        repartition_if_small(archived_files, "file_name")
        .filter(col("file_name").endswith(DETAIL_SUFFIX))
        .withColumn("_lines", csv_text.nonempty_lines("csv_text"))
        .withColumn("records", transform(csv_text.drop_header(lines), _parse_record))
        .select(
            "file_name", "modified_at", when(is_valid, col("records")).alias("records")
        )
    )


def extract_named_records(detail_files: DataFrame) -> DataFrame:
    """Return the records with a non-null pitch name from valid files, including duplicates."""
    # With a plain inline, Spark filters out empty arrays first and parses each file three times.
    records = detail_files.select("file_name", inline_outer("records"))
    return records.filter(col("pitch_name").isNotNull())


def match_pitchers(detail_files: DataFrame, roster: DataFrame) -> DataFrame:
    """Match file names to the roster, adding ``pitcher`` and ``name_match``.

    Exact matches take precedence over normalized ones. ``name_match`` is 'exact' or 'folded' for a
    unique match, 'ambiguous' for several and 'none' for none; only a unique match sets ``pitcher``.
    """
    stem = left("file_name", length("file_name") - len(DETAIL_SUFFIX))
    exact_lookup = _build_name_lookup(
        roster, col("pitcher_name").alias("_stem"), "exact"
    )
    folded_lookup = _build_name_lookup(
        roster, folded("pitcher_name").alias("_fold"), "folded"
    )
    matched = lookup_join(
        detail_files.withColumns({"_stem": stem, "_fold": folded(stem)}).join(
            exact_lookup, "_stem", "left"
        ),
        folded_lookup.filter(col("_fold") != ""),
        ["_fold"],
        "left",
        spread=["file_name"],
    )
    best_match = coalesce("exact", "folded")
    return matched.select(
        *detail_files.columns,
        best_match["pitcher"].alias("pitcher"),
        coalesce(best_match["name_match"], lit("none")).alias("name_match"),
    )


def merge_history(matched_files: DataFrame) -> DataFrame:
    """Return distinct records from valid, matched files, using the latest file for each outing."""
    records = matched_files.filter(col("pitcher").isNotNull()).select(
        "pitcher", "file_name", "modified_at", inline(array_distinct("records"))
    )
    latest = top_ties_per_key(
        records, OUTING_KEY, [desc("modified_at"), desc("file_name")]
    )
    return latest.select("pitcher", *DETAIL_FILE_SCHEMA, "file_name")


def _parse_record(line: Column) -> Column:
    """Parse a line into a struct, or null if it is malformed. An invalid date becomes null."""
    game_pk, game_date, bucket, pitch_name = (
        split_part(line, lit(","), lit(position)) for position in (1, 2, 3, 4)
    )
    record = struct(
        game_pk.try_cast("bigint").alias("game_pk"),
        csv_text.parse_strict(game_date, "date").alias("game_date"),
        bucket.alias("bucket"),
        when(pitch_name != "", pitch_name).alias("pitch_name"),
    )
    return when(line.rlike(_DETAIL_LINE_PATTERN), record)


def _build_name_lookup(
    roster: DataFrame, name_key: Column, match_type: str
) -> DataFrame:
    """Return one row per ``name_key``, with the match result in a struct named by ``match_type``."""
    is_unique = count("*") == 1
    match_result = struct(
        when(is_unique, F.min("pitcher")).alias("pitcher"),
        when(is_unique, match_type).otherwise("ambiguous").alias("name_match"),
    )
    return roster.groupBy(name_key).agg(match_result.alias(match_type))
