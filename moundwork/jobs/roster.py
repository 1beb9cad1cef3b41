"""Apply manual edits to the roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from moundwork.functions.names import stripped
from moundwork.operators.ranking import first_rows
from moundwork.schema import ROSTER_SCHEMA
from moundwork.sources.tables import Tables
from moundwork.storage.results import write_result
from moundwork.storage.workspace import new_scratch_path


def merge_roster_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply additions, renames and removals by pitcher id, and report each pitcher's change.

    Writes the updated roster to ``<out_dir>/roster.parquet`` and invalid edits to
    ``<out_dir>/quarantine``.
    """
    tables = Tables(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark, "roster")
    edits = tables.roster_edits.withColumn("problem", edit_rejection_reason())
    write_result(edits.filter("problem IS NOT NULL"), f"{output_path}/quarantine")
    merged = apply_edits(tables.roster, edits.filter("problem IS NULL"))
    return compare_rosters(
        tables.roster, write_result(merged, f"{output_path}/roster.parquet")
    )


def edit_rejection_reason() -> Column:
    """Return the reason an edit is rejected, or null if it is valid."""
    edit_kind = col("edit_kind")
    return (
        when(col("pitcher").isNull(), "no_pitcher")
        .when(
            edit_kind.isNull() | ~edit_kind.isin("add", "rename", "drop"),
            "unknown_kind",
        )
        .when((edit_kind != "drop") & stripped("pitcher_name").isNull(), "no_name")
    )


def apply_edits(roster: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Apply each pitcher's latest edit to the roster. Both 'add' and 'rename' are upserts."""
    latest_edits = first_rows(
        valid_edits, ["pitcher"], [desc("edited_at"), desc("edit_id")]
    )
    upserts = latest_edits.filter(col("edit_kind") != "drop").select(*ROSTER_SCHEMA)
    return roster.join(latest_edits, "pitcher", "left_anti").unionByName(upserts)


def compare_rosters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each pitcher on either roster as 'added', 'dropped', 'renamed' or 'kept'."""
    old_name = col("old_name")
    new_name = col("new_name")
    change_type = (
        when(old_name.isNull(), "added")
        .when(new_name.isNull(), "dropped")
        .when(old_name != new_name, "renamed")
        .otherwise("kept")
    )
    return (
        before.withColumnRenamed("pitcher_name", "old_name")
        .join(after.withColumnRenamed("pitcher_name", "new_name"), "pitcher", "full")
        .withColumn("change", change_type)
    )
