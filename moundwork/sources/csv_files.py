"""Read pitches from CSV files, each with its own header and one record per line.

Spark's CSV reader assumes one column order for all files and validates records individually.
Parsing lines with ``from_csv`` instead lets each file have its own columns and allows a malformed
file to be skipped entirely. Large files are still split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_and,
    col,
    concat,
    from_csv,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    size,
    struct,
    transform,
)

from moundwork.functions import csv_text
from moundwork.operators.joins import lookup_join
from moundwork.operators.naming import fill_missing_names
from moundwork.schema import DECLARED_SCHEMA
from moundwork.storage.workspace import materialize

_REQUIRED_FIELDS = [name for name in DECLARED_SCHEMA if name != "pitch_name"]

# Sentinel appended as the last field to count a line's fields. An unclosed quoted field consumes it.
_END_OF_LINE = "\N{SYMBOL FOR RECORD SEPARATOR}"


def validate_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty ``file``, with its ``header`` and a ``sound`` validity flag.

    A valid file has the required columns, the same number of fields on every line, and no
    unclosed quotes.
    """
    return _validate_records_by_file(_read_records(spark, path))


def read_pitch_csv(spark: SparkSession, path: str, codes: DataFrame) -> DataFrame:
    """Read the declared columns from all valid files. Unparseable values become null."""
    records = _read_records(spark, path)
    file_layouts = materialize(
        _validate_records_by_file(records)
        .filter("sound")
        .withColumn("places", csv_text.header_indices(DECLARED_SCHEMA, "header"))
        .withColumn("has_pitch_name", array_position("header", "pitch_name") > 0)
    )
    declared_values = transform("places", lambda index: get("fields", index))
    pitches = (
        lookup_join(records, file_layouts, ["file"], spread=["order"])
        .filter(col("fields") != col("header"))
        .withColumn("record", declared_values)
        .select(
            "has_pitch_name", *csv_text.parse_columns(col("record"), DECLARED_SCHEMA)
        )
    )
    return fill_missing_names(pitches, codes).select(*DECLARED_SCHEMA)


def _validate_records_by_file(records: DataFrame) -> DataFrame:
    header = min_by("fields", struct("split", "order"))
    field_count = size("fields")
    is_valid = (
        (F.min(field_count) == F.max(field_count))
        & bool_and("quotes_closed")
        & (array_min(csv_text.header_indices(_REQUIRED_FIELDS, header)) >= 0)
    )
    return records.groupBy("file").agg(header.alias("header"), is_valid.alias("sound"))


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    line = col("value")
    lines = spark.read.text(path).filter(line != "")
    headers = lines.filter(line.contains("at_bat_number"))
    max_commas = headers.agg(F.max(regexp_count(line, lit(",")))).first()[0] or 0
    field_names = [f"field{index}" for index in range(max_commas + 2)]
    schema_ddl = ", ".join(f"{name} string" for name in field_names)
    parsed = from_csv(
        concat(line, lit(f",{_END_OF_LINE}")), schema_ddl, {"escape": '"'}
    )
    fields = array(*(f"parsed.{name}" for name in field_names))
    field_count = greatest(array_position(fields, _END_OF_LINE).cast("int") - 1, lit(0))
    return materialize(
        lines.withColumn("parsed", parsed).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("order"),
            (regexp_count(line, lit('"')) % 2 == 0).alias("quotes_closed"),
            F.slice(fields, 1, field_count).alias("fields"),
        )
    )
