"""The input tables, each a Parquet file or folder named ``<table>.parquet`` in one folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, xxhash64

from moundwork import schema
from moundwork.functions.names import PITCH_NAMES
from moundwork.operators.sizing import read_in_small_tasks
from moundwork.sources.csv_files import read_pitch_csv
from moundwork.storage import files
from moundwork.storage.workspace import materialize


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_declared_schema(pitches: DataFrame) -> DataFrame:
    """Return ``pitches`` if it has the declared columns and types. ``pitch_name`` is optional."""
    actual_types = {
        "pitch_name": schema.DECLARED_SCHEMA["pitch_name"],
        **dict(pitches.dtypes),
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in schema.DECLARED_SCHEMA.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError("the pitch table cannot be used: " + "; ".join(errors))
    return pitches


def declared_columns(pitches: DataFrame) -> list[str]:
    """Return the declared columns present in ``pitches``."""
    return [name for name in schema.DECLARED_SCHEMA if name in pitches.columns]


def with_name_column(pitches: DataFrame) -> DataFrame:
    """Add a null ``pitch_name`` column if it is missing, for reports that show the stored columns.

    Do not use the result to select openers: a null name marks a pitch as unidentified.
    """
    if "pitch_name" in pitches.columns:
        return pitches
    return pitches.withColumn(
        "pitch_name", lit(None).cast(schema.DECLARED_SCHEMA["pitch_name"])
    )


def with_row_id(scan: DataFrame) -> DataFrame:
    """Add ``ROW_ID_COLUMNS`` to a Parquet file scan."""
    row_id_exprs = [col("_metadata.row_index"), xxhash64("_metadata.file_path")]
    return scan.withColumns(dict(zip(schema.ROW_ID_COLUMNS, row_id_exprs, strict=True)))


def default_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in pitch code lookup as a DataFrame."""
    code_map = map_from_arrays(lit(list(PITCH_NAMES)), lit(list(PITCH_NAMES.values())))
    return spark.range(1).select(explode(code_map).alias(*schema.PITCH_CODES_SCHEMA))


class Tables:
    """Lazy readers for the tables in ``data_dir``. Each table is opened on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def pitches(self) -> DataFrame:
        """The stored feed, validated against the declared schema, with ``ROW_ID_COLUMNS`` added.

        Falls back to CSV files in ``pitches.csv``, which are sufficient for the season job.
        """
        parquet_path = self.path("pitches")
        csv_path = f"{self.data_dir}/pitches.csv"
        if files.exists(self.spark, csv_path) and not files.exists(
            self.spark, parquet_path
        ):
            pitches = materialize(read_pitch_csv(self.spark, csv_path, self.codes))
        else:
            pitches = validate_declared_schema(
                read_in_small_tasks(self.spark, parquet_path)
            )
        return with_row_id(pitches)

    @cached_property
    def roster(self) -> DataFrame:
        return self._read("roster", schema.ROSTER_SCHEMA)

    @cached_property
    def codes(self) -> DataFrame:
        """The pitch code lookup in ``data_dir``, falling back to the built-in one."""
        if files.exists(self.spark, self.path("pitch_codes")):
            return self._read("pitch_codes", schema.PITCH_CODES_SCHEMA)
        return default_codes(self.spark)

    @cached_property
    def responses(self) -> DataFrame:
        return self._read("feed_responses", schema.FEED_RESPONSES_SCHEMA)

    @cached_property
    def corrections(self) -> DataFrame:
        return self._read("pitch_corrections", schema.PITCH_CORRECTIONS_SCHEMA)

    @cached_property
    def roster_edits(self) -> DataFrame:
        return self._read("roster_edits", schema.ROSTER_EDITS_SCHEMA)

    @cached_property
    def archived_files(self) -> DataFrame:
        return self._read("archived_files", schema.ARCHIVED_FILES_SCHEMA)

    @cached_property
    def bucket_rules(self) -> DataFrame:
        return self._read("bucket_rules", schema.BUCKET_RULES_SCHEMA)

    def _read(self, table: str, table_schema: schema.SchemaSpec) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(table_schema)).parquet(
            self.path(table)
        )
