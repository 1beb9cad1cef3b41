"""Track which input files a job has ingested.

Progress is tracked by file rather than by timestamp, because files can arrive late. Before any
processing, each load writes a manifest of the input files and the ``fetched_at`` range to read from
each. An interrupted load therefore resumes over the same rows even if more data has arrived.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from moundwork.operators.joins import lookup_join
from moundwork.schema import to_ddl
from moundwork.sources.tables import Tables, with_row_id
from moundwork.storage import files
from moundwork.storage.workspace import (
    materialize,
    create_empty_df,
    release,
    write_table,
)

# A file overwritten at the same path is treated as a new file.
_FILE_SCHEMA = {
    "input": "string",
    "path": "string",
    "uri": "string",
    "modified": "timestamp",
}
# Rows in [since, until) are pending. A file is fully consumed once until is datetime.max.
_FILE_RANGES_SCHEMA = _FILE_SCHEMA | {
    "since": "timestamp_ntz",
    "until": "timestamp_ntz",
}


@dataclass(frozen=True)
class Load:
    """The data that arrived since the previous load. Loads are numbered consecutively from 1."""

    number: int
    spans: DataFrame
    note: dict

    def lost_files(self, table: str) -> bool:
        """Return whether any previously ingested files have been deleted or overwritten."""
        return self.note["tables"][table]["lost"] > 0

    def new_rows(self, table: str, source_df: DataFrame) -> DataFrame:
        """Read pending rows of ``table`` with the columns of ``source_df``, skipping other files."""
        ranges = self.spans.filter((col("input") == table) & _is_due())
        scan = with_row_id(_scan(source_df, ranges))
        if self.note["tables"][table]["partial"]:
            with_uri = scan.withColumn("uri", col("_metadata.file_path"))
            joined = lookup_join(
                with_uri, ranges, ["uri"], spread=["_row"], sized_like=self.spans
            )
            scan = joined.filter(
                (_fetched_at_or_min() >= col("since"))
                & (_fetched_at_or_min() < col("until"))
            )
        return scan.select(*source_df.columns)


class LoadLog:
    """A log of incremental loads for the ``inputs`` tables, stored in ``<folder>/loads``."""

    def __init__(self, tables: Tables, folder: str, inputs: Sequence[str]) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.folder = f"{folder}/loads"
        self.inputs = inputs

    def take_in(
        self,
        last_completed: int,
        apply_load: Callable[[Load], None],
        cutoff: datetime | None = None,
    ) -> int:
        """Resume the latest load if it is after ``last_completed``, then load any new data.

        Pitches fetched at or after ``cutoff`` are deferred to a later load. No load is created if
        nothing has changed. Returns the latest load number.
        """
        load_number = files.get_latest_metadata_number(self.spark, self.folder)
        if load_number > last_completed:
            apply_load(self._load(load_number))
        if self._begin(load_number + 1, cutoff):
            load_number += 1
            apply_load(self._load(load_number))
        return load_number

    def _load(self, load_number: int) -> Load:
        metadata = files.read_metadata(self.spark, f"{self.folder}/{load_number}.json")
        ranges = self.spark.read.schema(to_ddl(_FILE_RANGES_SCHEMA)).parquet(
            f"{self.folder}/{metadata['spans']}"
        )
        return Load(load_number, ranges, metadata)

    def _begin(self, load_number: int, cutoff: datetime | None) -> bool:
        previous = (
            self._load(load_number - 1).spans
            if load_number > 1
            else create_empty_df(self.spark, _FILE_RANGES_SCHEMA)
        )
        current_files = reduce(DataFrame.union, map(self._listing, self.inputs))
        since = coalesce("taken", _timestamp_literal(datetime.min))
        until = when(
            col("present"), greatest(since, _timestamp_literal(cutoff or datetime.max))
        )
        file_diff = materialize(
            current_files.withColumn("present", lit(True))
            .join(
                previous.select(*_FILE_SCHEMA, col("until").alias("taken")),
                list(_FILE_SCHEMA),
                "full",
            )
            .select(*_FILE_SCHEMA, since.alias("since"), until.alias("until"))
        )
        counts = self._count(file_diff)
        has_changes = any(count["due"] or count["lost"] for count in counts.values())
        if has_changes:
            ranges = file_diff.filter(col("until").isNotNull())
            name = f"{load_number}-{uuid4().hex}"
            write_table(
                self._closed(ranges) if cutoff else ranges, f"{self.folder}/{name}"
            )
            metadata = {"spans": name, "tables": counts}
            files.write_note(self.spark, f"{self.folder}/{load_number}.json", metadata)
        release(file_diff)
        return has_changes

    def _listing(self, table: str) -> DataFrame:
        input_files = self.spark.read.format("binaryFile").load(self.tables.path(table))
        columns = [lit(table), "path", "_metadata.file_path", "modificationTime"]
        return input_files.select(*columns).toDF(*_FILE_SCHEMA)

    def _count(self, ranges: DataFrame) -> dict[str, dict[str, int]]:
        since, until = col("since"), col("until")
        is_full_range = (since == _timestamp_literal(datetime.min)) & (
            until == _timestamp_literal(datetime.max)
        )
        conditions = {
            "due": _is_due(),
            "partial": _is_due() & ~is_full_range,
            "lost": until.isNull(),
        }

        def count_files(table: str) -> Column:
            in_table = col("input") == table
            return struct(
                *(count_if(in_table & conditions[k]).alias(k) for k in conditions)
            ).alias(table)

        return ranges.agg(*map(count_files, self.inputs)).first().asDict(recursive=True)

    def _closed(self, ranges: DataFrame) -> DataFrame:
        """Mark files whose pitches all precede the cutoff as fully consumed, to avoid rescans."""
        max_fetched_at = (
            _scan(self.tables.pitches, ranges.filter(_is_due()))
            .groupBy(col("_metadata.file_path").alias("uri"))
            .agg(F.max(_fetched_at_or_min()).alias("newest"))
        )
        consumed_until = when(
            col("newest") < col("until"), _timestamp_literal(datetime.max)
        )
        updated = ranges.join(max_fetched_at, "uri", "left").withColumn(
            "until", coalesce(consumed_until, "until")
        )
        return updated.select(*_FILE_RANGES_SCHEMA)


def _scan(source_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Read only the files in ``ranges``. As in any scan, the driver's file index holds the paths."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
        for row in ranges.select("path").collect()
    ]
    reader = source_df.sparkSession.read.schema(source_df.schema)
    if paths and (base_match := re.match(r"(.*?\.parquet)/[^/]*=", paths[0])):
        reader = reader.option("basePath", base_match[1])
    return reader.parquet(*paths)


def _is_due() -> Column:
    return col("since") < col("until")


def _fetched_at_or_min() -> Column:
    return coalesce("fetched_at", _timestamp_literal(datetime.min))


def _timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")
