"""A versioned Parquet table with atomic updates by key.

Overwriting Parquet in place deletes before it writes, so a failure mid-write loses rows. Here an
update writes new data files and then commits a manifest listing all of the table's files. Until
that manifest exists, readers and restarted jobs see the previous version.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from moundwork.operators.joins import lookup_join
from moundwork.schema import SchemaSpec, to_ddl
from moundwork.storage import files
from moundwork.storage.workspace import create_empty_df, write_table


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, copy-on-write Parquet table.

    Versions are numbered consecutively from 1; version 0 is empty. Writing an existing version is
    a no-op, so retries are idempotent.

    New rows with the same ``clustered_by`` value are colocated, and each write stores an index
    mapping ``indexed_by`` values to its data files. An update of recent games therefore neither
    reads nor rewrites the files of older ones. A table without an index is always read and
    rewritten in full, so it should be small.
    """

    spark: SparkSession
    folder: str
    layout: SchemaSpec
    clustered_by: str | None = None
    indexed_by: str | None = None

    def latest_version(self) -> int:
        return files.get_latest_metadata_number(self.spark, f"{self.folder}/versions")

    def has(self, version: int) -> bool:
        return files.exists(self.spark, self._note(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        return self._scan(
            self._files(self.latest_version() if version is None else version)
        )

    def matching(
        self, version: int, keys_df: DataFrame, spread: Sequence[str] = ()
    ) -> DataFrame:
        """Return a version's rows that match ``keys_df``, using the index to prune files."""
        return _join_on_keys(
            self._scan(self._files_with(version, keys_df)), keys_df, "left_semi", spread
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows in the files that a version added."""
        return self._scan(self._files(version) - self._files(version - 1))

    def retired_by(self, version: int) -> DataFrame:
        """Return the rows in the files that a version replaced."""
        return self._scan(self._files(version - 1) - self._files(version))

    def count_changes(self, version: int, key_columns: Sequence[str]) -> DataFrame:
        """Return each key's nonzero row count delta from the previous version, as ``count``."""
        return (
            self.written_by(version)
            .select(*key_columns, lit(1).alias("count"))
            .unionByName(
                self.retired_by(version).select(*key_columns, lit(-1).alias("count"))
            )
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("count"))
            .filter(col("count") != 0)
        )

    def append(self, version: int, df: DataFrame) -> None:
        """Commit a version that appends ``df`` to the previous version."""
        if not self.has(version):
            self._commit(
                version, self._clustered(df), untouched=self._files(version - 1)
            )

    def revise(
        self,
        version: int,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        spread: Sequence[str] = (),
    ) -> None:
        """Commit a version that replaces the rows matching ``keys_df`` with ``transform(rows)``.

        Only files containing one of the keys' indexed values are rewritten. If the keys are
        skewed, pass the columns to salt the join by in ``spread``.
        """
        if self.has(version):
            return
        affected_files = self._files_with(version - 1, keys_df)
        existing_df = self._scan(affected_files)
        unchanged_df = _join_on_keys(existing_df, keys_df, "left_anti", spread)
        updated_df = self._clustered(
            transform(_join_on_keys(existing_df, keys_df, "left_semi", spread))
        )
        self._commit(
            version,
            updated_df.unionByName(unchanged_df),
            self._files(version - 1) - affected_files,
        )

    def superseded_files(self) -> list[str]:
        """List data files not referenced by the latest version, for a retention job to expire."""
        if not files.exists(self.spark, self._path("*")):
            return []
        all_files = _relative_file_paths(self._scan(["*"]))
        return [
            self._path(name)
            for name in sorted(all_files - self._files(self.latest_version()))
        ]

    def _clustered(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.layout)
        return df.hint("rebalance", self.clustered_by) if self.clustered_by else df

    def _commit(self, version: int, df: DataFrame, untouched: set[str]) -> None:
        write_id = f"{version}-{uuid4().hex}"
        written_df = write_table(df, self._path(write_id))
        if self.indexed_by:
            file_name = substring_index("_metadata.file_path", "/", -2).alias("file")
            written_df.select(self.indexed_by, file_name).distinct().write.parquet(
                self._index(write_id)
            )
        manifest = {"files": sorted(untouched | _relative_file_paths(written_df))}
        files.write_note(self.spark, self._note(version), manifest)

    def _files_with(self, version: int, keys_df: DataFrame) -> set[str]:
        """Return a version's data files that may match ``keys_df``, without opening them."""
        active_files = self._files(version)
        index_column = self.indexed_by
        if not active_files or index_column is None:
            return active_files
        write_ids = sorted({name.partition("/")[0] for name in active_files})
        index_schema = to_ddl(
            {index_column: self.layout[index_column], "file": "string"}
        )
        index_df = self.spark.read.schema(index_schema).parquet(
            *map(self._index, write_ids)
        )
        matched_df = (
            index_df.join(keys_df.select(index_column), index_column, "left_semi")
            .select("file")
            .distinct()
        )
        return active_files & {row.file for row in matched_df.collect()}

    def _files(self, version: int) -> set[str]:
        return (
            set(files.read_metadata(self.spark, self._note(version))["files"])
            if version
            else set()
        )

    def _scan(self, file_names: Collection[str]) -> DataFrame:
        if not file_names:
            return create_empty_df(self.spark, self.layout)
        return self.spark.read.schema(to_ddl(self.layout)).parquet(
            *map(self._path, sorted(file_names))
        )

    def _note(self, version: int) -> str:
        return f"{self.folder}/versions/{version}.json"

    def _index(self, write_id: str) -> str:
        return f"{self.folder}/index/{write_id}"

    def _path(self, name: str) -> str:
        return f"{self.folder}/data/{name}"


def create_game_table(
    spark: SparkSession, table_dir: str, schema: SchemaSpec
) -> VersionedTable:
    """Create a table optimized for per-game updates that mostly affect recent dates."""
    return VersionedTable(
        spark, table_dir, schema, clustered_by="game_date", indexed_by="game_pk"
    )


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, how: str, spread: Sequence[str]
) -> DataFrame:
    if spread:
        return lookup_join(df, keys_df, keys_df.columns, how, spread=spread)
    return df.join(keys_df, keys_df.columns, how)


def _relative_file_paths(df: DataFrame) -> set[str]:
    """Return the DataFrame's input files as '<directory>/<file>'."""
    return {"/".join(path.split("/")[-2:]) for path in df.inputFiles()}
