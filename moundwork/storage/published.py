"""The published folder: a detail CSV and a summary CSV for each pitcher.

    <root>/detail/pitcher=<id>/    game_pk,game_date,bucket,pitch_name
    <root>/summary/pitcher=<id>/   bucket,pitch_name,count,pct

Files are partitioned by pitcher id, so a name change cannot create a duplicate player. Writes use
dynamic partition overwrite, so other pitchers' files are untouched. Spark stages output in a hidden
directory, so files left by an incomplete write are never read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_first,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    when,
)

from moundwork.operators.ranking import sum_before
from moundwork.operators.summary import summarize
from moundwork.schema import DETAIL_FILE_SCHEMA, SUMMARY_FILE_SCHEMA, SchemaSpec, to_ddl
from moundwork.session import at_most
from moundwork.storage import files
from moundwork.storage.workspace import create_empty_df

# Quote only where needed, double embedded quotes, keep whitespace, and leave empty names unquoted.
_CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# On a local or mounted disk, Hadoop would write a hidden checksum file for each small CSV, doubling
# the number of files to create and later replace. Other file systems ignore these options.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class FileSpec:
    """The folder name, schema and sort order of one kind of published file."""

    name: str
    layout: SchemaSpec
    ascending: tuple[str, ...]
    then_descending: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        return [*map(asc, self.ascending), *map(desc, self.then_descending)]


DETAIL_CSV = FileSpec(
    "detail", DETAIL_FILE_SCHEMA, ("game_date", "game_pk"), ("at_bat_number",)
)
SUMMARY_CSV = FileSpec("summary", SUMMARY_FILE_SCHEMA, ("bucket", "pitch_name"))


class PublishedFolder:
    """Reads and writes the files under ``root``. Materialize inputs first: they are read twice."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def claim_for(self, source: str) -> None:
        """Record the folder's ``source``, raising if it was initialized from a different one.

        Sources differ in freshness, so one could silently overwrite another's newer output.
        """
        files.require_same_settings(
            self.spark, f"{self.root}/source.json", {"source": source}
        )

    def publish(self, detail: DataFrame, pitchers: DataFrame | None = None) -> None:
        """Write both files for every pitcher in ``detail``, or for all ``pitchers`` if given."""
        pitchers = detail if pitchers is None else pitchers
        self.write(DETAIL_CSV, detail, pitchers)
        self.write(SUMMARY_CSV, summarize(detail), pitchers)

    def write(self, kind: FileSpec, df: DataFrame, pitchers: DataFrame) -> None:
        """Overwrite one file for each of ``pitchers``, which must include every pitcher in ``df``.

        The header is written as a data row so that a pitcher with no rows still gets a file. Each
        pitcher's file is written by a single task, which streams through a sort that can spill.
        """
        header = lit(list(kind.layout))
        fields = array(*(col(name).cast("string") for name in kind.layout))
        headers = pitchers.select("pitcher").distinct().withColumn("_fields", header)
        records = df.withColumns({"_fields": fields, "_is_data": lit(True)})
        # File count dominates the write cost, so small partitions must not be coalesced by size.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        )
        (
            records.unionByName(headers, allowMissingColumns=True)
            .repartition(num_partitions, "pitcher")
            .sortWithinPartitions("pitcher", asc_nulls_first("_is_data"), *kind.order())
            .select(
                "pitcher", *(col("_fields")[index] for index in range(len(kind.layout)))
            )
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=0, **_CSV_DIALECT
            )
            .options(**_NO_CHECKSUM_FILES)
            .partitionBy("pitcher")
            .csv(f"{self.root}/{kind.name}", compression="none")
        )

    def has_files(self, kind: FileSpec) -> bool:
        return files.exists(self.spark, f"{self.root}/{kind.name}/pitcher=*")

    def read(self, kind: FileSpec) -> DataFrame:
        """Read all files of this kind as typed rows with ``pitcher``. Empty names become null."""
        reader = self.spark.read.format("csv").options(
            header=True, multiLine=True, **_CSV_DIALECT
        )
        return self._load(kind, reader, kind.layout)

    def pitchers(self, kind: FileSpec) -> DataFrame:
        """Return the pitchers that have a file of this kind, including header-only files."""
        return self._lines(kind).select("pitcher").distinct()

    def records(self, kind: FileSpec) -> DataFrame:
        """Return each raw CSV ``record`` with its per-file ``record_number`` (the header is 1).

        A large file is read in several splits. Each split numbers its own lines, then uses running
        totals over preceding splits to get its record offset and whether it starts inside quotes.
        """
        split_key = ["pitcher", "split"]
        lines = (
            self._lines(kind)
            .withColumn("quotes", regexp_count("value", lit('"')))
            .withColumn("parity", sum_before("quotes", split_key, ["line"]) % 2)
        )
        record_count = when(col("entry_parity") == 0, col("even")).otherwise(col("odd"))
        split_offsets = (
            lines.groupBy(*split_key)
            .agg(
                F.sum("quotes").alias("quotes"),
                count_if(col("parity") == 0).alias("even"),
                count_if(col("parity") == 1).alias("odd"),
            )
            .withColumn(
                "entry_parity", sum_before("quotes", ["pitcher"], ["split"]) % 2
            )
            .withColumn("earlier", sum_before(record_count, ["pitcher"], ["split"]))
            .select(*split_key, "entry_parity", "earlier")
        )
        running_count = count_if(col("parity") == col("entry_parity")).over(
            Window.partitionBy(*split_key).orderBy("line")
        )
        is_single_line = (col("parity") == col("entry_parity")) & (
            col("quotes") % 2 == 0
        )
        numbered = lines.join(split_offsets, split_key).withColumn(
            "record_number", col("earlier") + running_count
        )
        sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
        # Only multiline records, which are rare, need a shuffle to be reassembled.
        return (
            numbered.filter(~is_single_line)
            .groupBy("pitcher", "record_number")
            .agg(array_join(sorted_lines["value"], "\n").alias("record"))
            .union(
                numbered.filter(is_single_line).select(
                    "pitcher", "record_number", "value"
                )
            )
        )

    def _lines(self, kind: FileSpec) -> DataFrame:
        """Read each line as ``value``, with its ``split`` offset and an increasing ``line`` id."""
        if not self.has_files(kind):
            schema = {
                "pitcher": "bigint",
                "value": "string",
                "split": "bigint",
                "line": "bigint",
            }
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format("text").option("lineSep", "\n")
        return self._load(kind, reader, {"value": "string"}).withColumns(
            {
                "split": col("_metadata.file_block_start"),
                "line": monotonically_increasing_id(),
            }
        )

    def _load(
        self, kind: FileSpec, reader: DataFrameReader, schema: SchemaSpec
    ) -> DataFrame:
        schema = {"pitcher": "bigint", **schema}
        if not self.has_files(kind):
            return create_empty_df(self.spark, schema)
        # Cap listing parallelism, or Spark would launch a task per single-file pitcher directory.
        with at_most(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return (
                reader.schema(to_ddl(schema))
                .load(f"{self.root}/{kind.name}")
                .select(*schema)
            )
