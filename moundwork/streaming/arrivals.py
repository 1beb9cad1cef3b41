"""Streaming file source for a table's landing directory.

Late data is always accepted, so there is no watermark that would let Spark evict state. State that
grows with the feed is therefore kept in versioned tables instead of the state store. Each
micro-batch commits one version of those tables, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moundwork.schema import SchemaSpec, to_ddl
from moundwork.sources.tables import Tables, validate_declared_schema
from moundwork.storage import files
from moundwork.storage.workspace import temporary_steps

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamSource:
    """Input location and trigger settings for a file stream.

    ``landing_dir`` defaults to the input table's path. Without an ``interval`` such as
    '5 minutes', a job processes the available files and returns; rerunning it with the same output
    directory resumes from the checkpoint. With an interval, it polls until stopped.
    """

    landing_dir: str | None = None
    interval: str | None = None
    bytes_per_batch: int = 256 * 2**30

    def read(self, tables: Tables, table_name: str, schema: SchemaSpec) -> DataFrame:
        """Read ``table_name`` as a streaming DataFrame with the given ``schema``."""
        return (
            tables.spark.readStream.schema(to_ddl(schema))
            .option("maxBytesPerTrigger", self.bytes_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(self._location(tables, table_name))
        )

    def as_landed(self, tables: Tables, batch_df: DataFrame) -> DataFrame:
        """Drop ``pitch_name`` from a batch of pitches if the source files lack that column.

        The declared schema would fill it with nulls, which would mark every pitch as unidentified.
        """
        source_df = validate_declared_schema(
            tables.spark.read.parquet(self._location(tables, "pitches"))
        )
        return (
            batch_df
            if "pitch_name" in source_df.columns
            else batch_df.drop("pitch_name")
        )

    def start(
        self, stream_df: DataFrame, out_dir: str, apply_batch: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``apply_batch(batch_df, batch_number)`` for each micro-batch.

        Batches are numbered from 1. Progress is stored in ``<out_dir>/checkpoint``, next to the
        output tables. A replaced checkpoint is rejected, because it would restart numbering at 1
        and its batches would be skipped as already committed.
        """
        spark = stream_df.sparkSession
        checkpoint_dir = f"{out_dir}/checkpoint"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            metadata = files.read_metadata(spark, f"{checkpoint_dir}/metadata")
            files.require_same_settings(
                spark, f"{out_dir}/stream.json", {"checkpoint": metadata["id"]}
            )
            with temporary_steps(spark):
                apply_batch(batch_df, batch_id + 1)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def process(
        self, stream_df: DataFrame, out_dir: str, apply_batch: BatchHandler
    ) -> None:
        """Start the streaming query and wait for it to terminate."""
        await_query(self.start(stream_df, out_dir, apply_batch))

    def _location(self, tables: Tables, table_name: str) -> str:
        # The braces turn the path into a glob, so the table can also be a single file.
        return self.landing_dir or f"{tables.data_dir}/{{{table_name}.parquet}}"


def await_query(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


DEFAULT_STREAM_SOURCE = StreamSource()
