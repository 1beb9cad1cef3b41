"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import moundwork
from moundwork.storage import files
from moundwork.storage.workspace import new_scratch_path

_shipped_to: WeakSet[SparkContext] = WeakSet()


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column, func: Callable[[Iterator[str]], Iterable[object]], return_type: str
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF. It must return one value per text."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(scalar.as_py() for scalar in texts)), arrow_type)

    return arrow_udf(process_texts, return_type)(sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. It must return columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(func(batch), schema=arrow_schema)
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it does not need to be installed there.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    package_dir = Path(moundwork.__file__).parent
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    fs, path = files.resolve_hadoop_path(
        spark, new_scratch_path(spark, "package") + ".zip"
    )
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toUri().toString())
    _shipped_to.add(spark.sparkContext)
