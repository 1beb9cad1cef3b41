"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moundwork.schema import SchemaSpec
from moundwork.storage import files

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")

# Checkpoint directories created by materialize in the innermost temporary_steps block.
_owned_checkpoints: ContextVar[list[str]] = ContextVar("own_steps")

# Maps each DataFrame returned by materialize to its checkpoint directory.
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="moundwork-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Checkpoint ``df`` so it is computed once for all consumers and survives executor loss.

    The result is backed by Parquet, so consumers benefit from column pruning and joins are planned
    with accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "step")
    materialized_df = write_table(df, path, partition_by, compression)
    _owned_checkpoints.get([]).append(path)
    _checkpoint_dirs[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the checkpoints of DataFrames from ``materialize``. They must not be read again.

    Other DataFrames are ignored, so a loop does not need to special-case its initial input.
    """
    for df in dfs:
        if path := _checkpoint_dirs.pop(df, None):
            _delete_checkpoint(df.sparkSession, path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the checkpoints that ``materialize`` created inside the block.

    A job's result may still depend on them, so consume or save it before the block ends. Yields a
    function that retains a checkpoint by transferring its ownership to the enclosing block.
    """
    owned_dirs: list[str] = []
    outer_scope_dirs = _owned_checkpoints.get([])

    def retain_checkpoint(df: DataFrame) -> DataFrame:
        owned_dirs.remove(_checkpoint_dirs[df])
        outer_scope_dirs.append(_checkpoint_dirs[df])
        return df

    token = _owned_checkpoints.set(owned_dirs)
    try:
        yield retain_checkpoint
    finally:
        _owned_checkpoints.reset(token)
        for path in owned_dirs:
            _delete_checkpoint(spark, path)


def create_empty_df(spark: SparkSession, schema: SchemaSpec) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()
    ]
    return spark.range(0).select(*columns).filter(lit(False))


def _delete_checkpoint(spark: SparkSession, checkpoint_dir: str) -> None:
    fs, path = files.resolve_hadoop_path(spark, checkpoint_dir)
    fs.delete(path, True)
