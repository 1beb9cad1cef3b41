"""Broadcast and partitioning decisions based on estimated table size."""

import math

from pyspark.sql import DataFrame, SparkSession

from moundwork.session import clone_session

# Below this input size per core, a scan has so few row groups that most cores sit idle.
_SMALL_BYTES_PER_CORE = 16 * 2**20

# Pitch data expands to about 25 times its on-disk size when sorted, so Spark's default of 128 MB
# per task would need gigabytes of memory.
_TASK_BYTES = 16 * 2**20
_STORED_BYTES_PER_SHUFFLE_PARTITION = 8 * 2**20

_TASK_SIZE_SETTINGS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]
_PARTITION_COUNT_SETTINGS = [
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
]


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for a stored table is based on its file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small, CPU-heavy input across all cores. A large one has enough partitions.

    Text compresses so well that a file too small to be split can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > num_cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *keys)


def read_in_small_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table so that more data results in more tasks instead of larger ones.

    Spark sizes scans and shuffles per session, so a table too large for one task is read in a clone
    of ``spark``, which derived DataFrames inherit. Settings that already give smaller tasks are kept.
    """
    df = spark.read.parquet(path)
    stored_bytes = estimated_bytes(df)
    if stored_bytes <= _TASK_BYTES:
        return df
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: min(parse_bytes(spark.conf.get(key)), _TASK_BYTES)
        for key in _TASK_SIZE_SETTINGS
    }
    num_partitions = max(
        spark._jsparkSession.sessionState().conf().numShufflePartitions(),
        math.ceil(stored_bytes / _STORED_BYTES_PER_SHUFFLE_PARTITION),
    )
    settings = sizes | dict.fromkeys(_PARTITION_COUNT_SETTINGS, num_partitions)
    tuned_session = clone_session(
        spark, {key: str(value) for key, value in settings.items()}
    )
    return tuned_session.read.schema(df.schema).parquet(path)
