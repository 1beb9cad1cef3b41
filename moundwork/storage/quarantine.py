"""Quarantine rejected input records for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def write_quarantine(rejected: DataFrame, folder: str, version: int) -> None:
    """Write an update's rejected records to ``<folder>/quarantine/version=<version>``.

    Rerunning the update overwrites its partition, so no duplicates are created.
    """
    (
        rejected.withColumn("version", lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(f"{folder}/quarantine")
    )
