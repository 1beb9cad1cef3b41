"""Result tables for one-off jobs, overwritten on rerun or retry."""

from pyspark.sql import DataFrame

from moundwork.storage import files


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous result, and return the stored table.

    A marker file identifies the table as a result, and is written first so that a failed write can
    be retried. Raises ``FileExistsError`` if the path holds other data or is an input of ``df``.
    """
    spark = df.sparkSession
    folder, _, name = path.rpartition("/")
    marker_path = f"{folder}/_results/{name}.json"
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise FileExistsError(f"{path} already exists and is not an earlier result")
        files.write_note(spark, marker_path, {})
    elif files.any_path_under(spark, df.inputFiles(), path):
        raise FileExistsError(f"{path} already exists and is this job's input")
    df.write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)
