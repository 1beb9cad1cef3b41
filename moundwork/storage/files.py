"""File utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Iterable
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``, which may contain glob wildcards."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def get_latest_metadata_number(spark: SparkSession, folder: str) -> int:
    """Return the largest N such that ``folder`` has metadata files 1.json to N.json, or 0."""
    low, high = 0, 1
    while exists(spark, f"{folder}/{high}.json"):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if exists(spark, f"{folder}/{mid}.json"):
            low = mid
        else:
            high = mid
    return low


def read_metadata(spark: SparkSession, location: str) -> dict:
    """Read a small JSON metadata file."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, note: dict) -> None:
    """Atomically write a small JSON metadata file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def require_same_settings(spark: SparkSession, location: str, settings: dict) -> None:
    """Save ``settings`` on first use, and raise ``ValueError`` if they differ on a later call."""
    if not exists(spark, location):
        write_note(spark, location, settings)
    elif (stored := read_metadata(spark, location)) != settings:
        raise ValueError(
            f"{location} was begun with {stored}, not {settings}: use a new folder"
        )


def any_path_under(spark: SparkSession, uris: Iterable[str], folder: str) -> bool:
    """Return whether any of the Spark input file URIs equals ``folder`` or is under it."""
    fs, path = resolve_hadoop_path(spark, folder)
    folder_uri = urlsplit(fs.makeQualified(path).toUri().toString())
    return any(
        uri.netloc == folder_uri.netloc
        and f"{uri.path}/".startswith(f"{folder_uri.path}/")
        for uri in map(urlsplit, uris)
    )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
