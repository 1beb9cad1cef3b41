"""Helpers for joining findings back to documents while shuffling the text at most once."""

from collections.abc import Callable, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    struct,
    transform,
    when,
    xxhash64,
)

from moundwork.llm.support.hash_filter import HashFilter
from moundwork.llm.support.tasks import ship_package
from moundwork.operators.sizing import fits_broadcast

# A key is hot if it has more than 1/HOT_KEYS of the rows, so fewer than HOT_KEYS keys can be hot.
HOT_KEYS = 10_000


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null document key that distinguishes texts sharing the same id."""
    return struct(F.col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element in a higher-order function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_cols)


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace ``columns`` from ``findings``, which has at most one row per ``document``.

    ``columns`` receives the matching row as a struct, or null if the document has no match.
    """
    # Project the join key first, so Spark can prune the text unless it is needed downstream.
    key_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, key)
    finding_col = unused_column_name(keyed_docs)
    finding = F.col(finding_col)
    finding_structs = findings.select(struct("*").alias(finding_col))
    joined = keyed_docs.join(
        finding_structs, F.col(key_col) == finding["document"], "left"
    )
    return joined.withColumns(dict(columns(finding))).drop(key_col, finding_col)


def split_candidate_rows(
    docs: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches using a Bloom filter.

    The filter is built from the ``document`` column of the materialized ``lookup`` table. Only the
    candidates need to be joined to it, so the other texts are scanned again but never shuffled.
    If ``lookup`` has too many keys for the bounded-size filter, all rows are candidates.
    """
    bloom_filter = HashFilter.of(
        lookup.select(xxhash64("document").alias("hash")), "hash"
    )
    if not bloom_filter.is_selective():
        return docs, docs.limit(0)
    ship_package(docs.sparkSession)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.admits(hashes.to_numpy()))

    is_candidate = arrow_udf(might_contain, "boolean")(xxhash64(key))
    return docs.filter(is_candidate), docs.filter(~is_candidate)


def skewed_lookup_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a materialized ``table`` with one row per key, handling key skew.

    The table's ``uses`` column holds each key's row count in ``df``. Hot keys are resolved by a
    broadcast join of fewer than ``HOT_KEYS`` rows. Their rows are then salted with a hash of all
    columns, so they spread evenly across partitions in the shuffle join for the remaining keys.
    """
    value_cols = [name for name in table.columns if name not in (key, "uses")]
    if fits_broadcast(table):
        return df.join(broadcast(table.drop("uses")), key, "left")

    total_rows = table.agg(F.sum("uses")).first()[0] or 0
    is_hot = F.col("uses") * HOT_KEYS > total_rows
    hot_lookup = table.filter(is_hot).select(key, struct(*value_cols).alias("_hot"))
    cold_lookup = table.filter(~is_hot).select(
        key, xxhash64(key).alias("_salt"), struct(*value_cols).alias("_cold")
    )
    salt = when(F.col("_hot").isNull(), xxhash64(key)).otherwise(xxhash64(*df.columns))
    return (
        df.join(broadcast(hot_lookup), key, "left")
        .withColumn("_salt", salt)
        .join(cold_lookup, [key, "_salt"], "left")
        .select(
            *df.columns,
            *[coalesce("_hot", "_cold")[col].alias(col) for col in value_cols],
        )
    )
