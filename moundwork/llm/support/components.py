"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from moundwork.llm.support.frames import skewed_lookup_join
from moundwork.storage.workspace import materialize, create_empty_df, release

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node in the undirected edge list ``(a, b)`` of longs.

    All nodes in a component share a root, which is a member of that component. Self-loops are
    ignored. Each iteration merges nodes with their neighbours in a new pseudo-random order. This
    shrinks any graph by a constant factor on average, so even long chains converge quickly.
    """
    spark = edges.sparkSession
    edges = materialize(_normalize_edges(edges))
    merge_history = []
    while n_edges := edges.count():
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_edges // _EDGES_PER_TASK
        )
        merges = _find_merges(edges, len(merge_history), n_partitions)
        contracted = materialize(_contract_edges(edges, merges).coalesce(n_partitions))
        release(edges)
        edges = contracted
        merge_history.append((merges, n_partitions))
    release(edges)

    if not merge_history:
        return create_empty_df(spark, {"node": "bigint", "root": "bigint"})
    roots, _ = merge_history.pop()
    for merges, n_partitions in reversed(merge_history):
        roots = _resolve_roots(merges, roots, n_partitions)
    return roots.select("node", "root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_merges(edges: DataFrame, seed: int, n_partitions: int) -> DataFrame:
    """Map each node to its parent or grandparent, whichever has the lower hash.

    A node's parent is its neighbour with the lowest hash. The second hop lets a star of any size
    contract in a single iteration.
    """

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("near"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    parents = materialize(
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(
            min_by("near", hash_node("near")).alias("near"), count("*").alias("degree")
        )
        .coalesce(n_partitions)
    )
    grandparents = parents.toDF("near", "far", "uses")
    root = when(hash_node("near") < hash_node("far"), col("near")).otherwise(col("far"))
    merges = materialize(
        skewed_lookup_join(parents, grandparents, "near")
        .select("node", root.alias("root"), col("degree").alias("uses"))
        .coalesce(n_partitions)
    )
    release(parents)
    return merges


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = skewed_lookup_join(
            edges, merges.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)
    return _normalize_edges(edges)


def _resolve_roots(
    merges: DataFrame, later_roots: DataFrame, n_partitions: int
) -> DataFrame:
    """Resolve one iteration's merges to the final roots found by later iterations."""
    merges, inputs = merges.select("node", "root"), [merges, later_roots]
    sizes = merges.groupBy("root").agg(count("*").alias("uses"))
    final_roots = later_roots.select(
        col("node").alias("root"), col("root").alias("final")
    )
    final_roots = materialize(sizes.join(final_roots, "root").coalesce(n_partitions))
    roots = materialize(
        skewed_lookup_join(merges, final_roots, "root")
        .select("node", coalesce("final", "root").alias("root"))
        .coalesce(n_partitions)
    )
    release(final_roots, *inputs)
    return roots
