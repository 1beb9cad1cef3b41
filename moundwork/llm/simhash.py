"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, to_json
from xxhash import xxh64_intdigest

from moundwork.llm.support.components import connected_components
from moundwork.llm.support.frames import (
    document_key,
    skewed_lookup_join,
    split_candidate_rows,
)
from moundwork.llm.support.pigeonring import BITS, find_spanning_edges
from moundwork.llm.support.tasks import map_texts
from moundwork.storage.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_SEED = 42
# Shingles per batch, small enough for the per-bit counts to fit in 16 bits.
_VOTE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than
    half of the hashes. Shorter texts form a single shingle. Null, empty and blank texts return 0.
    """
    return map_texts(text, partial(map, partial(_fingerprint, shingle_words)), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size`` (in rows).

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is identified by its smallest id. The search is exact; ``block_size`` only controls
    how many fingerprints are compared at once.

    Texts without words form an ordinary component. Duplicate rows are reported separately, and
    rows that share an id are assigned by their own text. ``component_id`` is null only if every id
    in the component is null. Empty input returns an empty result.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, block_size, id_col, text_col
    )
    return members.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("keeper.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` component.

    Ties are broken by text hash, then by the remaining columns serialised as JSON.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, block_size, id_col, text_col
    )
    is_kept = (col("document") == col("keeper")).alias("stays")
    duplicates = materialize(
        members.filter("component_size > 1").select("document", is_kept).distinct()
    )
    key = document_key(id_col, text_col)
    candidates, unique_docs = split_candidate_rows(docs, key, duplicates)
    return (
        candidates.select(key.alias("document"), struct("*").alias("row"))
        .groupBy("document")
        .agg(min_by("row", to_json(col("row").dropFields(text_col))).alias("row"))
        .join(duplicates.filter(~col("stays")), "document", "left_anti")
        .select("row.*")
        .union(unique_docs)
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    block_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``document`` key, fingerprint, ``keeper`` and component size.

    ``keeper`` is the key of the component's canonical document. Fingerprints are deduplicated
    before the similarity search.
    """
    fingerprints = materialize(
        docs.select(
            document_key(id_col, text_col).alias("document"),
            simhash(col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("document.id").isNull().alias("unnamed"), "document")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), count("*").alias("uses")
        )
    )
    roots = connected_components(find_spanning_edges(nodes, max_distance, block_size))
    node_roots = materialize(
        nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    )

    component = coalesce("root", "fingerprint").alias("component")
    duplicate_groups = materialize(
        node_roots.groupBy(component)
        .agg(F.min("claim")["document"].alias("keeper"), F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
        .withColumn("size", col("uses"))
    )
    linked = node_roots.filter(col("root").isNotNull()).drop("claim")
    members = skewed_lookup_join(fingerprints, linked, "fingerprint").select(
        *fingerprints.columns, component
    )
    return skewed_lookup_join(members, duplicate_groups, "component").select(
        *fingerprints.columns,
        coalesce("keeper", "document").alias("keeper"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def _fingerprint(shingle_words: int, text: str) -> int:
    normalized = b" ".join(text.encode().lower().split())
    if not normalized:
        return 0
    word_starts = (
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    ).nonzero()[0]
    width = min(shingle_words, len(word_starts) - 1)
    starts = word_starts[:-width]
    ends = word_starts[width:] - 1

    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(starts), _VOTE_BATCH_SIZE):
        batch = slice(offset, offset + _VOTE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        shingles = [normalized[start:end] for start, end in spans]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)), "little", signed=True
    )
