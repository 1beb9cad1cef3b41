"""Detect benchmark passages in training texts with spaced seeds, tolerating word substitutions.

A document overlaps a benchmark item if, in some ungapped alignment, ``WINDOW`` consecutive
positions contain at least ``MIN_MATCHING_WORDS`` matching words. Joining both sides on their seeds
yields candidates with no false negatives, and the words around each hit are then verified.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from moundwork.llm.support.frames import (
    document_key,
    let,
    split_candidate_rows,
    unused_column_name,
    join_findings,
)
from moundwork.llm.support.hash_filter import HashFilter
from moundwork.llm.support.spaced_seeds import (
    LEAD,
    MASKS,
    MIN_MATCHING_WORDS,
    WINDOW,
    find_overlapping_windows,
    seed_hashes,
    windows_around,
)
from moundwork.llm.support.tasks import map_batches, map_texts, sanitize_text
from moundwork.llm.support.words import split_words
from moundwork.operators.joins import lookup_join
from moundwork.operators.sizing import fits_broadcast
from moundwork.storage.workspace import materialize, temporary_steps

# A seed is a hot key if its count exceeds this in both the benchmark and the documents, as with
# the wording of a prompt template. The threshold affects only performance, never the result.
CROWDED = 256

# Hits in the same block of this many document words share one excerpt, which bounds its size.
_EXCERPT_WORDS = 128


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps``, which has one entry per item, sorted by ``item_id``.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace.
    An overlap has the number of item words matched (``matched_words``), their fraction of the item
    (``coverage``), and their span in the document, from ``start_word`` to ``end_word`` (exclusive).

    Null and empty texts on either side never match, nor do items of fewer than eight words.
    Duplicate documents are all returned, and rows with a shared or null id are evaluated on their
    own text. Duplicate items count once. With an empty benchmark, no document is contaminated.
    """
    key = document_key(id_col, text_col)
    findings = _materialize_search_report(
        docs, benchmark, key, col(text_col), _OverlapSearch.overlaps
    )
    empty_array = array().cast(findings.schema["overlaps"].dataType)

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "overlaps": coalesce(finding.overlaps, empty_array),
        }

    return join_findings(docs, key, findings, build_output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_benchmark_overlaps`` finds no overlap, unchanged.

    A document that shares a passage with very many items is dropped without enumerating them.
    """
    key = document_key(id_col, text_col)
    key_col = unused_column_name(docs)
    findings = _materialize_search_report(
        docs, benchmark, key, col(text_col), _OverlapSearch.contaminated
    )
    contaminated_keys = findings.select(col("document").alias(key_col))
    if fits_broadcast(contaminated_keys):
        return docs.join(broadcast(contaminated_keys), key == col(key_col), "left_anti")
    candidates, clean_docs = split_candidate_rows(docs, key, findings)
    return candidates.join(contaminated_keys, key == col(key_col), "left_anti").union(
        clean_docs
    )


class _OverlapSearch:
    """Finds benchmark seed hits in the documents and resolves them to overlaps.

    The corpus is scanned once. A fixed-size filter discards nearly all of its seeds before the
    shuffle, and only short excerpts around the rest reach the join. Hits on hot seeds would fan out
    to very many items in that join, so they are included only once verified (``proved``).
    """

    def __init__(self, texts: DataFrame, benchmark: DataFrame) -> None:
        self.items = materialize(_hash_benchmark_items(benchmark))
        self.seeds = materialize(
            self.items.select("item", posexplode("seeds").alias("number", "seed"))
            .filter(col("seed") != 0)
            .select(
                "seed",
                "item",
                (col("number") / len(MASKS)).cast("int").alias("item_place"),
            )
        )
        seed_filter = texts.sparkSession.sparkContext.broadcast(
            HashFilter.of(self.seeds, "seed")
        )
        schema = (
            f"document {texts.schema['document'].dataType.simpleString()}, first_word long, "
            "words array<long>, place array<int>, seed array<long>"
        )
        excerpts = map_batches(texts, partial(_extract_excerpts, seed_filter), schema)
        self.excerpts = materialize(
            excerpts.withColumn("excerpt", monotonically_increasing_id())
        )
        seed_filter.unpersist()

        hits = self.excerpts.select("excerpt", inline(arrays_zip("place", "seed")))
        self.suggested, self.proved = hits, hits.limit(0)
        hot_seeds = materialize(
            _find_frequent_seeds(self.seeds).join(_find_frequent_seeds(hits), "seed")
        )
        if not hot_seeds.isEmpty():
            self.suggested = lookup_join(
                hits, hot_seeds, ["seed"], "left_anti", spread=["excerpt"]
            )
            self.proved = self._proved(hits, hot_seeds)

    def overlaps(self) -> DataFrame:
        """Return each contaminated ``document`` with its ``overlaps``."""
        return _aggregate_document_overlaps(
            self._compared(self.suggested.unionByName(self.proved))
        )

    def contaminated(self) -> DataFrame:
        """Return the distinct ``document`` keys of contaminated documents."""
        verified = self._compared(self.suggested).filter(
            size(_verified_positions()) > 0
        )
        preverified = self.excerpts.join(self.proved, "excerpt", "left_semi")
        return (
            verified.select("document").union(preverified.select("document")).distinct()
        )

    def _compared(self, hits: DataFrame) -> DataFrame:
        """Pair excerpt words with item words, with one row per candidate alignment ``shift``."""
        alignments = (
            lookup_join(hits, self.seeds, ["seed"], spread=["excerpt"])
            .select(
                "excerpt", "item", (col("item_place") - col("place")).alias("shift")
            )
            .distinct()
            .join(self.excerpts.drop("place", "seed"), "excerpt")
        )
        return lookup_join(
            alignments, self.items.drop("seeds"), ["item"], spread=["excerpt"]
        )

    def _proved(self, hits: DataFrame, hot_seeds: DataFrame) -> DataFrame:
        """Return the hot-seed hits of excerpts that overlap some item around those hits."""
        hits = lookup_join(hits, hot_seeds, ["seed"], "left_semi", spread=["excerpt"])
        seeds = lookup_join(
            self.seeds, hot_seeds, ["seed"], "left_semi", spread=["item"]
        )
        excerpt_windows = (
            hits.groupBy("excerpt")
            .agg(collect_set("place").alias("places"))
            .join(self.excerpts, "excerpt")
            .select("excerpt", _explode_windows("words"))
            .withColumn("name", xxhash64("window"))
        )
        item_windows = (
            seeds.groupBy("item")
            .agg(collect_set("item_place").alias("places"))
            .join(self.items, "item")
            .select(
                _min_matching_words().alias("needed"), _explode_windows("item_words")
            )
        )
        matched_hashes = find_overlapping_windows(
            excerpt_windows.drop("excerpt"), item_windows
        )
        verified = lookup_join(
            excerpt_windows, matched_hashes, ["name"], "left_semi", spread=["excerpt"]
        )
        return hits.join(verified.select("excerpt").distinct(), "excerpt")


def _materialize_search_report(
    docs: DataFrame,
    benchmark: DataFrame,
    key: Column,
    text: Column,
    build_report: Callable[[_OverlapSearch], DataFrame],
) -> DataFrame:
    """Run a search, materialize the result of ``build_report`` and drop the intermediate tables."""
    texts = docs.select(key.alias("document"), sanitize_text(text).alias("text"))
    with temporary_steps(docs.sparkSession) as keep:
        return keep(materialize(build_report(_OverlapSearch(texts, benchmark))))


def _find_frequent_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.groupBy("seed").count().filter(col("count") > CROWDED).select("seed")


def _explode_windows(words: str) -> Column:
    return explode(windows_around(col(words), col("places"))).alias("window")


def _min_matching_words() -> Column:
    return least(size("item_words"), lit(MIN_MATCHING_WORDS))


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    def hash_text(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(text).hashes
        return words.view(np.int64), seed_hashes(words).ravel()

    schema = "struct<item_words: array<long>, seeds: array<long>>"
    items = benchmark.select(
        document_key("item_id", "text").alias("item"), "text"
    ).distinct()
    hashes = map_texts(col("text"), partial(map, hash_text), schema)
    return items.select("item", hashes.alias("hashes")).select("item", "hashes.*")


def _extract_excerpts(known: Broadcast, texts: pa.RecordBatch) -> list:
    """Extract the seeds that pass the ``known`` filter, with excerpts covering all their windows."""
    rows = []
    first_words = []
    excerpts = []
    positions = []
    candidate_seeds = []
    for row, text in enumerate(texts["text"]):
        words = split_words(text.as_py()).hashes
        seeds = seed_hashes(words).ravel()
        hits = known.value.candidates(seeds)
        hits = hits[seeds[hits] != 0]
        if not len(hits):
            continue
        block_ids = hits // (len(MASKS) * _EXCERPT_WORDS)
        for block_hits in np.split(hits, np.diff(block_ids).nonzero()[0] + 1):
            starts = block_hits // len(MASKS)
            first_word = max(starts[0] - LEAD, 0)
            rows.append(row)
            first_words.append(first_word)
            excerpts.append(words[first_word : starts[-1] + WINDOW].astype(np.int64))
            positions.append((starts - first_word).astype(np.int32))
            candidate_seeds.append(seeds[block_hits])
    documents = texts["document"].take(pa.array(rows, pa.int32()))
    return [documents, first_words, excerpts, positions, candidate_seeds]


def _aggregate_document_overlaps(alignments: DataFrame) -> DataFrame:
    """Verify each excerpt-item alignment, and aggregate the matching windows per document."""
    matched = alignments.select(
        "document",
        "item",
        "first_word",
        "shift",
        size("item_words").alias("item_size"),
        explode(_verified_positions()).alias("place"),
    )
    doc_position = col("first_word") + col("place")
    per_item = matched.groupBy("document", "item", "item_size").agg(
        count_distinct(col("place") + col("shift")).alias("matched_words"),
        F.min(doc_position).alias("start_word"),
        (F.max(doc_position) + 1).alias("end_word"),
    )
    overlap = struct(
        col("item.id").alias("item_id"),
        "matched_words",
        (col("matched_words") / col("item_size")).alias("coverage"),
        "start_word",
        "end_word",
    )
    return per_item.groupBy("document").agg(
        sort_array(collect_list(overlap)).alias("overlaps")
    )


def _verified_positions() -> Column:
    """Return the excerpt positions of matching words in windows that meet the match threshold."""
    min_matches = _min_matching_words()

    def position_if_match(word: Column, position: Column) -> Column:
        return when(word == get("item_words", position + col("shift")), position)

    def filter_to_dense_windows(match_positions: Column) -> Column:
        def window_if_dense(position: Column, i: Column) -> Column:
            is_dense = get(match_positions, i + min_matches - 1) - position < WINDOW
            return when(is_dense, F.slice(match_positions, i + 1, min_matches))

        return array_distinct(
            flatten(array_compact(transform(match_positions, window_if_dense)))
        )

    return let(
        array_compact(transform("words", position_if_match)), filter_to_dense_windows
    )
