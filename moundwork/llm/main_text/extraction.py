"""Train the node classifier and apply it to DataFrames of HTML pages."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from moundwork.llm.main_text.boosting import BoostedTrees
from moundwork.llm.main_text.dom import Forest
from moundwork.llm.main_text.nodes import NodeTable
from moundwork.llm.support.tasks import map_batches, map_texts, sanitize_text

# Pages are added to a scoring batch until it reaches this many nodes.
_NODES_PER_BATCH = 8192


def train_extractor(
    labelled_pages: DataFrame,
    *,
    max_nodes: int = 40_000,
    trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
    html_col: str = "html",
) -> BoostedTrees:
    """Train the node classifier on pages with labelled main text.

    An element with ``data-label="main"`` is main text, except for descendants marked
    ``data-label="other"``. ``composed_pages`` generates such pages, which can be combined with
    hand-labelled ones. Pages are parsed on the executors, and the model is fitted to a
    deterministic sample of at most ``max_nodes`` nodes. Raises ``ValueError`` unless the sample
    contains both classes.
    """
    pages = labelled_pages.select(sanitize_text(col(html_col)).alias("html"))
    nodes = map_batches(
        pages, _build_training_examples, "features array<float>, label boolean"
    )
    sample = nodes.orderBy(xxhash64("features"), "label").limit(max_nodes).toArrow()
    labels = sample["label"].to_numpy()
    if labels.all() or not labels.any():
        raise ValueError("the labelled pages must have both main text and other text")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    return BoostedTrees.fit(features, labels, trees, depth, learning_rate)


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    *,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add ``text_col`` with each page's article title and body, excluding boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Scripts, styles and hidden elements are always excluded.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. Rows are processed independently,
    so duplicates get identical text and there is no shuffle. Empty input returns an empty result.
    """
    return pages.withColumn(
        text_col, map_texts(col(html_col), partial(_extract_texts, model), "string")
    )


def _iter_forests(pages: Iterable[str]) -> Iterator[Forest]:
    forest = Forest()
    for html in pages:
        forest.add_page(html)
        if len(forest.nodes) >= _NODES_PER_BATCH:
            yield forest
            forest = Forest()
    if forest.pages:
        yield forest


def _build_training_examples(pages: pa.RecordBatch) -> list:
    tables = [NodeTable(forest) for forest in _iter_forests(pages["html"].to_pylist())]
    features = [row for table in tables for row in table.features()]
    return [features, np.concatenate([table.labels() for table in tables])]


def _extract_texts(model: BoostedTrees, pages: Iterable[str]) -> Iterator[str]:
    for forest in _iter_forests(pages):
        table = NodeTable(forest)
        selected = table.decode(model.log_odds(table.features())).tolist()
        node_to_page = table.page.tolist()
        blocks = [[] for _ in range(forest.pages)]
        for node, text in forest.texts.items():
            if selected[node]:
                blocks[node_to_page[node]].append(text)
        yield from map("\n\n".join, blocks)
