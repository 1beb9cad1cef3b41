"""Exact token counting. Very large documents are tokenized in overlapping chunks."""

from bisect import bisect_left
from functools import partial
from itertools import chain
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moundwork.llm.support.tasks import map_texts
from moundwork.llm.support.vocabularies import Vocabulary, load_vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 32,
    text_col: str = "text",
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each document's full text.

    No special tokens are added and nothing is truncated. The tokenizer needs far more memory than
    its input, so texts longer than ``chunk_chars`` are encoded in chunks. The chunk and overlap
    sizes affect only memory usage and runtime, never the count.

    Null and empty texts have zero tokens. Rows are counted independently, so duplicate rows get
    the same count and no shuffle is needed. An empty input returns an empty result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    load_vocabulary(vocabulary_file)

    def count(text: str) -> int:
        return count_tokens_chunked(
            load_vocabulary(vocabulary_file), text, chunk_chars, overlap_chars
        )

    return docs.withColumn(
        "n_tokens", map_texts(col(text_col), partial(map, count), "long")
    )


class _Chunk:
    """Token offsets for one slice of a text."""

    def __init__(self, vocabulary: Vocabulary, text: str, start: int, end: int) -> None:
        self.start, self.end = start, end
        self.spans = vocabulary.spans(text[start:end])

    def tokens_before(self, position: int) -> int:
        return bisect_left(self.spans, position - self.start, key=itemgetter(0))

    def breaks_at(self, position: int) -> bool:
        num_before = self.tokens_before(position)
        return num_before == 0 or self.spans[num_before - 1][1] <= position - self.start


def count_tokens_chunked(
    vocabulary: Vocabulary, text: str, chunk_chars: int, overlap_chars: int
) -> int:
    """Count a text's tokens while keeping only two tokenized chunks in memory.

    Tokens near a chunk's edges may be wrong, but between two stable boundaries they match those of
    the full text. Adjacent chunks are stitched together at such a boundary within their overlap.
    If there is none, the overlap is doubled, in the worst case up to the end of the text.
    """
    if len(text) <= chunk_chars:
        return len(vocabulary.ids(text))

    make_chunk = partial(_Chunk, vocabulary, text)
    left = make_chunk(0, chunk_chars)
    total = 0
    prev_boundary = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = make_chunk(
            max(left.end - overlap, prev_boundary), left.end + chunk_chars
        )
        boundary = _find_common_boundary(vocabulary, text, left, right)
        if boundary is None:
            left = make_chunk(left.start, left.end + overlap)
            overlap *= 2
        else:
            total += left.tokens_before(boundary) - left.tokens_before(prev_boundary)
            left = right
            prev_boundary = boundary
            overlap = overlap_chars
    return total + len(left.spans) - left.tokens_before(prev_boundary)


def _find_common_boundary(
    vocabulary: Vocabulary, text: str, left: _Chunk, right: _Chunk
) -> int | None:
    """Find a stable token boundary shared by both chunks, starting from the overlap's midpoint."""
    midpoint = (right.start + left.end + 1) // 2
    for position in chain(
        range(midpoint, left.end - 1), range(right.start + 1, midpoint)
    ):
        if (
            left.breaks_at(position)
            and right.breaks_at(position)
            and vocabulary.is_stable(text, position)
        ):
            return position
    return None
