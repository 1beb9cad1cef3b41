"""Detect licence texts and notices using winnowed fingerprints and banded alignment."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moundwork.llm.license_templates import TEMPLATES, Template
from moundwork.llm.support.tasks import map_texts
from moundwork.llm.support.words import ngram_hashes, split_words

MATCHES_SCHEMA = "array<struct<license: string, form: string, coverage: double, start: long, end: long>>"

# Any NGRAM_WORDS + WINDOW - 1 consecutive words shared with a template contain a fingerprint.
NGRAM_WORDS = 3
WINDOW = 4

_MATCH, _MISMATCH, _GAP = 3, -1, -1
_PREFILTER_BITS = 20


class Match(NamedTuple):
    """The span of a template match, and the fraction of the template's words matched."""

    license: str
    form: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches``, which lists every licence found in the text, ordered by position.

    A match has the ``license``, the template's ``form``, its ``coverage`` (the fraction of the
    template's words that were aligned), and the ``start`` and exclusive ``end`` in code points.
    Matching ignores case, punctuation, comment markers and line breaks. Where matches overlap, the
    highest-scoring one is kept; ties go to the higher coverage and then to the earlier template.

    Null and empty texts have no matches. Each row is scanned in full and independently, so
    duplicate rows get identical results and there is no shuffle. Empty input gives an empty result.
    """
    scan = partial(map, TemplateIndex(templates, min_coverage).matches)
    return docs.withColumn(
        "license_matches", map_texts(col(text_col), scan, MATCHES_SCHEMA)
    )


def winnow(ngrams: np.ndarray, window: int) -> list[int]:
    """Return the distinct positions of the minimum hash in each sliding window."""
    min_offsets = sliding_window_view(ngrams, window).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets))).tolist()


@lru_cache(maxsize=512)
def align(wanted: tuple, found: tuple, band: int) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matching index pairs of the best banded local alignment.

    Word i of ``wanted`` may be aligned with words i to i + 2 * band of ``found``.
    """
    # Each cell holds a score and its traceback, a linked list of matching pairs.
    best = empty = (0, None)
    row = [empty] * (2 * band + 2)
    for pos, template_word in enumerate(wanted):
        left = empty
        for shift, text_word in enumerate(found[pos : pos + 2 * band + 1]):
            score, pairs = row[shift]
            if template_word == text_word:
                score = score + _MATCH
                pairs = ((pos, pos + shift), pairs)
            else:
                score += _MISMATCH
            for neighbour in (left, row[shift + 1]):
                if neighbour[0] + _GAP > score:
                    score, pairs = neighbour[0] + _GAP, neighbour[1]
            left = row[shift] = (score, pairs) if score > 0 else empty
            if score > best[0]:
                best = left
    score, node = best
    aligned = []
    while node:
        pair, node = node
        aligned.append(pair)
    return score, aligned[::-1]


class TemplateIndex:
    """An inverted index from winnowed fingerprints to their positions in the templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self.templates = tuple(templates)
        self.min_coverage = min_coverage
        self.words: list[tuple[int, ...]] = []
        self.required: list[set[int]] = []
        self.fingerprint_counts: list[int] = []
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            words = split_words(template.text)
            ngrams = ngram_hashes(words.hashes, NGRAM_WORDS)
            if not len(ngrams):
                raise ValueError(
                    f"a template needs {NGRAM_WORDS} words: {template.text!r}"
                )
            # Keep all hashes of a short notice, or one changed word could cause a missed match.
            positions = winnow(ngrams, WINDOW if len(ngrams) > 4 * WINDOW else 1)
            for pos in positions:
                postings[int(ngrams[pos])].append((template_id, pos))
            required_spans = [
                words.starts.searchsorted(m.span())
                for m in _find_required_phrases(template.text)
            ]
            self.words.append(tuple(words.hashes.tolist()))
            self.required.append(
                {pos for span in required_spans for pos in range(*span)}
            )
            self.fingerprint_counts.append(len(positions))
        self.postings = dict(postings)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(np.fromiter(postings, np.uint64))] = True
        self.screen = prefilter

    def matches(self, text: str) -> list[Match]:
        words = split_words(text)
        candidates = []
        for template_id, votes in self._votes(words.hashes).items():
            template = self.templates[template_id]
            word_count = len(self.words[template_id])
            for score, positions in self._alignments(template_id, votes, words.hashes):
                span = int(words.starts[positions[0]]), int(words.ends[positions[-1]])
                match = Match(
                    template.license, template.form, len(positions) / word_count, *span
                )
                candidates.append((-score, -match.coverage, template_id, match))
        covered_mask = bytearray(len(text) if candidates else 0)
        selected = []
        for *_, match in sorted(candidates):
            if covered_mask.find(1, match.start, match.end) < 0:
                covered_mask[match.start : match.end] = b"\1" * (
                    match.end - match.start
                )
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _votes(self, hashes: np.ndarray) -> dict[int, Counter]:
        """Count fingerprint hits by template and implied start position in the text."""
        ngrams = ngram_hashes(hashes, NGRAM_WORDS)
        votes = defaultdict(Counter)
        for text_pos in (
            self.screen.take(_prefilter_slots(ngrams)).nonzero()[0].tolist()
        ):
            for template_id, template_pos in self.postings.get(
                int(ngrams[text_pos]), ()
            ):
                votes[template_id][text_pos - template_pos] += 1
        return votes

    def _alignments(
        self, template_id: int, votes: Counter, hashes: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and aligned text positions for each occurrence of one template."""
        template_words = self.words[template_id]
        band = max(2, round(len(template_words) * (1 - self.min_coverage)))
        for start, _ in votes.most_common():
            if start not in votes:
                continue
            band_start = start - band
            support = sum(
                votes.pop(pos, 0) for pos in range(band_start, start + band + 1)
            )
            if support < self.fingerprint_counts[template_id] * self.min_coverage / 4:
                continue
            excerpt = hashes[
                max(band_start, 0) : start + len(template_words) + band
            ].tolist()
            if not {template_words[pos] for pos in self.required[template_id]}.issubset(
                excerpt
            ):
                continue
            score, pairs = align(
                template_words, (None,) * -band_start + tuple(excerpt), band
            )
            covered = {template_pos for template_pos, _ in pairs}
            meets_coverage = len(covered) / len(template_words) >= self.min_coverage
            if meets_coverage and self.required[template_id] <= covered:
                yield score, [band_start + offset for _, offset in pairs]


def _find_required_phrases(text: str) -> Iterator[re.Match]:
    return re.finditer(r"\[[^]]*\]", text)


def _prefilter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
