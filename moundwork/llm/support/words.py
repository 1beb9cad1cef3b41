"""Vectorized word splitting and hashing that ignores case and punctuation."""

import re
import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

# Long texts are processed in blocks of about this many characters to bound memory usage.
_BLOCK = 2**17
_SPACE = re.compile(r"\s")
_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes. ``DIGIT`` and above are word characters."""

    SYMBOL = 0
    SPACE = 1
    PUNCTUATION = 2
    DIGIT = 3
    LETTER = 4
    CAPITAL = 5
    IDEOGRAPH = 6


# Later patterns override earlier ones. Unmatched characters default to SYMBOL.
_CHAR_CLASS_PATTERNS = {
    CharClass.SPACE: r"\s+",
    CharClass.PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]+",
    CharClass.DIGIT: r"\p{N}+",
    CharClass.LETTER: r"[\p{L}\p{M}]+",
    CharClass.CAPITAL: r"\p{Lu}+",
    CharClass.IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}


class Words(NamedTuple):
    """Word offsets and hashes in text order. Offsets are in code points, and ends are exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def split_words(text: str) -> Words:
    """Split text into alphanumeric words with 64-bit hashes. Each ideograph is a separate word."""
    parts = [_split_block_words(block, offset) for offset, block in _iter_blocks(text)]
    return (
        parts[0]
        if len(parts) == 1
        else Words(*map(np.concatenate, zip(*parts, strict=True)))
    )


def count_char_classes(text: str) -> np.ndarray:
    """Count the characters of each ``CharClass`` in the text."""
    class_table, _ = _code_point_tables()
    return sum(
        np.bincount(class_table.take(block), minlength=len(CharClass))
        for _, block in _iter_blocks(text)
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``size`` words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, size):
        combined = combined * np.uint64(_BASE) + hashes[offset : offset + num_ngrams]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _iter_blocks(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield at least one ``(offset, code_points)`` block, splitting only at whitespace."""
    start = 0
    while True:
        space = _SPACE.search(text, start + _BLOCK)
        end = space.start() if space else len(text)
        yield start, np.frombuffer(text[start:end].encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        if space is None:
            return
        start = end


def _split_block_words(code_points: np.ndarray, offset: int) -> Words:
    class_table, hash_values = _code_point_tables()
    char_classes = class_table.take(code_points)
    in_word = char_classes >= CharClass.DIGIT.value
    is_joinable = in_word & (char_classes != CharClass.IDEOGRAPH.value)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
    starts = (in_word & is_boundary[:-1]).nonzero()[0]
    ends = (in_word & is_boundary[1:]).nonzero()[0] + 1

    # Use a polynomial hash of each word's characters, rescaled so that its exponents start at zero.
    size = len(code_points)
    powers, inverses = _default_powers() if size <= 2 * _BLOCK else _powers(size)
    sums = np.add.reduceat(hash_values.take(code_points) * powers[:size], starts)
    return Words(starts + offset, ends + offset, mix64(sums * inverses.take(starts)))


def _powers(size: int) -> list[np.ndarray]:
    return [
        np.full(size, base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 2**64))
    ]


@cache
def _default_powers() -> list[np.ndarray]:
    return _powers(2 * _BLOCK)


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookups from code point to class and case-folded hash (0 for non-word characters)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.zeros(len(code_points), np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for letter in regex.findall(r"\p{Cased}", all_chars):
        folded = letter.casefold()
        code_points[ord(letter)] = ord(
            folded if len(folded) == 1 else letter.lower()[0]
        )
    return class_table, mix64(code_points.astype(np.uint64)) * (
        class_table >= CharClass.DIGIT
    )
