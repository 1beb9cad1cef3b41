"""Batch encoding of text to packed token ids, tokenizing each distinct word only once."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundwork.llm.support.vocabularies import (
    JsonVocabulary,
    Vocabulary,
    load_vocabulary,
)

# A simple word consists of Latin-1 letters followed by these punctuation marks. Normalisation
# only changes its case, regardless of the Unicode version a library uses.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = '!"#$%&)*,.:;?'

# Probe text and the pre-tokenization a tokenizer must produce to qualify for per-word encoding.
_PROBE = " Two\tWords,\r\n\x0b\x0cÉté!?  x "
_PROBE_PARTS = ["two", "words", ",", "été", "!?", "x"]

# Bound memory usage by limiting the batch size and the cache shared across batches.
_BYTES_PER_BATCH = 10 * 2**20
_MAX_CACHED_PARTS = 340_000
_MAX_CACHED_PART_LENGTH = 40


class BatchEncoder:
    """Encodes each text as token ids packed into bytes, using the smallest dtype that fits.

    If a tokenizer lowercases, drops whitespace and splits letters from punctuation, a word's ids
    do not depend on context. In that case, each batch is dictionary-encoded with Arrow and only
    distinct words are tokenized, which is much faster. Other tokenizers receive the full texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.dtype = token_id_dtype(vocabulary)
        self.by_word = isinstance(vocabulary, JsonVocabulary) and _splits_words(
            vocabulary
        )
        self._known: dict[str, bytes] = {}
        if self.by_word:
            pre_tokenize = vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(ch): pre_tokenize(ch)[0][0] for ch in _LETTERS + _PUNCTUATION
            }

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return self._whole(texts)
        if len(texts) > 1 and texts.nbytes > _BYTES_PER_BATCH:
            mid = len(texts) // 2
            return pa.concat_arrays(
                [self.encode(texts[:mid]), self.encode(texts[mid:])]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        word_size, stem_size, suffix_size = map(
            pc.binary_length, (words, stems, suffixes)
        )
        is_simple = pc.equal(pc.add(stem_size, suffix_size), word_size)
        parts = [pc.utf8_lower(stems.filter(is_simple)), suffixes.filter(is_simple)]
        simple_ids = pc.binary_join_element_wise(*map(self._parts, parts), b"")
        ids = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_simple, simple_ids
        )
        needs_fallback = pc.invert(is_simple)
        return pc.replace_with_mask(
            ids, needs_fallback, self._whole(words.filter(needs_fallback))
        )

    def _parts(self, parts: pa.Array) -> pa.Array:
        """Encode already normalised and split parts directly with the tokenizer model."""
        dict_encoded = parts.dictionary_encode()
        tokenize = self.vocabulary.tokenizer.model.tokenize
        cache = self._known
        part_ids = []
        for part in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
            if (ids := cache.get(part)) is None:
                tokens = tokenize(part.translate(self._spelling))
                ids = array(self.dtype.char, [token.id for token in tokens]).tobytes()
                if (
                    len(part) <= _MAX_CACHED_PART_LENGTH
                    and len(cache) < _MAX_CACHED_PARTS
                ):
                    cache[part] = ids
            part_ids.append(ids)
        return pa.array(part_ids, pa.binary()).take(dict_encoded.indices)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = (self.vocabulary.ids(text.as_py()) for text in texts)
        return pa.array(
            [array(self.dtype.char, ids).tobytes() for ids in encoded], pa.binary()
        )


def token_id_dtype(vocabulary: Vocabulary) -> np.dtype:
    """Return uint16 if it can hold all of the vocabulary's token ids, otherwise uint32."""
    return np.dtype(np.uint16 if vocabulary.size <= 2**16 else np.uint32)


@lru_cache(maxsize=1)
def load_batch_encoder(path: str) -> BatchEncoder:
    """Load the worker's encoder for a vocabulary file, reusing it and its cache across tasks."""
    return BatchEncoder(load_vocabulary(path))


def _splits_words(vocabulary: JsonVocabulary) -> bool:
    tokenizer = vocabulary.tokenizer
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    text = tokenizer.normalizer.normalize_str(_PROBE)
    parts = [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    part_ids = [token_id for part in _PROBE_PARTS for token_id in vocabulary.ids(part)]
    return (
        all(re.fullmatch(r"[<\[]\S+", token) for token in added_tokens)
        and parts == _PROBE_PARTS
        and part_ids == vocabulary.ids(_PROBE)
    )
