from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from moundwork.llm.support.vocabularies import load_vocabulary, vocabulary_path
from moundwork.llm.token_counts import count_tokens, count_tokens_chunked
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)

VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
SPECIAL_TOKENS = ["<s>", "<|endoftext|>"]
EDGE_CASE_FRAGMENTS = [
    *"a  \n\t.'s1é\u0301漢𓀀▁=",
    "the",
    " of",
    "ing",
    " " * 9,
    "=" * 21,
    *SPECIAL_TOKENS,
]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=20),
    st.integers(1, 20),
    st.integers(1, 8),
)
def test_chunked_token_count_matches_full_text_count(
    name, fragments, chunk_size, overlap
):
    vocabulary = load_vocabulary(vocabulary_path(name))
    text = "".join(fragments)
    assert count_tokens_chunked(vocabulary, text, chunk_size, overlap) == len(
        vocabulary.ids(text)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize(("run", "longest"), [(0, 600), (3000, 9000)])
def test_chunk_overlap_expands_only_as_needed(name, run, longest):
    vocabulary = load_vocabulary(vocabulary_path(name))
    text = generate_text(3000, 1) + "=" * run + generate_text(3000, 2)
    with patch.object(vocabulary, "spans", wraps=vocabulary.spans) as spans_spy:
        assert count_tokens_chunked(vocabulary, text, 500, 16) == len(
            vocabulary.ids(text)
        )
    assert run < max(len(call.args[0]) for call in spans_spy.call_args_list) < longest


def test_edge_case_token_counts_match_sentencepiece(spark):
    path = vocabulary_path(VOCABULARIES[0])
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    rows = records(
        count_tokens(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), path
        )
    )
    assert all(map(keeps_clashes, rows))
    assert Counter((row["doc_id"], row["n_tokens"]) for row in rows) == Counter(
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(make_documents(spark, []), path).collect() == []
