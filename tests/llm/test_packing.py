import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moundwork.llm.packing import assemble_sequences, pack_documents
from moundwork.llm.queries import PACKING_VOCABULARY, pack_with_checksums
from moundwork.llm.support.batch_encoder import BatchEncoder
from moundwork.llm.support.vocabularies import load_vocabulary, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    count_row_occurrences,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aJÀÖ×ßÿİΣ \t\n\x0b\x1c\x85\xa0.,!'s1\u030c漢",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PACKING_VOCABULARY)


@pytest.mark.parametrize(
    "name", [PACKING_VOCABULARY, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(max_codepoint=0x17F))
)
def test_per_word_encoding_matches_tokenizer_ids(name, fragments):
    encoder = BatchEncoder(load_vocabulary(vocabulary_path(name)))
    texts = ["".join(fragments), "", " ".join(fragments), "".join(fragments[::-1])]
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist()
    assert encoder.by_word == (name == PACKING_VOCABULARY)
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == encoder.vocabulary.ids(
            text
        )


def test_chunks_fill_sequences_and_reconstruct_every_document(
    spark, path, tiny_batches
):
    rows = [*[(n, generate_text(40 * n, n)) for n in range(40)], *EDGE_CASE_ROWS]
    chunks = pack_with_checksums(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    position, reconstructed = 0, []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 4096)
        assert 0 < chunk.length == len(unpack_token_ids(chunk)) <= 4096 - chunk.offset
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens))
        assert chunk.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += tuple(unpack_token_ids(chunk))
        position += chunk.length

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert Counter(reconstructed) == Counter(
        (doc_id, len(ids) + 1, *ids, 2) for doc_id, ids in encoded
    )


def test_similar_documents_are_adjacent_regardless_of_input_order_or_partitioning(
    spark, path
):
    rng = Random(6)
    topics = [
        "bat ball glove pitch inning",
        "flour oven dough yeast crust",
        "star orbit moon comet",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 3].split(), k=300))) for n in range(150)
    ]
    layouts = [
        count_row_occurrences(
            pack_documents(docs_df, path, end_id=2), "sequence_id", "offset", "doc_id"
        )
        for docs_df in (
            make_documents(spark, rows),
            make_documents(spark, rows[::-1]).repartition(5),
        )
    ]
    assert layouts[0] == layouts[1]
    ordered_topic_ids = [doc_id % 3 for *_, doc_id in sorted(layouts[0])]
    assert sum(a != b for a, b in pairwise(ordered_topic_ids)) < 10


@pytest.mark.parametrize(
    ("words", "last"), [(10, [320, 320, 2, 9, 9, 9, 9, 9]), (9, [320, 2])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, words, last
):
    docs_df = make_documents(spark, [(1, "a " * words)])
    chunks_df = pack_documents(docs_df, path, end_id=2, sequence_tokens=8)
    sequences = assemble_sequences(chunks_df, pad_id=9, sequence_tokens=8).collect()
    assert [unpack_token_ids(row) for row in sorted(sequences)] == [[320] * 8, last]


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(make_documents(spark, []), path, end_id=2).collect() == []
