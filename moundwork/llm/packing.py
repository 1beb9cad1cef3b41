"""Pack documents into training sequences, keeping similar documents adjacent."""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from moundwork.llm.support.batch_encoder import token_id_dtype, load_batch_encoder
from moundwork.llm.support.hilbert import hilbert_keys
from moundwork.llm.support.tasks import map_batches, sanitize_text
from moundwork.llm.support.vocabularies import load_vocabulary
from moundwork.llm.support.words import mix64
from moundwork.storage.workspace import materialize

SEQUENCE_TOKENS = 4096

_HASH_BUCKETS = 1024
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15
# Pieces and sequences store token ids as bytes, in the layout that training code memory-maps.
_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    *,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into fixed-length sequences.

    Each document is encoded as token ids followed by ``end_id``. Its hashed token counts are
    projected to four dimensions, and its Hilbert index in that space is the sort key. Every
    sequence except the last has exactly ``sequence_tokens`` tokens.

    Returns one row per piece: the document id, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, the document's ``curve_key``, and
    ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``, and long documents span multiple sequences. All
    rows are packed, including duplicates and rows with a null id. Sort key ties are broken by id,
    then by content hash. Empty input returns an empty result.
    """
    vocabulary = load_vocabulary(vocabulary_file)
    if sequence_tokens < 1 or not 0 <= end_id < vocabulary.size:
        raise ValueError(
            "sequence_tokens must be positive and end_id one of the vocabulary's ids"
        )

    texts = docs.select(
        col(id_col).alias("id"), sanitize_text(col(text_col)).alias("text")
    )
    doc_schema = f"id {texts.schema['id'].dataType.simpleString()}, curve_key long, doc_tokens long"
    encoded = materialize(
        map_batches(
            texts,
            partial(_encode, vocabulary_file, end_id),
            f"{doc_schema}, ids binary",
        )
        .withColumn("content", xxhash64("ids"))
        .withColumn("row", monotonically_increasing_id()),
        compression="zstd",
    )
    # Sort only the metadata, so token ids are shuffled just once, in the join with their offsets.
    docs_with_offsets = encoded.drop("content").join(
        _compute_token_offsets(encoded.drop("ids")), "row"
    )
    pieces = map_batches(
        docs_with_offsets,
        partial(_split_into_pieces, token_id_dtype(vocabulary), sequence_tokens),
        f"{doc_schema}, start long, length long, sequence_id long, offset long, ids binary",
    )
    columns = [
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    ]
    return pieces.select(col("id").alias(id_col), *columns)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate the pieces from ``pack_documents`` into one row per ``sequence_id``.

    Each row has ``n_tokens``, ``piece_offsets`` and ``ids``. The offsets mark where attention must
    reset. Token ids are padded to ``sequence_tokens`` with ``pad_id``, unless ``n_tokens`` is a
    power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(_concat_binary(col("pieces.ids")), padding).alias("ids"),
    )


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _encode(vocabulary_file: str, end_id: int, texts: pa.RecordBatch) -> list:
    encoder = load_batch_encoder(vocabulary_file)
    buckets, projection_matrix = _projection(encoder.vocabulary.size)
    end_bytes = np.array(end_id, encoder.dtype).tobytes()
    encoded = pc.binary_join_element_wise(encoder.encode(texts["text"]), end_bytes, b"")

    doc_lengths = (
        pc.binary_length(encoded).to_numpy().astype(np.int64) // encoder.dtype.itemsize
    )
    points = np.empty((len(encoded), _DIMENSIONS))
    for row, ids in enumerate(encoded):
        tokens = np.frombuffer(ids.as_buffer(), encoder.dtype)
        counts = np.bincount(buckets.take(tokens), minlength=_HASH_BUCKETS)
        # Square roots of relative frequencies give a unit vector and downweight common tokens.
        points[row] = np.sqrt(counts / doc_lengths[row]) @ projection_matrix

    # The projections have unit variance, so this transform makes them roughly uniform on [0, 1].
    normalized = (1 + np.tanh(0.85 * points)) / 2
    keys = hilbert_keys(
        np.rint(normalized * (2**_BITS_PER_DIMENSION - 1)), _BITS_PER_DIMENSION
    )
    return [texts["id"], keys, doc_lengths, encoded]


@cache
def _projection(vocabulary_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash bucket and a bucket-by-dimension random sign projection matrix."""
    token_hashes = mix64(np.arange(1, vocabulary_size + 1, dtype=np.uint64))
    sign_bits = (
        mix64(np.arange(1, _HASH_BUCKETS * _DIMENSIONS + 1, dtype=np.uint64)) >> 63
    )
    return (token_hashes % _HASH_BUCKETS).astype(np.intp), sign_bits.reshape(
        -1, _DIMENSIONS
    ) * 2.0 - 1


def _compute_token_offsets(doc_metadata: DataFrame) -> DataFrame:
    """Return the global ``position`` of the first token of each ``row``, in Hilbert curve order.

    Uses a distributed prefix sum: each task computes running totals for one range partition, then
    these are offset by the totals of all preceding ranges. There is one range per shuffle partition.
    """
    sort_cols = ["curve_key", "id", "content", "row"]
    sorted_docs = (
        doc_metadata.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("row", "doc_tokens", spark_partition_id().alias("part"))
    )
    schema = StructType(list(sorted_docs.schema)).add("before", LongType())
    local_offsets = materialize(sorted_docs.mapInArrow(_running_totals, schema))
    totals = local_offsets.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    return local_offsets.join(
        broadcast(totals.select("part", partition_offset.alias("earlier"))), "part"
    ).select("row", (col("earlier") + col("before")).alias("position"))


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        doc_lengths = batch["doc_tokens"].to_numpy()
        yield batch.append_column(
            "before", pa.array(total + doc_lengths.cumsum() - doc_lengths)
        )
        total += doc_lengths.sum()


def _split_into_pieces(
    stored_type: np.dtype, sequence_tokens: int, placed: pa.RecordBatch
) -> list:
    doc_lengths = placed["doc_tokens"].to_numpy()
    positions = placed["position"].to_numpy()
    first_sequence_ids = positions // sequence_tokens
    piece_counts = (
        (positions + doc_lengths - 1) // sequence_tokens - first_sequence_ids + 1
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    sequence_ids = (
        np.arange(len(doc_indices))
        + (first_sequence_ids - piece_counts.cumsum() + piece_counts)[doc_indices]
    )
    starts = np.maximum(sequence_ids * sequence_tokens, positions[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_tokens, (positions + doc_lengths)[doc_indices]
        )
        - starts
    )

    # Pieces are contiguous and in the batch's document order, so only the buffer offsets change.
    ids = np.frombuffer(b"".join(placed["ids"].to_pylist()), stored_type).astype(
        _TOKEN_ID_DTYPE
    )
    byte_offsets = np.concatenate([[0], lengths.cumsum() * _TOKEN_ID_DTYPE.itemsize])
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return [
        *placed.select(["id", "curve_key", "doc_tokens"]).take(doc_indices).columns,
        starts - positions[doc_indices],
        lengths,
        sequence_ids,
        starts % sequence_tokens,
        pc.cast(
            pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
            pa.binary(),
        ),
    ]
