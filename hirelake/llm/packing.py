"""Pack documents into training sequences in space-filling curve order, keeping similar documents together.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions. Sorting by that
point's Hilbert key gives a single token stream, which is split into fixed-length sequences. Only document
ids and lengths are range-partitioned and sorted; the tokens themselves are shuffled once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from hirelake.llm.buffers import (
    Batches,
    to_binary_array,
    iter_byte_chunks,
    enumerate_items,
    lengths_to_offsets,
    splitmix64_finalize,
    make_task,
)
from hirelake.llm.corpus import with_document_key
from hirelake.llm.hilbert import compute_hilbert_keys
from hirelake.llm.tokens import Vocabulary
from hirelake.operators.ordered import compute_window_measures, running_total
from hirelake.storage import pin

HASHED_DIMENSIONS = 1024
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

# Output token ids are little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def pack_by_hilbert_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split at sequence boundaries. Only the last sequence may be partial.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, the document's `curve_key`, and its token `ids`.

    An empty text yields only `end_id`. Every row is packed, including duplicates and rows with a null `doc_id`.
    Ties on `curve_key` are broken by `doc_id`, so the result does not depend on input partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    storage_dtype = np.dtype(
        "<u2" if max(vocabulary.highest_id, end_id) < 2**16 else "<u4"
    )
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = with_document_key(documents).select(
        col("row.doc_id").cast("bigint").alias("doc_id"), "version", "text"
    )
    tokenized = texts.mapInArrow(
        make_task(
            _tokenize,
            vocabulary=broadcast_vocabulary,
            end_id=end_id,
            stored_as=storage_dtype,
        ),
        "doc_id bigint, version bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    encoded = pin(tokenized.withColumn("row", monotonically_increasing_id()))

    sort_keys = ["curve_key", "doc_id", "version"]
    doc_lengths = encoded.select(lit(0).alias("curve"), "row", "doc_tokens", *sort_keys)
    end_offsets = compute_window_measures(
        doc_lengths, ["curve"], [*sort_keys, "row"], end=running_total("doc_tokens")
    ).select("row", "end")
    with_offsets = encoded.join(end_offsets, "row").select(
        "doc_id", "curve_key", "end", "ids"
    )
    return with_offsets.mapInArrow(
        make_task(
            _cut_pieces, sequence_length=sequence_length, stored_as=storage_dtype
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return each `sequence_id` with its `ids`, `n_tokens` before padding, and its pieces' `doc_ids` and `offsets`.

    A sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    padded_ids = rpad(
        token_ids, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    piece_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", *piece_columns
    )


def compute_curve_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from concatenated `token_ids` delimited by `offsets`."""
    num_docs = len(offsets) - 1
    buckets = np.repeat(np.arange(num_docs) * HASHED_DIMENSIONS, np.diff(offsets))
    buckets += (token_ids * np.uint32(0x9E3779B1) >> 16) % HASHED_DIMENSIONS
    counts = np.bincount(buckets, minlength=num_docs * HASHED_DIMENSIONS).reshape(
        num_docs, HASHED_DIMENSIONS
    )
    # The square root downweights frequent tokens. Flooring keeps the sums exact, so the keys are deterministic.
    vectors = np.floor(4 * np.sqrt(counts))
    sign_bits = splitmix64_finalize(
        np.arange(1, HASHED_DIMENSIONS * CURVE_DIMENSIONS + 1, dtype=np.uint64)
    ) >> np.uint64(63)
    projected = vectors @ (2.0 * sign_bits - 1).reshape(
        HASHED_DIMENSIONS, CURVE_DIMENSIONS
    )
    points = projected / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    unit_cube_points = (1 + points / np.sqrt(1 + points * points)) / 2
    return compute_hilbert_keys(unit_cube_points * 2**CURVE_BITS, CURVE_BITS)


def _tokenize(
    batches: Batches, vocabulary: Broadcast, end_id: int, stored_as: np.dtype
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch, data, offsets in iter_byte_chunks(batches, "text"):
        encode = encode or vocabulary.value.encoder()
        encoded = [
            encode(str(data[start:end], errors="replace"))
            for start, end in pairwise(offsets)
        ]
        token_ids = np.concatenate(encoded).astype(stored_as)
        token_offsets = lengths_to_offsets(list(map(len, encoded)))
        lengths = np.diff(token_offsets) + 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "curve_key": compute_curve_keys(token_ids, token_offsets),
                "doc_tokens": lengths,
                "ids": to_binary_array(
                    np.insert(token_ids, token_offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ),
            }
        )


def _cut_pieces(
    batches: Batches, sequence_length: int, stored_as: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in iter_byte_chunks(batches, "ids"):
        doc_lengths = np.diff(offsets) // stored_as.itemsize
        doc_ends = batch["end"].to_numpy()
        doc_starts = doc_ends - doc_lengths
        doc_indices, piece_indices = enumerate_items(
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        sequence_ids = doc_starts[doc_indices] // sequence_length + piece_indices
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": to_binary_array(
                    data.view(stored_as).astype(f"<u{ID_BYTES}"),
                    lengths_to_offsets(piece_lengths),
                ),
            }
        )
