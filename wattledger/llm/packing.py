"""Pack documents into training sequences with little padding and few splits.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
distributed round-robin into pools, and each pool is packed by best-fit decreasing, which needs only
their lengths. Token ids are stored as 4-byte little-endian integers, as data loaders expect.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.batches import lengths_to_offsets, share, slice_texts
from wattledger.llm.best_fit import best_fit_decreasing
from wattledger.llm.tables import materialize_with_row_id, text_or_empty
from wattledger.llm.tokens import Encoder, read_tokenizer
from wattledger.operators.ordering import with_row_number

POOL_PIECES = 100_000
_ID_BYTES = 4
_SLICE_BYTES = 2 * 2**20


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, separator_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append the separator, and split into pieces of at most `max_length`.

    A piece has `doc_id`, its `start` and `length` within the document's `doc_tokens`, and `ids`.
    Every row is a separate document, including duplicates and rows with a null id. Null or empty
    text yields only the separator. Other columns are ignored.
    """
    if max_length < 1:
        raise InputError("length must be at least 1")
    encoder = share(
        docs.sparkSession, Encoder(read_tokenizer(docs.sparkSession, tokenizer_path))
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slice_texts(batch["text"], _SLICE_BYTES):
                token_ids, offsets = encoder.value.encode(texts)
                delimited = np.insert(token_ids, offsets[1:], separator_id)
                yield _build_piece_batch(
                    doc_ids,
                    delimited,
                    np.diff(offsets).astype(np.int64) + 1,
                    max_length,
                )
                doc_ids = doc_ids[len(texts) :]

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, max_length: int = 1024, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, given the `max_length` used for chunking.

    The layout depends only on the pieces, not on their partitioning. Identical pieces are spread
    round-robin across pools, so duplicate documents neither skew a task nor cluster in one
    sequence. Sequence ids are unique but not consecutive.
    """
    # Token ids compress much better with Zstandard than with the default codec.
    options = {"compression": "zstd"} if "ids" in pieces.columns else {}
    numbered = materialize_with_row_id(pieces, "serial", "pieces", **options)
    num_pools = -(-numbered.count() // pool_pieces) or 1
    hashed = numbered.select(
        "serial", "length", xxhash64(*pieces.columns).alias("ticket")
    )
    ranked = with_row_number(hashed, [], ["ticket", "serial"], "turn")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("turn")
        bin_ids, offsets = best_fit_decreasing(pool["length"].to_numpy(), max_length)
        sequence_ids = bin_ids * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    layout = (
        ranked.select(
            "serial", "length", "turn", (col("turn") % num_pools).alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "serial long, sequence_id long, offset long")
    )
    return numbered.join(layout, "serial").drop("serial")


def assemble_sequences(
    packed: DataFrame, max_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its padded `ids`, `n_tokens` and `pieces` layout.

    A sequence whose token count is a power of two already fits a shorter batch and is not padded.
    A piece of `max_length` tokens is already a full sequence, so only shorter pieces are shuffled.
    """
    piece = struct("offset", "length", "doc_id", "start").alias("piece")
    is_full = col("length") == max_length
    full_pieces = packed.filter(is_full)
    partial_pieces = packed.filter(~is_full)
    sequences = partial_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(piece, "ids"))).alias("parts"),
    )
    token_ids = aggregate(col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    padding = lit(padding_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = rpad(token_ids, padded_length.cast("int") * _ID_BYTES, padding)
    assembled = sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.piece").alias("pieces"),
    )
    return assembled.union(
        full_pieces.select("sequence_id", "ids", "length", array(piece))
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    ) * max_length
    lengths = np.minimum(doc_lengths[doc_index] - starts, max_length)
    byte_offsets = (lengths_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_index],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
