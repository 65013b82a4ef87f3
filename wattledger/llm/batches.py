"""Vectorized operations on the Arrow batches that Spark passes to Python workers."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text per kernel call, which bounds the size of intermediate arrays.
SLICE_BYTES = 2**20
# The odd multiplier of the polynomial hash: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles to `value`, even where this package is not installed."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` bytes, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        if stop > start:
            yield texts[start:stop]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF that returns one value per text. `text` must not be null."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slice_texts(batch, slice_bytes))

    # The kernels are deterministic; this flag stops Catalyst from duplicating the UDF in filters.
    return apply_kernel.asNondeterministic()(text)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each Arrow list to a NumPy array."""
    end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.split(pc.list_flatten(lists).to_numpy(), end_offsets[:-1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in `texts`, and each text's offset into those hashes."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def sliding_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one row per sliding window of `width` consecutive symbols."""
    if len(symbols) < width:
        return np.empty((0, width), symbols.dtype)
    return np.lib.stride_tricks.sliding_window_view(symbols, width)


def row_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash per row of unsigned symbols. Leading zeros have no effect."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each span of `symbols`, in constant time per span."""
    mod_inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
    powers, inverse_powers = (
        np.full(len(symbols), base).cumprod()
        for base in (_HASH_MULTIPLIER, mod_inverse)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers)])
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )
