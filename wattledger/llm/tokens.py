"""Tokenize text with a `tokenizers` file, encoding each distinct word only once per worker."""

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattledger.errors import InputError
from wattledger.sources.folders import Folder

_REMEMBERED_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 128
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITE_SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_BLANK = np.isin(np.arange(256), list(string.whitespace.encode()))
# A byte-level vocabulary maps unprintable bytes, in order, to code points starting at 256.
_UNPRINTABLE = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_SPELLING = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def tokenizer_path(name: str) -> str:
    """Return the URI of a vocabulary file in the local directory set by TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer definition. Executors get it by broadcast and do not need the file."""
    return Folder(spark, path).read_bytes().decode()


class Encoder:
    """A caching encoder that returns the same token ids as tokenizing each text in full.

    A byte-level tokenizer splits text into words before it merges bytes. Texts are split at
    guaranteed word boundaries, and only uncached segments are encoded. Other tokenizers receive
    the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_into_words(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. `texts` must not contain nulls."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        segments, segment_offsets = self._cut(texts.cast(pa.large_binary()))
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        id_lookup = pa.array(
            [get_cached(segment) or self._learn(segment) for segment in distinct],
            pa.large_binary(),
        )
        _, byte_offsets, ids = id_lookup.take(dict_encoded.indices).buffers()
        token_offsets = np.frombuffer(byte_offsets, np.int64)[segment_offsets] // 4
        return np.frombuffer(ids, np.uint32, token_offsets[-1]), token_offsets

    def _learn(self, segment: bytes) -> bytes:
        text = segment.decode()
        if self._cuts_words and text.removeprefix(" ").isalpha():
            # A single word needs only the BPE merges, which take a third of the full encode time.
            tokens = self._tokenizer.model.tokenize(
                segment.decode("latin-1").translate(_SPELLING)
            )
            ids = [token.id for token in tokens]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._known_bytes += len(segment) + 4 * len(ids) + _BYTES_PER_ENTRY
        return self._known.setdefault(segment, array("I", ids).tobytes())

    def _cut(self, texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Return zero-copy segments of `texts`, and the index of each text's first segment."""
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        rel_offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[_word_boundaries(data)] = True
            # Don't split before a text's last byte, as its lookahead byte belongs to the next text.
            is_boundary[rel_offsets - 1] = False
            for token in self._tokenizer.get_added_tokens_decoder().values():
                has_token = pc.match_substring_regex(texts, re.escape(token.content))
                for row in pc.indices_nonzero(has_token).to_pylist():
                    is_boundary[rel_offsets[row] : rel_offsets[row + 1]] = False
        is_boundary[rel_offsets] = True
        boundaries = np.flatnonzero(is_boundary) + offsets[0]
        segments = pa.Array.from_buffers(
            texts.type,
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), data_buffer],
        )
        return segments, np.searchsorted(boundaries, offsets)


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            f"{token.content}a".removeprefix(" ").isalpha() for token in added_tokens
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where a byte-level tokenizer splits regardless of context.

    These fall after a word's last letter and before the last character of a whitespace run. A space
    attaches to the next word, while any other whitespace character forms its own segment.
    """
    non_letters = np.flatnonzero(data[1:-1] < ord("A")) + 1
    whitespace = non_letters[
        _IS_BLANK[data[non_letters]]
        & ~np.isin(data[non_letters + 1], _WHITE_SPACE_LEADS)
    ]
    word_ends = non_letters[_IS_LETTER[data[non_letters - 1]]]
    return np.concatenate(
        [word_ends, whitespace, whitespace[data[whitespace] != ord(" ")] + 1]
    )
