from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, documents, random_text
from wattledger.llm import tokens
from wattledger.llm.best_fit import best_fit_decreasing
from wattledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from wattledger.llm.queries import TOKENIZER_FILE
from wattledger.llm.tokens import Encoder, read_tokenizer, tokenizer_path

SEQUENCE_LENGTH = 48
FRAGMENTS = [
    *"a the 's ' 7 . é 語 😀 <|endoftext|>".split(),
    *"   \n\t\r\x1c\x85\xa0 \u3000\0",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(spark, request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = read_tokenizer(spark, tokenizer_path(request.param))
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
    ),
    st.booleans(),
)
def test_cached_encoder_matches_tokenizer(encoders, texts, evict_cache):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_REMEMBERED_BYTES", 0 if evict_cache else 2**20)
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


@pytest.fixture
def rows(rng) -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 25)) for _ in range(700)),
        random_text(rng, 9_000),
    ]
    texts += [
        "a" + " a" * count for count in range(SEQUENCE_LENGTH - 3, SEQUENCE_LENGTH + 1)
    ]
    return [*enumerate(texts), (None, "no id"), *[(9, "the same row")] * 40]


def test_sequences_contain_every_token_once_with_little_padding(
    spark, as_on_large_tables, rows
):
    path = tokenizer_path(TOKENIZER_FILE)
    packed = pack_pieces(
        chunk_documents(documents(spark, rows), path, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
        600,
    )
    sequences = assemble_sequences(packed, SEQUENCE_LENGTH, padding_id=70_000).collect()
    actual = []
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == n_tokens
            n_tokens += chunk.length
            actual.append((chunk.doc_id, chunk.start, ids[chunk.offset : n_tokens]))
        assert n_tokens == sequence.n_tokens <= SEQUENCE_LENGTH
        assert ids[n_tokens:] == [70_000] * (
            0 if n_tokens.bit_count() == 1 else SEQUENCE_LENGTH - n_tokens
        )

    tokenizer = Tokenizer.from_str(read_tokenizer(spark, path))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, ids[start : start + SEQUENCE_LENGTH])
            for start in range(0, len(ids), SEQUENCE_LENGTH)
        ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert sum(
        sequence.n_tokens for sequence in sequences
    ) > 0.98 * SEQUENCE_LENGTH * len(sequences)


def test_packing_is_partition_independent_and_spreads_duplicates_across_pools(
    spark, rows
):
    def compute_layout(docs):
        return to_sorted_tuples(
            pack_pieces(
                chunk_documents(docs, tokenizer_path(TOKENIZER_FILE)), pool_pieces=200
            )
        )

    layout = compute_layout(documents(spark, rows))
    pool_counts = defaultdict(int)
    assert compute_layout(documents(spark, rows[::-1]).repartition(3)) == layout
    for doc_id, *_, sequence_id, _ in layout:
        pool_counts[sequence_id % 4] += doc_id == 9
    assert sorted(pool_counts.values()) == [10, 10, 10, 11]
