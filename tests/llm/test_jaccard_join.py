from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    apply_word_edits,
    random_text,
)
from wattledger.errors import InputError
from wattledger.llm import jaccard_join, signature_tree
from wattledger.llm.components import connected_components
from wattledger.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
COLLIDING_TOKENS = st.integers(0, 11).map(lambda n: n << n % 3 * 20)


def corpus_with_near_duplicates(rng) -> list[tuple]:
    """Build clusters above and below the threshold, a chain of edits, and one frequent passage."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two words", "two\tWORDS", "É", "é"]
    passage = random_text(rng, 60)
    for n_words in (6, 20, 45, 90, 400):
        original = random_text(rng, n_words)
        texts += [
            apply_word_edits(rng, original, rng.randint(0, n_words // 20 + 1))
            for _ in range(25)
        ]
    for _ in range(60):
        texts += [
            original := random_text(rng, 80),
            apply_word_edits(rng, original, rng.randint(1, 4)),
        ]
    for _ in range(30):
        texts.append(apply_word_edits(rng, texts[-1], 1))
    texts += [f"{random_text(rng, rng.randint(0, 25))} {passage}" for _ in range(150)]
    ids = rng.sample(range(-50, 5_000), len(texts))
    return [
        *zip(ids, texts),
        (None, texts[40]),
        (None, "nobody's"),
        (ids[30], texts[-1]),
        (ids[50], texts[50]),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_load"),
    [(4, "0.85", 2**19), (5, "0.8", 400), (1, "0.5", 2_000)],
)
def test_groups_match_brute_force(
    spark, as_on_large_tables, monkeypatch, rng, width, threshold, tile_load
):
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", tile_load)
    rows = corpus_with_near_duplicates(rng)
    groups = near_duplicate_groups(documents(spark, rows), width, float(threshold))
    assert to_sorted_tuples(groups, *RESULT_COLUMNS) == to_sorted_tuples(
        brute_force.jaccard_groups(rows, width, threshold)
    )


def test_every_link_is_counted_once(spark, as_on_large_tables, monkeypatch, rng):
    monkeypatch.setattr(jaccard_join, "TILE_LOAD", 1_500)
    rows = corpus_with_near_duplicates(rng)
    endpoints = np.ravel(brute_force.jaccard_links(rows, 5, "0.8")[1])
    expected = zip(
        [doc_id for doc_id, _ in rows],
        np.bincount(endpoints, minlength=len(rows)).tolist(),
    )
    assert to_sorted_tuples(
        count_links(documents(spark, rows)), "doc_id", "n_links"
    ) == to_sorted_tuples(expected)


def test_long_texts_are_compared_without_truncation(spark, rng):
    head = random_text(rng, 150_000)
    tail = random_text(rng, 50_000)
    rows = [
        (1, f"{head} {tail}"),
        (2, apply_word_edits(rng, f"{head} {tail}", 500)),
        (3, head),
        (4, "short"),
    ]
    groups = near_duplicate_groups(documents(spark, rows))
    assert to_sorted_tuples(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    groups = near_duplicate_groups(documents(spark, rows), width=1, threshold=0.85)
    assert to_sorted_tuples(groups, *RESULT_COLUMNS) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 100, 3),
        (4, 84, 4),
    ]


def test_dedup_keeps_one_row_per_group(spark, rng):
    text = random_text(rng, 200)
    other_text = random_text(rng, 50)
    rows = [
        (None, text),
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, other_text),
    ]
    rows += [(8, None), (9, ""), (10, ""), (10, "")]
    deduped = drop_near_duplicates(documents(spark, rows))
    assert deduped.columns == ["doc_id", "text", "lang", "source"]
    assert to_sorted_tuples(deduped, "doc_id", "text") == to_sorted_tuples(
        [rows[2], rows[4], (8, None), (9, ""), (10, "")]
    )


def test_invalid_threshold_raises(spark):
    with pytest.raises(InputError):
        near_duplicate_groups(documents(spark, []), threshold=0)


@settings(deadline=None)
@given(st.lists(st.sets(COLLIDING_TOKENS, min_size=1), min_size=1, max_size=40))
def test_signature_tree_finds_all_links_despite_bit_collisions(sets):
    ids = np.arange(len(sets))
    pairs = combinations(ids, 2)
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    labels = signature_tree.merge_similar_labels(
        [np.array(sorted(tokens)) for tokens in sets], ids, ids, Fraction(3, 5)
    )
    assert labels.tolist() == brute_force.component_ids(ids.tolist(), links)


def test_signature_tree_prunes_candidate_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    verify_calls = []
    original_verify = signature_tree._verify
    monkeypatch.setattr(
        signature_tree,
        "_verify",
        lambda *args: verify_calls.append(1) or original_verify(*args),
    )
    unrelated = [np.unique(rng.integers(2**62, size=100)) for _ in range(300)]
    near_duplicates = [np.append(unrelated[0], 2**62 + i) for i in range(300)]
    labels = signature_tree.merge_similar_labels(
        unrelated + near_duplicates, np.arange(600), np.arange(600), Fraction(4, 5)
    )
    assert labels.tolist() == [*range(300), *[0] * 300]
    assert len(verify_calls) == 300


def test_connected_components_of_path_and_star_graphs(spark, rng):
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(500, leaf) for leaf in range(200, 400)],
        (900, 900),
    ]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 500]
    ]
    assert to_sorted_tuples(components) == to_sorted_tuples(expected)
