import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm import brute_force
from tests.llm.corpora import to_sorted_tuples, embeddings
from wattledger.llm import nearest_neighbours as search
from wattledger.llm.embedding_dedup import near_duplicate_vectors, quantise
from wattledger.llm.vectors import normalize_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_clustered_vectors(
    count: int, dim: int, n_clusters: int, noise_std: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=count)]
    return (centroids + rng.normal(0, noise_std, (count, dim))) * rng.uniform(
        0.5, 2, (count, 1)
    )


def group_by_query(results_df) -> dict[int, list[tuple]]:
    matches = {}
    for row in results_df.orderBy("query_id", "rank").collect():
        matches.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(matches[row.query_id])
    return matches


@settings(deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.just(6), st.integers(1, 40)),
        elements=st.floats(-1e300, 1e300),
    )
)
def test_cosine_never_exceeds_int8_upper_bound(matrix):
    matrix[~matrix.any(axis=1)] = 1
    normalized = normalize_rows(matrix)
    slack = (
        quantise(normalized).upper_bounds(quantise(normalized))
        - normalized @ normalized.T
    )
    assert 0 <= slack.min() <= slack.max() < 0.11


@pytest.mark.parametrize("block_rows", [4_096, 60])
def test_degrees_and_components_match_brute_force(
    spark, as_on_large_tables, rng, block_rows
):
    vectors = make_clustered_vectors(700, 16, 12, 0.33).tolist()
    vectors += [vectors[0]] * 200 + INVALID_VECTORS * 2
    vectors += [[1.0, 2.0], [2.0, 4.1], [0.0, 1.0], [-0.0, 1.0]] * 3
    ids = rng.sample(range(5_000), 999)
    rows = [
        (vec_id, vec, rng.choice([0, 0, 0, 1, None]))
        for vec_id, vec in zip(ids, vectors)
    ]
    rows += [(None, vectors[0], 0), rows[5], (rows[6][0], vectors[7], 1)]
    groups = near_duplicate_vectors(embeddings(spark, rows), 0.93, block_rows)
    assert to_sorted_tuples(
        groups, "vec_id", "n_links", "component_id", "kept"
    ) == to_sorted_tuples(brute_force.cosine_groups(rows, 0.93))


def test_pairs_within_int8_error_of_threshold_use_exact_cosine(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1, 0], 0),
        (2, make_unit_vector(0.930001), 0),
        (3, [1, 0], 1),
        (4, make_unit_vector(0.929999), 1),
    ]
    groups = near_duplicate_vectors(embeddings(spark, rows))
    assert to_sorted_tuples(groups, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize(("centres", "most_visited"), [(60, 0.25), (4_000, 0.9)])
def test_calibrated_search_meets_target_recall(
    spark, monkeypatch, centres, most_visited
):
    monkeypatch.setattr(search, "SHARD_VALUES", 24 * 150)
    rows = list(enumerate(make_clustered_vectors(4_000, 24, centres, 0.3).tolist()))
    vectors = embeddings(spark, rows)
    index = search.build_index(vectors, leaf_rows=32, sample_rows=1_500)
    queries = vectors.filter("vec_id % 10 = 0")
    n_probes = index.calibrate(queries, 10, recall=0.95, trials=100)
    actual = group_by_query(index.search(queries, 10, n_probes))
    expected = brute_force.top_k_inner_products(rows, list(range(0, 4_000, 10)), 10)
    assert index.vectors.count() == 4_000
    assert n_probes <= most_visited * index.leaves
    assert {len(matches) for matches in actual.values()} == {10}
    assert (
        np.mean([len(set(actual[q]) & set(expected[q])) / 10 for q in expected]) >= 0.93
    )


def test_probing_all_leaves_is_exact_with_many_duplicates(
    spark, as_on_large_tables, monkeypatch, rng
):
    monkeypatch.setattr(search, "SHARD_VALUES", 7 * 40)
    vectors = make_clustered_vectors(300, 7, 5, 0.5).tolist()
    rows = list(
        zip(
            rng.sample(range(-99, 900), 460),
            vectors + [[3.3] * 7] * 150 + INVALID_VECTORS,
        )
    )
    df = embeddings(spark, [*rows, rows[0], (None, vectors[1]), (999, [9.0, 9.0])])
    index = search.build_index(df, branching=3, leaf_rows=8)
    actual = group_by_query(index.search(df, 6, index.leaves))
    assert actual == brute_force.top_k_inner_products(rows, [row[0] for row in rows], 6)


@pytest.mark.parametrize("count", [1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])][:count]
    df = embeddings(spark, rows)
    actual = search.nearest_neighbours(df, df.filter("vec_id = 0"))
    assert to_sorted_tuples(actual) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)][: count - 1]
