from collections import Counter

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, documents, random_text
from wattledger.errors import InputError
from wattledger.llm import mixing
from wattledger.llm.mixing import capped_targets, plan_mix, compute_corpus_stats

MAX_DOC_WORDS = 40


@pytest.fixture
def rows(rng) -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, MAX_DOC_WORDS)) for _ in range(900)),
    ]
    sources = rng.choices(["web", "books", "Zines", None], [6, 2, 1, 1], k=len(texts))
    return list(zip([None, *range(1, len(texts))], texts, [None] * len(texts), sources))


def test_excess_over_cap_is_redistributed_by_weight():
    sizes = {"big": 88, "small": 10, "tiny": 2, None: 0}
    targets = capped_targets(sizes, {"big": 1, "small": 2, "tiny": 3, None: 1}, 100)
    assert targets == {"big": 64, "small": 30, "tiny": 6, None: 0}


def test_each_source_is_within_half_a_document_of_target(
    spark, as_on_large_tables, rows
):
    docs = documents(spark, rows)
    stats = compute_corpus_stats(docs)
    sizes = stats.sizes("source")
    assert list(sizes) == ["Zines", "books", "web", None]
    targets = {name: rate * sizes[name] for name, rate in zip(sizes, (3, 1.5, 0.02, 0))}
    mix = plan_mix(stats, {"source": targets})
    mixed_rows = to_sorted_tuples(mix.apply(docs))
    word_counts = Counter()
    for _, text, _, source in mixed_rows:
        word_counts[source] += len(split_words(text))
    assert all(
        abs(word_counts[name] - targets[name]) <= MAX_DOC_WORDS / 2 for name in sizes
    )
    assert (word_counts["Zines"], word_counts[None]) == (3 * sizes["Zines"], 0)
    report = mix.report().collect()
    assert Counter(row[0] for row in mixed_rows) == Counter(
        {row.doc_id: row.copies for row in report}
    )
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in report)

    repartitioned_mix = plan_mix(
        compute_corpus_stats(documents(spark, rows[::-1]).repartition(5)),
        {"source": targets},
    )
    assert to_sorted_tuples(repartitioned_mix.apply(docs)) == mixed_rows


@pytest.mark.parametrize("max_copies", [10, 3])
def test_meets_source_and_language_targets_jointly(spark, max_copies):
    sizes = {("x", "a"): 600, ("x", "b"): 100, ("y", "a"): 200, ("y", "b"): 100}
    rows = [(0, "w " * size, lang, source) for (source, lang), size in sizes.items()]
    targets = {"source": {"x": 400, "y": 600}, "lang": {"a": 450, "b": 550}}
    mix = plan_mix(
        compute_corpus_stats(documents(spark, rows), ["source", "lang"]),
        targets,
        max_copies,
    )
    xa, xb, ya, yb = (rate for _, rate in to_sorted_tuples(mix.cells, "cell", "rate"))
    assert (
        600 * xa + 100 * xb,
        200 * ya + 100 * yb,
        600 * xa + 200 * ya,
    ) == pytest.approx((400, 600, 450))
    # Minimizing KL divergence makes each rate below the cap a product of one factor per grouping.
    assert yb == pytest.approx(min(xb * ya / xa, max_copies))
    assert (yb == 3) == (max_copies == 3)


def test_counts_duplicate_rows_and_preserves_sources_without_target(spark):
    rows = [(1, "a b", None, "x")] * 3 + [(2, "c", None, "y")]
    docs = documents(spark, rows)
    mixed = plan_mix(compute_corpus_stats(docs), {"source": {"x": 12}}).apply(docs)
    assert to_sorted_tuples(mixed, "doc_id") == [(1,)] * 6 + [(2,)]


def test_infeasible_targets_raise(spark):
    stats = compute_corpus_stats(documents(spark, [(1, "a b", None, "x")]))
    with pytest.raises(InputError, match="cannot all be met"):
        plan_mix(stats, {"source": {"x": 7}})


def test_exceeding_group_limit_raises(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 3)
    with pytest.raises(InputError, match="more than 3 groups"):
        compute_corpus_stats(documents(spark, rows))
