import pyarrow as pa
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
from wattledger.llm.substring_dedup import remove_repeated_passages, winnow


def outcome(deduped) -> list[tuple]:
    rows = deduped.select("doc_id", "n_words", "n_removed", "text").collect()
    return to_sorted_tuples(
        (*row[:3], " ".join(brute_force.split_words(row.text))) for row in rows
    )


def corpus_with_passages(rng, window: int) -> list[tuple]:
    """Build a corpus of randomly overlapping excerpts, near-duplicates, and periodic texts."""
    passages = [random_text(rng, 4 * window).split() for _ in range(3)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(120):
        start = rng.randrange(2 * window)
        excerpt = rng.choice(passages)[
            start : start + rng.randint(window // 2, 2 * window)
        ]
        parts = [random_text(rng, rng.randint(0, 9)), " ".join(excerpt)] * rng.randint(
            1, 2
        )
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    original = random_text(rng, 8 * window)
    texts += [apply_word_edits(rng, original, rng.randint(0, 8)) for _ in range(25)]
    texts += [
        rng.choice(["ha ", "ho hum "]) * rng.randint(1, 2 * window) for _ in range(12)
    ]
    ids = rng.sample(range(-9, 900), len(texts))
    return [
        *zip(ids, texts),
        (None, original),
        (None, texts[20]),
        (ids[30], texts[30]),
        (ids[31], texts[32]),
    ]


@pytest.mark.parametrize("window", [50, 7, 1])
def test_substring_dedup_matches_brute_force(spark, as_on_large_tables, rng, window):
    rows = corpus_with_passages(rng, window)
    deduped = remove_repeated_passages(documents(spark, rows), window)
    assert outcome(deduped) == to_sorted_tuples(
        brute_force.dedup_substrings(rows, window)
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d e f"),
        (2, " x\ty\nb c  d e f\nz, a b!\n"),
        (3, "p q r p q r"),
        (4, "A B C"),
    ]
    deduped_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert deduped_by_id[2].text == " x\ty\nz, a b!\n"
    assert to_sorted_tuples(deduped_by_id[2].repeats) == [(2, 7, 1)]
    assert [(doc_id, deduped_by_id[doc_id].text) for doc_id in (1, 3, 4)] == [
        rows[0],
        *rows[2:],
    ]


def test_long_texts_are_compared_without_truncation(spark, rng):
    text = random_text(rng, 150_000)
    rows = [
        (1, text),
        (2, apply_word_edits(rng, text, 40)),
        (3, "la " * 20_000),
        (4, "la " * 30_000),
    ]
    assert outcome(
        remove_repeated_passages(documents(spark, rows))
    ) == to_sorted_tuples(brute_force.dedup_substrings(rows, 50))


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=5), st.integers(1, 8)
)
def test_each_window_has_one_content_defined_anchor(texts, window):
    anchor_by_window = {}
    for text, anchors in zip(texts, winnow(pa.array(texts), window).to_pylist()):
        covered_windows = [
            (anchor["start"] + i, anchor)
            for anchor in anchors
            for i in range(anchor["windows"])
        ]
        assert [start for start, _ in covered_windows] == list(
            range(len(text.split()) - window + 1)
        )
        for start, anchor in covered_windows:
            selected = anchor["anchor"], anchor["start"] + anchor["lead"] - start
            assert (
                anchor_by_window.setdefault(
                    tuple(text.split()[start : start + window]), selected
                )
                == selected
            )
