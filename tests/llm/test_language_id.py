import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, md5, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_sorted_tuples,
    documents,
    random_text,
)
from wattledger.llm import kneser_ney, language_id
from wattledger.llm.language_id import train_identifier


def labelled(rng, count: int) -> list[tuple]:
    langs = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (None, random_text(rng, rng.choice([8, 40, 300]), lang), lang) for lang in langs
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [(1, None, "north"), (2, "123", "digits"), (3, "unlabelled", None)]
    return train_identifier(
        documents(spark, labelled(random.Random(1), 600) + edge_case_rows)
    )


def fit_models(spark, texts: list[str], order: int, max_grams: int) -> list:
    docs = documents(spark, [(0, text, "x") for text in texts]).withColumn(
        "fold", col("doc_id")
    )
    return list(
        kneser_ney.estimate(
            kneser_ney.count_grams(docs, order), order, max_grams
        ).values()
    )


def reference_cross_entropy(texts: list[str], test_text: str, order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = " " * (order - 1) + text + " " * (order - 1)
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean(
        [math.log2(probability(ngram)) for ngram in extract_ngrams(test_text)]
    )


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference(spark, as_on_large_tables, rng, order):
    texts = [random_text(rng, 12) for _ in range(80)]
    test_texts = [random_text(rng, 9), "", random_text(rng, 9, "south"), "ы"]
    unnormalized = pa.array(
        [f"\n{text.upper().replace(' ', ', 42 ')}!" for text in test_texts]
    )
    entropies, symbol_counts = kneser_ney.cross_entropies(
        unnormalized, fit_models(spark, texts, order, 10**6), order
    )
    assert symbol_counts[1] == 0
    for i in (0, 2, 3):
        assert entropies[0, i] == pytest.approx(
            reference_cross_entropy(texts, test_texts[i], order)
        )


def test_model_over_broadcast_limit_is_complete_and_normalized(spark, rng):
    text = random_text(rng, 500)
    (model,) = fit_models(spark, [text], 3, 150)
    padded = f"  {text}  "
    expected_ngrams = {
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    }
    assert len(model.shares.keys) == len(expected_ngrams) > 150
    for context in ("ka", " v", "??"):
        ngrams = np.tile(np.array([*map(ord, context), 0], np.uint32), (0x10FFFF, 1))
        ngrams[:, 2] = np.arange(1, 0x110000)
        assert kneser_ney.chances(ngrams, [model]).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [0, 400])
def test_broadcast_limit_does_not_affect_results(
    spark, as_on_large_tables, rng, max_grams
):
    rows = labelled(rng, 150)
    extra_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(rng, 200_000)),
        *labelled(rng, 20),
        rows[0],
    ]
    train_docs = documents(spark, rows)
    docs = documents(spark, rows + extra_rows)
    capped_identifier = train_identifier(train_docs, max_grams=max_grams)
    actual, expected = (
        trained.identify(docs).withColumn("text", md5("text"))
        for trained in (capped_identifier, train_identifier(train_docs))
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert (
        sum(
            len(model.shares.keys) for model in capped_identifier.models.common.values()
        )
        <= max_grams
    )


def test_unseen_texts_are_identified_and_accepted(spark, identifier, rng):
    rows = [*labelled(rng, 500), (None, random_text(rng, 400_000, "east"), "east")]
    predictions = identifier.identify(documents(spark, rows)).drop("text").collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert sum(row.rejected for row in predictions) <= 5


def test_texts_in_an_unknown_language_are_rejected(spark, identifier):
    texts = ["the quick brown fox jumps over the lazy dog", "这是一句没有学过的话"]
    predictions = identifier.identify(documents(spark, enumerate(texts))).collect()
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_unknown_scripts_are_rejected_when_trained_on_rare_languages(spark, rng):
    def sample_outside_first_fold(lang: str, count: int) -> list:
        docs = documents(
            spark, [(None, random_text(rng, 60, lang), lang) for _ in range(20)]
        )
        return docs.filter(xxhash64("text") % 5 != 0).take(count)

    rows = [(None, random_text(rng, 60), "north") for _ in range(200)]
    rows += sample_outside_first_fold("south", 6) + sample_outside_first_fold("east", 1)
    trained = train_identifier(documents(spark, rows))
    test_texts = ["这是一句没有学过的话", "αυτή η γλώσσα είναι άγνωστη", rows[-1].text]
    predictions = trained.identify(documents(spark, enumerate(test_texts)))
    assert to_sorted_tuples(predictions, "doc_id", "rejected") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert set(trained.typical) == {"north", "south"}


def test_smaller_training_set_raises_threshold_but_still_rejects(spark, rng):
    rows = [(None, random_text(rng, 60), "north") for _ in range(200)]
    test_docs = documents(
        spark, enumerate([random_text(rng, 60), random_text(rng, 60, "east")])
    )
    small, medium, large = (
        train_identifier(documents(spark, rows[:count])) for count in (5, 19, 200)
    )
    for trained in (small, medium, large):
        assert to_sorted_tuples(trained.identify(test_docs), "doc_id", "rejected") == [
            (0, False),
            (1, True),
        ]
    assert large.limit < medium.limit < small.limit


@pytest.mark.parametrize(
    ("freedom", "expected"), [(1, 318.309), (2, 22.327), (19, 3.579), (1e10, 3.090)]
)
def test_student_t_critical_values_match_published_tables(freedom, expected):
    assert language_id._student_t_critical_value(0.001, freedom) == pytest.approx(
        expected, abs=1e-3
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identifier.identify(
        documents(spark, enumerate([None, "", "12 + 3 😀", "\u0301"]))
    )
    assert set(identifier.models) == set(SYLLABLES)
    assert (
        to_sorted_tuples(predictions, "lang_pred", "score", "cross_entropy", "rejected")
        == [("und", 0, None, True)] * 4
    )


def test_training_without_labels_predicts_undetermined_and_accepts_prose(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    predictions = train_identifier(docs).identify(docs)
    assert to_sorted_tuples(predictions, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions = train_identifier(docs).identify(docs)
    assert (
        to_sorted_tuples(predictions, "lang_pred", "score", "rejected")
        == [("a", 0.5, False)] * 2
    )
