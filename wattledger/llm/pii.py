"""Detect and redact PII with boosted trees over candidate spans.

Regex patterns generate candidates, the trees score each by format and context, and a threshold per
kind selects which to redact. Spans that pass strict validation are redacted regardless of score.
The trees compile to SQL, so detection is a single projection of built-in functions with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wattledger.errors import InputError
from wattledger.llm.arrays import let
from wattledger.llm.boosting import BoostedTrees, fit_trees
from wattledger.llm.pii_candidates import PII_KINDS, candidates
from wattledger.llm.spans import running_max_end, redacted
from wattledger.llm.tables import pack_input_columns, deliver, text_or_empty

_NUM_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with a log-odds redaction threshold for each of `PII_KINDS`."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the PII `spans` detected in `text`, and the `redacted` text.

        A span has `start`, `end`, `kind`, a `certain` flag, and a model `score` from 0 to 1. An
        uncertain span nested in another is dropped. Spans are sorted by start, then by kind.

        Each row is scored on its own text only, so nulls in other columns and duplicate rows are
        allowed. Null or empty text has no spans. Input columns are preserved, except that existing
        `spans` and `redacted` columns are overwritten.
        """
        log_odds_sql = f"transform(candidates, c -> {self.trees.sql('c.features')})"
        scored = zip_with(
            "candidates",
            expr(log_odds_sql),
            lambda span, log_odds: span.dropFields("features").withField(
                "log_odds", log_odds
            ),
        )
        thresholds = lit(list(self.thresholds))
        accepted = F.filter(
            scored,
            lambda span: span["certain"]
            | (span["log_odds"] >= thresholds[span["kind"]]),
        )
        candidates_df = pack_input_columns(docs, candidates=candidates(text_or_empty()))
        spans_df = candidates_df.withColumn("spans", _format_output_spans(accepted))
        spans = col("spans")
        return deliver(spans_df, spans=spans, redacted=redacted(col("row.text"), spans))


def train_detector(
    examples: DataFrame, false_negative_cost: float = 3.0, max_candidates: int = 50_000
) -> PiiDetector:
    """Train on rows of `text` and all its labelled `spans`, each with `start`, `end` and `kind`.

    At most `max_candidates` candidate spans are used, sampled by hash. Candidates from a quarter
    of the texts are held out to calibrate the thresholds, where one false negative costs as much
    as `false_negative_cost` false positives.
    """

    def matches_label(label: Column) -> Column:
        overlap = least("end", label["end"]) - greatest("start", label["start"])
        covers_label = 4 * overlap >= 3 * (label["end"] - label["start"])
        # A span that extends into an adjacent value would redact it too and hide the correct span.
        within_label = col("end") - col("start") - overlap <= 1
        return (
            (label["kind"] == lit(list(PII_KINDS))[col("kind")])
            & covers_label
            & within_label
        )

    sample = (
        examples.select(
            text_or_empty().alias("text"),
            "spans",
            xxhash64(text_or_empty()).alias("hash"),
        )
        .select("hash", "spans", inline(candidates(col("text"))))
        .withColumn("label", coalesce(exists("spans", matches_label), lit(False)))
        .orderBy("hash", "start", "end", "kind", "certain", "label")
        .select(pmod("hash", lit(_NUM_FOLDS)) == 0, "kind", "label", "features")
        .take(max_candidates)
    )
    if len({row.label for row in sample}) < 2:
        raise InputError("the examples must hold both personal data and look-alikes")
    held_out, kinds, labels, features = map(np.array, zip(*sample))
    trees = fit_trees(features[~held_out], labels[~held_out])
    log_odds = trees.log_odds(features)
    kind_masks = (held_out & (kinds == kind) for kind in range(len(PII_KINDS)))
    thresholds = [
        _select_threshold(log_odds[mask], labels[mask], false_negative_cost)
        for mask in kind_masks
    ]
    return PiiDetector(trees, tuple(thresholds))


def _select_threshold(
    log_odds: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = -np.log(false_negative_cost)
    unique_scores = np.unique(log_odds)
    thresholds = np.concatenate(
        [[bayes_threshold], (unique_scores[1:] + unique_scores[:-1]) / 2]
    )
    fn = np.searchsorted(np.sort(log_odds[labels]), thresholds)
    fp = (~labels).sum() - np.searchsorted(np.sort(log_odds[~labels]), thresholds)
    return float(
        thresholds[
            np.lexsort(
                (np.abs(thresholds - bayes_threshold), false_negative_cost * fn + fp)
            )[0]
        ]
    )


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed = transform(spans, lambda span: struct(*key(span), span.alias("span")))
    return sort_array(keyed)["span"]


def _format_output_spans(accepted: Column) -> Column:
    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return let(running_max_end(spans), filter_by_max_end)

    def format_span(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            span["certain"].alias("certain"),
            (1 / (1 + exp(-span["log_odds"]))).alias("score"),
        )

    sorted_spans = _sort_spans(
        accepted, lambda span: (span["start"], -span["end"], ~span["certain"])
    )
    filtered = let(sorted_spans, drop_nested_spans)
    return transform(
        _sort_spans(filtered, lambda span: (span["start"], span["kind"])), format_span
    )
