"""Detect credentials by linking nearby pattern matches.

A usable credential is a secret paired with an identifier or an endpoint. High-confidence matches
have a distinctive format and are always reported. Low-confidence matches, such as a user name, a
host or a short password, are common in harmless text. They are reported only if an interval join
finds a complementary match nearby in the same scope (a paragraph or a config `[section]`).
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from wattledger.errors import InputError
from wattledger.llm.batches import map_texts
from wattledger.llm.spans import redacted
from wattledger.llm.tables import (
    pack_input_columns,
    deliver,
    fingerprint,
    stored,
    text_or_empty,
)
from wattledger.operators.skew import join_skewed

_MATCHES_SCHEMA = "array<struct<start: int, end: int, pattern: int, scope: int>>"
_MATCH_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "pattern", "scope")]
)
_MIN_ENTROPY_BITS_PER_CHAR = 3.8


@dataclass(frozen=True)
class Pattern:
    """A detection rule. The reported span is the group named `span`, or else the whole match."""

    kind: str
    regex: str
    is_secret: bool
    certain: bool = False
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    probs = [count / len(token) for count in Counter(token).values()]
    is_mixed = all(
        any(map(check, token)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return (
        is_mixed and -sum(p * math.log2(p) for p in probs) >= _MIN_ENTROPY_BITS_PER_CHAR
    )


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"""(?P<span>[^\s"',;&]{3,})"""
PATTERNS = (
    Pattern(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        is_secret=True,
        certain=True,
        accepts=lambda match: len(match[2]) >= 12,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{14,}", is_secret=False, certain=True),
    Pattern("hex", r"[0-9a-f]{16,}", is_secret=True, certain=True),
    Pattern(
        "password",
        rf"(?i)(pass(word|wd)?|pwd|secret|token|_key){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
        True,
    ),
    Pattern("password", r"://[^\s:/@]+:(?P<span>[^\s/@]+)@", is_secret=True),
    Pattern(
        "key", r"[A-Za-z0-9+/_-]{24,}={0,2}", is_secret=True, accepts=_has_high_entropy
    ),
    Pattern(
        "login",
        rf"(?i)(user(_?name)?|login|\buid|(client|app|user|account)_?id){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
        is_secret=False,
    ),
    Pattern("login", r"://(?P<span>[^\s:/@]+):[^\s/@]+@", is_secret=False),
    Pattern(
        "endpoint",
        r"""://([^\s/@]+@)?(?P<span>[A-Za-z0-9][^\s"',;?]*)""",
        is_secret=False,
    ),
    Pattern(
        "endpoint",
        rf"(?i)(host(name)?|server|endpoint){_ASSIGNMENT_REGEX}(?P<span>[\w.-]+(:[0-9]+)?)(?P<url>://)?",
        is_secret=False,
        accepts=lambda match: not match["url"],
    ),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add the credential `spans` found in `text`, and the `redacted` text.

    Each span has `start`, `end`, `kind`, `certain` (its format alone identifies it) and `linked`
    (a complementary match is at most `reach` characters away). Spans may overlap. They are sorted
    by start, then in the order of `KINDS`.

    Each row's result depends only on its text, so ids may be null or duplicated. Null or empty text
    has no spans. Input columns are preserved unless an output column has the same name.
    """
    if reach < 1:
        raise InputError("reach must be at least 1")
    text_key = fingerprint(text_or_empty())
    scanned_df = docs.select(
        text_key.alias("key"),
        map_texts(_match_patterns, text_or_empty(), _MATCHES_SCHEMA).alias("parts"),
    )
    matches_df = stored(
        scanned_df.select("key", inline("parts")).distinct(), "credential-parts"
    )
    joined_df = join_skewed(
        pack_input_columns(docs, key=text_key),
        _reported_spans(matches_df, reach),
        "key",
        "left",
    )
    spans = coalesce("spans", array())
    return deliver(joined_df, spans=spans, redacted=redacted(col("row.text"), spans))


def _match_patterns(texts: pa.Array) -> pa.Array:
    """Return each text's matches, prefiltering the texts with Arrow's faster regex engine."""
    matches_by_row = [[] for _ in range(len(texts))]
    for pattern_idx, pattern in enumerate(PATTERNS):
        regex = re.compile(pattern.regex, re.ASCII)
        group = regex.groupindex.get("span", 0)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.regex)
        ).to_pylist():
            valid_matches = filter(pattern.accepts, regex.finditer(texts[row].as_py()))
            matches_by_row[row] += [
                (*match.span(group), pattern_idx) for match in valid_matches
            ]
    scoped_matches = [
        _with_scopes(text.as_py(), matches) if matches else []
        for text, matches in zip(texts, matches_by_row)
    ]
    return pa.array(scoped_matches, pa.list_(_MATCH_TYPE))


def _with_scopes(text: str, matches: list[tuple]) -> list[tuple]:
    boundaries = [
        match.end() for match in re.finditer(r"\n(?=(\[[^\]\n]*\])?[ \t\r]*\n)", text)
    ]
    return [(*match, bisect_right(boundaries, match[0])) for match in matches]


def _pattern_attribute(field: str) -> Column:
    return lit([getattr(pattern, field) for pattern in PATTERNS])[col("pattern")]


def _explode_to_bins(matches_df: DataFrame, width: int, margin: int) -> DataFrame:
    """Explode each match into one row per bin of `width` characters within `margin` of it."""
    first_bin = (col("start") - margin) / width
    last_bin = (col("end") + margin) / width
    return matches_df.withColumn(
        "bin", explode(sequence(floor(first_bin), floor(last_bin)))
    )


def _reported_spans(matches_df: DataFrame, max_distance: int) -> DataFrame:
    """Select the spans to report. Binning makes the interval join an equi-join of nearby rows."""
    matches_df = matches_df.withColumns(
        {name: _pattern_attribute(name) for name in ("kind", "is_secret", "certain")}
    )
    candidates_df = _explode_to_bins(matches_df, max_distance, 0).select(
        "key",
        "scope",
        "bin",
        struct("start", "end", "is_secret", "certain").alias("other"),
    )
    gap = greatest("start", "other.start") - least("end", "other.end")
    is_linked = (col("is_secret") != col("other.is_secret")) & gap.between(
        0, max_distance
    )
    is_enclosed = expr("other.certain AND other.start <= start AND end <= other.end")
    reported_df = (
        _explode_to_bins(matches_df, max_distance, max_distance)
        .join(candidates_df, ["key", "scope", "bin"])
        .groupBy("key", "start", "pattern", "end", "kind", "certain")
        .agg(bool_or(is_linked).alias("linked"), bool_or(is_enclosed).alias("enclosed"))
        .filter("certain OR (linked AND NOT enclosed)")
    )
    span = struct("start", "end", "kind", "certain", "linked").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "pattern", span)))
    return reported_df.groupBy("key").agg(sorted_spans["span"].alias("spans"))
