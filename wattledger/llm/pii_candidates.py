"""Generate candidate PII spans and the features used to score them.

The patterns favour recall, and their spans can overlap. A span that passes its pattern's strict
validation is marked certain. Possessive quantifiers, and lookbehinds that prevent restarting inside
a run that has already failed, keep matching at linear time and constant stack depth on any text.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    forall,
    length,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from wattledger.llm.arrays import let
from wattledger.llm.spans import slice_utf32, encode_utf32, find_matches

PII_KINDS = ("email", "ip", "card", "phone")
_CONTEXT_CHARS = 32
# Keywords that precede each PII kind, keywords that precede non-PII numbers, and unit suffixes.
_POSITIVE_CUES = {
    "email": "e-?mail|mailto|contact|write|reach|courriel|correo",
    "ip": "ip|ipv[46]|address|client|host|login|visitor",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|cell|fax|whatsapp|tel[eé]fono?|t[eé]l[eé]phone",
}
_NEGATIVE_CUES = (
    "version|release|build|section|chapter|order|invoice|tracking|serial|isbn|ean|sku|ticket|id"
    "|ref|timestamp|checksum|total|sum|population|ssh|install"
)
_UNITS = "kwh|mwh|bytes|ms|km|kg|usd|eur|dollars|euros|people|views"
_FILE_EXTENSIONS = "png|jpe?g|gif|svg|webp|js|css|json|service"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda octet: nvl(octet.try_cast("int"), lit(256)) <= 255
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one PII kind, with an optional validator that marks a match as certain."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r"\x20?[\[(](?i:at)[\])]\x20?"
_DOT = r"(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)"
_HEXTET = "[0-9A-Fa-f]{0,4}+"
# Patterns keyed by a prefilter regex that a text must match for any of them to match.
CANDIDATE_PATTERNS = {
    "@": (
        CandidatePattern(
            "email",
            rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
            lambda value: lit(True),
        ),
    ),
    r"[\[(](?i:at)[\])]": (
        CandidatePattern(
            "email", rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++"
        ),
    ),
    # The strict pattern also consumes any number that follows. This one stops at the next space.
    r"\+[0-9]": (
        CandidatePattern(
            "phone",
            r"\+[0-9]{1,3}+[\x20.-]?+(?:\([0-9]{1,4}+\)\x20?+)?+(?:[.-]?[0-9]){6,12}+(?![0-9])",
        ),
    ),
    f":{_HEXTET}:": (
        CandidatePattern(
            "ip", rf"(?<![\w:])[0-9A-Fa-f]{{1,4}}+(?::{_HEXTET}){{2,7}}+(?![\w:])"
        ),
    ),
    "[0-9]": (
        CandidatePattern(
            "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
        ),
        CandidatePattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
        CandidatePattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
        CandidatePattern(
            "card",
            r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}+|(?:[\x20.-][0-9]{4,6}+){2,3}+)(?![0-9])",
        ),
        CandidatePattern(
            "phone",
            r"[(0-9](?<![0-9(].)[0-9]{1,4}+\)?+(?:[\x20./-]?[0-9]){4,10}+(?![0-9])",
        ),
    ),
}


def candidates(text: Column) -> Column:
    """Return all candidate spans with `start`, `end`, `kind` index, `certain` and `features`."""

    def match_pattern(pattern: CandidatePattern) -> Column:
        kind = lit(PII_KINDS.index(pattern.kind))
        return transform(
            find_matches(text, pattern.pattern),
            lambda match: match.withField("kind", kind).withField(
                "certain", pattern.is_certain(match["value"])
            ),
        )

    def add_features(spans: Column) -> Column:
        utf32 = encode_utf32(when(size(spans) > 0, text))
        return let(
            utf32,
            lambda utf32: transform(spans, lambda span: _with_features(span, utf32)),
        )

    span_arrays = [
        when(text.rlike(prefilter), concat(*map(match_pattern, patterns))).otherwise(
            array()
        )
        for prefilter, patterns in CANDIDATE_PATTERNS.items()
    ]
    return let(concat(*span_arrays), add_features)


def _with_features(span: Column, utf32: Column) -> Column:
    before = slice_utf32(utf32, span["start"] - _CONTEXT_CHARS, span["start"])
    after = slice_utf32(utf32, span["end"], span["end"] + _CONTEXT_CHARS)
    features = let(
        array(lower(before), lower(after)),
        lambda context: array(
            *[
                feature.cast("double")
                for feature in (
                    *[span["kind"] == i for i in range(len(PII_KINDS))],
                    span["certain"],
                    *_format_features(span["value"]),
                    *_context_features(span["kind"], context[0], context[1]),
                )
            ]
        ),
    )
    span_fields = (
        span[name].alias(name) for name in ("start", "end", "kind", "certain")
    )
    return struct(*span_fields, features.alias("features"))


def _format_features(value: Column) -> list[Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    return [
        length(value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", "[A-Za-z]", r"\.", "-", " ", ":", "/", r"[(\[]"),
        ),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        call_function("luhn_check", _extract_digits(value)),
        _is_card(value),
        value.startswith("+") & _is_phone(value),
        value.rlike(r"^\(?0"),
        value.rlike("^(19|20)[0-9]{2}"),
        value.rlike(rf"(?i)\.({_FILE_EXTENSIONS})$"),
    ]


def _context_features(kind: Column, before: Column, after: Column) -> list[Column]:
    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"\b({cues})\b(\W+\w+){{0,2}}\W*$")

    cue_matches = (
        (kind == i) & is_preceded_by(_POSITIVE_CUES[name])
        for i, name in enumerate(PII_KINDS)
    )
    return [
        reduce(operator.or_, cue_matches),
        is_preceded_by(_NEGATIVE_CUES),
        before.rlike(r"[\w$€£#/=]\z"),
        before.rlike(r"[0-9)][\x20.,:/-]\z"),
        after.rlike(r"^\w"),
        after.rlike(r"^[\x20.,:/-][0-9]"),
        after.rlike(rf"^\x20?({_UNITS})\b"),
    ]
