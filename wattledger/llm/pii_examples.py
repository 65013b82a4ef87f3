"""Synthetic labelled sentences for training a PII detector when no annotated text is available.

Every value is generated from a template rather than taken from real data. In a template, `#` is a
digit, `N` a digit from 2 to 9, `O` an octet (0-255), `H` a hexadecimal digit, `W` a word, and a
trailing `C` a card's Luhn check digit.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat,
    from_json,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WORDS = (
    "alex",
    "the",
    "for",
    "sam",
    "river",
    "und",
    "maple",
    "para",
    "office",
    "avec",
    "north",
)
_NEUTRAL_PREFIXES = ("W ", "W, ", "W. ", "W\n")
_SUFFIXES = (" W", ". W", ", W", "\nW", "!")
_CARD_TEMPLATES = (
    "N##############C",
    "N### #### #### ###C",
    "N###-####-####-###C",
    "3### ###### ####C",
)
# Sixteen digits without a valid check digit count as a card only if grouped or preceded by a cue.
_GROUPED, _UNGROUPED = ("#### #### #### ####", "####-####-####-####"), (
    "################",
)
_INVALID_CARD_TEMPLATES = _GROUPED + _UNGROUPED
_PHONE_TEMPLATES = (
    "(N##) N##-####",
    "N##-N##-####",
    "N##.N##.####",
    "0## #### ####",
    "0# ## ## ## ##",
)
_REFERENCE_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "ticket ",
    "id=",
    "ref ",
)
# Non-PII numbers placed next to a value, so that a single run of digits spans both.
_DISTRACTOR_NUMBERS = ("7351902846120937", "300.412.7.9051")
_DISTRACTOR_PREFIXES = tuple(f"W {number} " for number in _DISTRACTOR_NUMBERS)
_DISTRACTOR_SUFFIXES = tuple(f" {number} W" for number in _DISTRACTOR_NUMBERS)
# Each case is (PII kind or None for a hard negative, value templates, prefixes, suffixes).
_CASES = (
    (
        "email",
        ("W.W@W.com", "W##@mail.W.org"),
        (*_NEUTRAL_PREFIXES, "email: ", "write to "),
        _SUFFIXES,
    ),
    (
        "email",
        ("W [at] W [dot] com", "W.W(at)W.org"),
        (*_NEUTRAL_PREFIXES, "contact "),
        _SUFFIXES,
    ),
    (
        "ip",
        ("O.O.O.O", "2HHH:HHH:HHHH::HH:HHHH"),
        (*_NEUTRAL_PREFIXES, "IP: ", "client "),
        _SUFFIXES,
    ),
    (
        "ip",
        ("HHHH:HHHH:HHHH:H:HHH:HHHH:HHHH:HHHH",),
        (*_NEUTRAL_PREFIXES, "address "),
        _SUFFIXES,
    ),
    (
        "card",
        (*_CARD_TEMPLATES, "N###.####.####.###C"),
        (*_NEUTRAL_PREFIXES, "card ", "Visa: "),
        (*_SUFFIXES, ", 12/27"),
    ),
    (
        "card",
        _CARD_TEMPLATES[:1],
        ("W ", *_DISTRACTOR_PREFIXES),
        (" W", ". W", *_DISTRACTOR_SUFFIXES),
    ),
    ("card", _GROUPED, _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        "card",
        (*_INVALID_CARD_TEMPLATES, "4###########C"),
        ("card ", "Visa ", "credit card number "),
        _SUFFIXES,
    ),
    (
        "phone",
        ("+1 (###) ###-####", "+N# ## #### ####"),
        (*_NEUTRAL_PREFIXES, "call "),
        _SUFFIXES,
    ),
    (
        "phone",
        ("+1 (###) ###-####", "+N# ###-###-####", "+N##########"),
        _NEUTRAL_PREFIXES,
        _DISTRACTOR_SUFFIXES,
    ),
    (
        "phone",
        (*_PHONE_TEMPLATES, "0###/######"),
        (*_NEUTRAL_PREFIXES, "call me on ", "Tel. ", "fax: "),
        _SUFFIXES,
    ),
    (
        "phone",
        ("N#########", "N##-####", "N## ### ###"),
        ("call ", "phone: ", "mobile "),
        _SUFFIXES,
    ),
    (
        None,
        (*_INVALID_CARD_TEMPLATES, "N#########", "N##-N##-####", "N##-####"),
        _REFERENCE_PREFIXES,
        _SUFFIXES,
    ),
    (None, _UNGROUPED, _NEUTRAL_PREFIXES, _SUFFIXES),
    (
        None,
        ("N.#.N###.N##", "##.#.#####.###"),
        (*_NEUTRAL_PREFIXES, "version ", "v", "build "),
        _SUFFIXES,
    ),
    (
        None,
        ("20##-0N-1#", "1#.0N.20##", "1#/0N/19##", "19##-20##"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("20##0N1#1#3#2#", "20##-0N-1# 1#:3#:2#", "1#:3#:2#", "HH:HH:HH:HH:HH:HH"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("978-#-###-#####-#", "978##########", "1############"),
        (*_NEUTRAL_PREFIXES, "ISBN "),
        _SUFFIXES,
    ),
    (
        None,
        ("N ### ### ###", "N#.###.###", "N## ### ###"),
        (*_NEUTRAL_PREFIXES, "$"),
        (*_SUFFIXES, " kWh", " USD"),
    ),
    (
        None,
        ("#.################", "N#.######", "## ## ## ## ## ## ## ##"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("20## 20## 20## 20##", "1##################", "W################W"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
    (
        None,
        ("HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",),
        (*_NEUTRAL_PREFIXES, 'W = "'),
        (*_SUFFIXES, '"'),
    ),
    (
        None,
        ("N#", "N##", "19##", "N#####", "N#########", "+N.##"),
        _NEUTRAL_PREFIXES,
        _SUFFIXES,
    ),
)
_CASE_FIELDS = ("kind", "value", "lead", "trail")
_CASE_SCHEMA = "struct<kind: string, value: array<string>, lead: array<string>, trail: array<string>>"


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Deterministically generate `count` rows of `text` with labelled `spans`."""
    cases_json = json.dumps([dict(zip(_CASE_FIELDS, case)) for case in _CASES])
    case = _choose_by_hash(from_json(lit(cases_json), f"array<{_CASE_SCHEMA}>"), "case")
    cases_df = spark.range(count).withColumn("case", case)
    start = length("lead")
    span = struct(
        start.alias("start"),
        (start + length("value")).alias("end"),
        col("kind").alias("kind"),
    )

    def build_context(field: str) -> Column:
        template = _choose_by_hash(col(f"case.{field}"), field)
        return replace(
            template, lit("W"), _choose_by_hash(lit(list(_WORDS)), f"{field} word")
        ).alias(field)

    value = _with_check_digit(
        _fill_template(_choose_by_hash(col("case.value"), "value"))
    )
    parts_df = cases_df.select(
        "case.kind", build_context("lead"), value.alias("value"), build_context("trail")
    )
    return parts_df.select(
        concat("lead", "value", "trail").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _hash_bucket(num_buckets: Column | int, salt: Column | str) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(num_buckets)).cast("int")


def _choose_by_hash(choices: Column, salt: Column | str) -> Column:
    return choices[_hash_bucket(size(choices), salt)]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        return (
            when(char == "#", _hash_bucket(10, index).cast("string"))
            .when(char == "N", (_hash_bucket(8, index) + 2).cast("string"))
            .when(char == "O", _hash_bucket(256, index).cast("string"))
            .when(char == "H", lower(F.hex(_hash_bucket(16, index))))
            .when(char == "W", _choose_by_hash(lit(list(_WORDS)), index))
            .otherwise(char)
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    def is_luhn_valid(card: Column) -> Column:
        return call_function("luhn_check", regexp_replace(card, "[^0-9]", ""))

    digits = lit(list("0123456789"))
    candidates = transform(digits, lambda digit: replace(value, lit("C"), digit))
    return when(value.endswith("C"), F.filter(candidates, is_luhn_valid)[0]).otherwise(
        value
    )
