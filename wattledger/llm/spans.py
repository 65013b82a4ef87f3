"""Column expressions for spans, which are structs of `start`, `end` and `kind`.

Positions are zero-based code point offsets, and `end` is exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from wattledger.llm.arrays import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as `start`, `end` and `value`.

    `pattern` must not produce empty matches.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(values, prefix_scan(lengths, operator.add), build_span)
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def encode_utf32(text: Column) -> Column:
    """Encode text with four bytes per code point, so `slice_utf32` need not scan from the start."""
    return encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points `start` to `end` of an `encode_utf32` result, clamped to its bounds."""
    offset = greatest(start, lit(0))
    byte_slice = substring(encoded, offset * 4 + 1, greatest(end - offset, lit(0)) * 4)
    return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the max `end` before each span, then the overall max."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag like `[EMAIL]`. Overlapping spans share the first tag.

    Spans must be sorted by start. Text without spans, including null, is returned unchanged.
    """

    def redact_text(state: Column) -> Column:
        encoded = state["wide"]
        max_ends = state["covered"]

        def redact_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = slice_utf32(encoded, max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(gap, tag))

        suffix = slice_utf32(encoded, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    state = struct(
        encode_utf32(text).alias("wide"), running_max_end(spans).alias("covered")
    )
    return when(size(spans) > 0, let(state, redact_text)).otherwise(text)
