"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

Winnowing (Schleimer et al., 2003) assigns each window of words an anchor: its n-gram with the
smallest hash. Identical windows have the same anchor, and adjacent windows usually share one.

1. An anchor that occurs in multiple documents is a seed. Each occurrence is joined only to the
   earliest one, so the number of pairs is linear in the number of occurrences.
2. The match is extended in both directions, across all windows that share the anchor. Comparing
   passage hashes is usually enough. Otherwise the passages are fetched and compared word by word.
3. A window that the match does not cover may still occur in another earlier document. It becomes
   a full-length seed and is joined in the same way, which makes the result exact.
4. Overlapping matches are merged into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wattledger.errors import InputError
from wattledger.llm.arrays import let
from wattledger.llm.batches import (
    map_texts,
    row_hashes,
    sliding_windows,
    span_hashes,
    word_hashes,
)
from wattledger.llm.tables import (
    pack_input_columns,
    deliver,
    document_key,
    fingerprint,
    stored,
    text_or_empty,
    word_count,
)
from wattledger.operators.skew import join_skewed

# An anchor is shared by `windows` consecutive windows beginning at `start`. `lead` is its word
# offset in the first window, and `passage` is a hash of all the words in those windows.
_SEED_SCHEMA = "anchor long, start int, windows int, lead int"
_ANCHORS_SCHEMA = f"array<struct<{_SEED_SCHEMA}, passage long>>"
_SEED_BATCH_ROWS = 4_096


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words also found under a smaller `doc_id`.

    Adds `n_words` (the input word count), `n_removed` and the maximal `repeats`. Each repeat has
    word offsets `start` and `end` (exclusive), and the `source_id` of a document containing at
    least part of it. Matching is case-sensitive and uses the original text. Each word is removed
    together with its trailing whitespace.

    Repeats within a document or between rows with the same id are kept, and every row gets a
    result. Null ids count as a single id that sorts last. Null text stays null and has no words.
    Input columns are preserved unless an output column has the same name.
    """
    if min_words < 1:
        raise InputError("min_words must be at least 1")
    texts_df = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    seeds_df = _find_seeds(texts_df, min_words)
    end = col("start") + col("windows") + min_words - 1
    resolved_df = seeds_df.filter("is_settled").select(
        "doc", "start", end.alias("end"), "source_id"
    )
    unresolved_df = _with_passage_words(
        seeds_df.filter("NOT is_settled"), texts_df, min_words
    )
    extended_df = stored(_extend_seeds(unresolved_df, min_words), "extended-seeds")
    long_matches_df = extended_df.filter(col("end") - col("start") >= min_words).drop(
        "unreached"
    )
    repeats_df = _merged(
        resolved_df.union(long_matches_df).union(
            _whole_window_matches(extended_df, min_words)
        )
    )
    joined_df = pack_input_columns(docs, doc=document_key()).join(
        stored(repeats_df, "repeats"), "doc", "left"
    )
    text = col("row.text").cast("string")
    repeats = coalesce("repeats", array())
    return deliver(
        joined_df,
        text=when(size(repeats) == 0, text).otherwise(_remove_words(text, repeats)),
        n_words=coalesce(word_count(text), lit(0)),
        n_removed=aggregate(
            repeats, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
        ),
        repeats=repeats,
    )


def winnow(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's anchors: n-grams a third of a window long, taking the leftmost on ties."""
    words, offsets = word_hashes(texts)
    ngram_size = max(window // 3, 1)
    ngram_hashes = row_hashes(sliding_windows(words, ngram_size))
    anchor_pos = _sliding_argmin(ngram_hashes, window - ngram_size + 1)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchor_pos)]
    window_starts = np.flatnonzero(
        np.arange(len(anchor_pos)) + window <= offsets[text_idx + 1]
    )
    run_starts = np.flatnonzero(np.diff(anchor_pos[window_starts], prepend=-1))
    passage_starts = window_starts[run_starts]
    window_counts = np.diff(run_starts, append=len(window_starts))
    anchors = {
        "anchor": ngram_hashes[anchor_pos[passage_starts]],
        "start": (passage_starts - offsets[text_idx[passage_starts]]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "lead": (anchor_pos[passage_starts] - passage_starts).astype(np.int32),
        "passage": span_hashes(
            words, passage_starts, passage_starts + window_counts + window - 1
        ),
    }
    list_offsets = pa.array(np.searchsorted(passage_starts, offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(anchors).to_struct_array()
    )


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, by repeatedly doubling its width."""
    indices, width = np.arange(len(values)), 1
    while width < window:
        step = min(width, window - width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        width = width + step
    return indices


def _find_seeds(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the occurrences of anchors shared by multiple document ids.

    `is_settled` marks a later occurrence whose passage hash matches that of the earliest one. The
    earliest occurrence is included only if another one has to be compared with it.
    """
    anchors_col = map_texts(
        partial(winnow, window=window), col("text"), _ANCHORS_SCHEMA
    ).alias("anchors")
    anchors_df = stored(texts_df.select("doc", anchors_col), "anchors").select(
        "doc", inline("anchors")
    )
    sources_df = anchors_df.groupBy("anchor").agg(
        F.min("doc.rank").alias("source_id"),
        F.max("doc.rank").alias("last_id"),
        min_by("passage", "doc.rank").alias("source_passage"),
        (F.min("passage") < F.max("passage")).alias("varies"),
    )
    seeds_df = (
        join_skewed(anchors_df, sources_df.filter("source_id < last_id"), "anchor")
        .withColumn(
            "is_settled", expr("source_id < doc.rank AND passage = source_passage")
        )
        .filter("is_settled OR varies")
        .select("doc", "anchor", "start", "windows", "lead", "source_id", "is_settled")
    )
    return stored(seeds_df, "seeds")


def _with_passage_words(
    seeds_df: DataFrame, texts_df: DataFrame, window: int
) -> DataFrame:
    """Return each seed with its passage text in a `words` column."""
    seed = struct("anchor", "start", "windows", "lead")
    doc_seeds_df = stored(
        seeds_df.groupBy("doc").agg(collect_set(seed).alias("seeds")), "seed-places"
    )
    schema = f"doc struct<rank: long, hash: long>, {_SEED_SCHEMA}, words string"
    passages_df = texts_df.join(doc_seeds_df, "doc").mapInArrow(
        partial(_read_seeds, window=window), schema
    )
    return stored(passages_df, "seed-words")


def _read_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = batch["seeds"].value_parent_indices()
        seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
        seeds = seeds.add_column(0, "doc", batch["doc"].take(row_indices))
        starts = seeds["start"].to_numpy()
        ends = starts + seeds["windows"].to_numpy() + window - 1
        passages = _extract_passages(
            batch["text"].cast(pa.large_binary()), row_indices.to_numpy(), starts, ends
        )
        for chunk_idx, chunk in enumerate(batched(passages, _SEED_BATCH_ROWS)):
            chunk_seeds = seeds.slice(chunk_idx * _SEED_BATCH_ROWS, len(chunk))
            yield chunk_seeds.append_column("words", pa.array(chunk, pa.string()))


def _extract_passages(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    current_row, words = None, []
    for row, start, end in zip(row_indices, starts, ends):
        if row != current_row:
            current_row = row
            words = texts[row].as_py().split()
        yield b" ".join(words[start:end])


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _split_at_anchor(words: Column, anchor_offset: Column) -> tuple[Column, Column]:
    """Return the words before the anchor in reverse order, and the words from its start onward."""
    tokens = split(words, " ")
    return reverse(F.slice(tokens, 1, anchor_offset)), F.slice(
        tokens, anchor_offset + 1, length(words)
    )


def _extend_seeds(seeds_df: DataFrame, window: int) -> DataFrame:
    """Extend each later seed against the earliest one, listing uncovered windows in `unreached`."""
    occurrence = struct("doc", "start", "lead", "words")
    earliest_df = seeds_df.groupBy("anchor").agg(F.min(occurrence).alias("source"))
    words = col("words")
    anchor_offset = col("lead")
    start = col("start")
    seed_parts = _split_at_anchor(words, anchor_offset)
    source_parts = _split_at_anchor(col("source.words"), col("source.lead"))
    backward_len, forward_len = map(_common_prefix_length, seed_parts, source_parts)
    is_exact_match = words == col("source.words")
    passage_len = col("windows") + window - 1
    match_bounds = {
        "low": when(is_exact_match, 0).otherwise(anchor_offset - backward_len),
        "high": when(is_exact_match, passage_len).otherwise(
            anchor_offset + forward_len
        ),
    }

    def find_uncovered_windows(tokens: Column) -> Column:
        offsets = sequence(lit(0), col("windows") - 1)
        uncovered = F.filter(
            offsets, lambda i: (i < col("low")) | (i + window > col("high"))
        )
        return transform(
            uncovered,
            lambda i: struct(
                (start + i).alias("start"),
                fingerprint(array_join(F.slice(tokens, i + 1, window), " ")).alias(
                    "key"
                ),
            ),
        )

    is_later = col("source.doc.rank") < col("doc.rank")
    return (
        join_skewed(seeds_df, earliest_df, "anchor")
        .filter("doc != source.doc OR start != source.start")
        .withColumns(match_bounds)
        .withColumn(
            "unreached",
            when(~is_exact_match, let(split(words, " "), find_uncovered_windows)),
        )
        .select(
            "doc",
            when(is_later, start + col("low")).alias("start"),
            (start + col("high")).alias("end"),
            col("source.doc.rank").alias("source_id"),
            "unreached",
        )
    )


def _whole_window_matches(extended_df: DataFrame, window: int) -> DataFrame:
    windows_df = extended_df.select("doc", inline("unreached"))
    sources_df = windows_df.groupBy("key").agg(
        F.min("doc.rank").alias("source_id"), F.max("doc.rank").alias("last")
    )
    return (
        join_skewed(windows_df, sources_df.filter("source_id < last"), "key")
        .filter("source_id < doc.rank")
        .select("doc", "start", (col("start") + window).alias("end"), "source_id")
    )


def _merged(matches_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping matches into its `repeats`."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end", "source_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeat = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return (
        matches_df.distinct()
        .withColumn("is_new", col("start") > prev_max_end)
        .withColumn("number", count_if("is_new").over(window_spec))
        .groupBy("doc", "number")
        .agg(repeat.alias("repeat"))
        .groupBy("doc")
        .agg(sort_array(collect_list("repeat")).alias("repeats"))
    )


def _remove_words(text: Column, repeats: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = concat(array(lit(0)), repeats["end"])
        ends = concat(repeats["start"], array(size(words)))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    return let(
        regexp_extract_all(text, lit(r"\G\s*+\S++\s*+"), 0), join_remaining_words
    )
