"""Line-level deduplication of exact matches and near duplicates at edit distance 1.

Two lines are within one edit only if deleting at most one character from each makes them equal.
The deletion variants of the distinct lines are therefore hashed and joined, the edit distance is
verified, and the earliest line is kept. Only built-in Spark functions are used.

A line has one variant per character, and nearly all are unique to it. Two lossless filters prune
variants that cannot match, which keeps the cost manageable for lines of any length:

1. One edit leaves either the first or the last half of a line intact. A line that shares neither
   with another line of similar length has no near duplicate, so its text is not fetched.
2. One edit affects a single block of a line and leaves the surrounding context intact. Variants
   are generated only for blocks whose context also occurs in another line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    format_string,
    inline,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.functions.reshape import pushdown_barrier
from wattledger.llm.arrays import let
from wattledger.llm.tables import (
    WHITE_SPACE,
    pack_input_columns,
    deliver,
    document_key,
    fingerprint,
    stored,
    text_or_empty,
)
from wattledger.operators.skew import join_lookup, join_skewed

MAX_EDITS = 1
# Lengths are rounded down to a multiple of this, so few lines need half hashes for two lengths.
_LENGTH_STEP = 16


def remove_repeated_lines(
    docs: DataFrame, min_edit_length: int | None = 20
) -> DataFrame:
    """Remove duplicate lines from `text`; add `n_lines` and the zero-based `removed_lines`.

    Text is split on line feeds and lines are trimmed for comparison; blank lines are kept. A line
    is removed if an earlier line in the input equals it, or differs by one insertion, deletion or
    substitution and both have at least `min_edit_length` characters (None: exact matches only).

    Lines are ordered by `doc_id`, then line number. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get
    the same result. A null text stays null and has no lines; a text with all lines removed becomes
    empty. Input columns are preserved unless an output column has the same name.
    """
    lines = _explode_lines(docs)
    distinct_lines = _distinct_lines(lines, min_edit_length)
    near_duplicates = _near_duplicate_lines(
        _candidate_blocks(_candidate_lines(docs, distinct_lines))
    )
    exact_duplicates = distinct_lines.filter("n > 1").select("key", "first")
    duplicates = stored(
        exact_duplicates.join(near_duplicates, "key", "full"), "line-verdicts"
    )
    removals = (
        join_skewed(lines.select("key", "place"), duplicates, "key")
        .filter("is_edited OR place > first")
        .groupBy("place.doc")
        .agg(sort_array(collect_set("place.number")).alias("removed"))
    )
    joined = pack_input_columns(docs, doc=document_key()).join(
        stored(removals, "line-removals"), "doc", "left"
    )
    text = col("row.text").cast("string")
    removed = col("removed")
    return deliver(
        joined,
        text=when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        n_lines=coalesce(array_size(split(text, "\n")), lit(0)).cast("long"),
        removed_lines=coalesce(removed, array()),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank `line` with its fingerprint (`key`) and corpus position (`place`)."""
    return (
        docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .select("doc", posexplode(split("text", "\n")).alias("number", "raw"))
        .select(
            struct("doc", "number").alias("place"), _trim_line(col("raw")).alias("line")
        )
        .filter("line != ''")
        .withColumn("key", fingerprint(col("line")))
    )


def _half_hashes(line: Column, length: Column) -> Column:
    """Hash the prefix and suffix, sized to match lines of equal length or one character shorter."""

    def hash_halves(match_length: Column) -> Column:
        half = floor(match_length / _LENGTH_STEP).cast("int") * (_LENGTH_STEP // 2)
        return array(xxhash64(left(line, half)), xxhash64(right(line, half), half))

    shorter_hashes = when(
        length % _LENGTH_STEP == 0, hash_halves(length - 1)
    ).otherwise(array())
    return concat(hash_halves(length), shorter_hashes)


def _distinct_lines(lines: DataFrame, min_edit_length: int | None) -> DataFrame:
    """Return one row per `key`, with its `first` position and occurrence count `n`.

    `halves` holds the half hashes of lines long enough for near-duplicate matching.
    """
    line, length = col("line"), col("length")
    halves = when(length >= lit(min_edit_length), _half_hashes(line, length))
    with_length = lines.withColumn("length", F.length(line))
    with_hashes = with_length.withColumns({"first": col("place"), "halves": halves})
    min_aggs = [F.min(name).alias(name) for name in ("first", "length", "halves")]
    return stored(
        with_hashes.groupBy("key").agg(*min_aggs, count("*").alias("n")),
        "distinct-lines",
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep only the rows whose `keys` occur more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return join_skewed(df, duplicate_keys, list(keys))


def _candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Fetch the text of distinct lines that share a half hash, from their `first` occurrence."""
    halves = distinct_lines.select("first", "length", explode("halves").alias("half"))
    match_length = explode(array("length", col("length") - 1))
    shared_halves = stored(
        _filter_duplicate_keys(halves, "half"), "shared-halves"
    ).withColumn("shorter", match_length)
    by_doc = _filter_duplicate_keys(shared_halves, "half", "shorter").groupBy(
        "first.doc"
    )
    line_numbers = stored(
        by_doc.agg(collect_set("first.number").alias("numbers")), "suspect-places"
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda idx: struct(
                idx.alias("number"), _trim_line(lines[idx]).alias("line")
            ),
        )

    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    candidates = (
        join_lookup(texts, line_numbers, "doc")
        .select("doc", inline(let(split("text", "\n"), select_lines)))
        .select(struct("doc", "number").alias("first"), "line")
    )
    return stored(
        candidates.distinct().withColumn("key", fingerprint(col("line"))),
        "suspect-lines",
    )


def _candidate_blocks(candidates: DataFrame) -> DataFrame:
    """Return each `block` whose context (`surroundings`) also occurs in another line.

    Both lines of a pair are split into blocks sized by the square root of the shorter length.
    Blocks before the edit are aligned to the start of the line, and blocks after it to the end.
    """
    line = col("line")
    length = col("length")
    match_length = col("shorter")

    def split_blocks(text: Column) -> Column:
        pattern = format_string("(?s).{1,%d}+", sqrt(match_length).cast("int") + 1)
        return regexp_extract_all(text, pattern, 0)

    def add_context(tail_block: Column, idx: Column) -> Column:
        head_hashes = col("head_hashes")
        tail_hashes = col("tail_hashes")
        context = F.slice(head_hashes, 1, idx), F.slice(
            tail_hashes, idx + 2, size(tail_hashes)
        )
        block = concat(left(col("heads")[idx], length - match_length), tail_block)
        return struct(
            fingerprint(match_length, idx, *context).alias("surroundings"),
            block.alias("block"),
        )

    block_arrays = split_blocks(left(line, match_length)).alias("heads"), split_blocks(
        right(line, match_length)
    ).alias("tails")
    hashes = [
        expr(f"transform({side}s, x -> xxhash64(x)) AS {side}_hashes")
        for side in ("head", "tail")
    ]
    blocks = (
        candidates.withColumn("length", F.length(line))
        .withColumn("shorter", explode(array(length, length - 1)))
        .select("*", pushdown_barrier(*block_arrays))
        .select("*", pushdown_barrier(*hashes))
        .select("key", "first", inline(transform("tails", add_context)))
    )
    with_hash = blocks.withColumn("hash", col("surroundings.high"))
    return stored(
        _filter_duplicate_keys(with_hash, "hash").drop("hash"), "shared-blocks"
    )


def _near_duplicate_lines(blocks: DataFrame) -> DataFrame:
    """Return the `key` of each line that is one edit away from an earlier line.

    Lines that produce the same variant by deleting at the same position are all one edit apart.
    The earliest can therefore represent the group, which avoids an all-pairs join on large groups.
    """
    block, delete_pos = col("block"), col("gap")
    variant_text = when(delete_pos == 0, block).otherwise(
        overlay(block, lit(""), delete_pos, 1)
    )
    variants = blocks.withColumn("gap", explode(sequence(lit(0), F.length(block))))
    variants = variants.withColumn("variant", xxhash64("surroundings", variant_text))
    earliest = variants.groupBy("variant", "surroundings", "gap").agg(
        F.min(struct("first", "block", "surroundings")).alias("other")
    )
    return (
        join_skewed(variants, earliest.select("variant", "other"), "variant")
        .filter("other.first < first AND other.surroundings = surroundings")
        .filter(levenshtein("block", "other.block", MAX_EDITS) >= 0)
        .select("key", lit(True).alias("is_edited"))
        .distinct()
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(keep_indices, lambda idx: lines[idx]), "\n")

    return let(split(text, "\n"), join_remaining)
