"""Near-duplicate document grouping with an exact Jaccard similarity self-join on word shingles.

All matches are found with signature trees. A single tree over the corpus would prune nothing, as
its upper bitmaps saturate, so the sets are partitioned into bounded tiles, each searched by a task:

1. Texts with too many unique shingles are pruned, and identical texts are deduplicated to one set.
2. Sets with the same minimum hash share a tile. This connects most near duplicates at linear cost.
3. To find the remaining matches, a set probes every tile where a set from another group shares
   enough of its rarest shingles. Prefix filtering guarantees that no similar pair is missed.

Tasks emit spanning edges or counts, never all pairs. Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.batches import (
    to_list_array,
    to_numpy_arrays,
    map_texts,
    row_hashes,
    sliding_windows,
    word_hashes,
)
from wattledger.llm.components import connected_components, with_component
from wattledger.llm.signature_tree import merge_similar_labels, similar_pairs
from wattledger.llm.tables import (
    WORD,
    pack_input_columns,
    deliver,
    fingerprint,
    id_sort_key,
    join_key,
    stored,
    materialize_with_row_id,
    text_or_empty,
)
from wattledger.operators.skew import join_lookup, join_skewed

# Target tile size, in shingles. Each set adds a fixed overhead, which bounds the sets per tile.
TILE_LOAD = 2**19
_LOAD_PER_SET = 64
# Extend prefixes, and their required overlap, by one per this many shingles to cut chance matches.
_PREFIX_BONUS = 32


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component.

    A text's shingles are its distinct n-grams of `width` words, after ASCII lowercasing; a shorter
    text is one shingle. Two rows match if their sets have Jaccard similarity >= `threshold`.

    A text that is null or has no words matches nothing. Rows are matched by text, so ids may
    repeat, and each row gets a result. A null id is only used as `component_id` if the group has no
    other id. Input columns are preserved, unless an output column has the same name.
    """
    keyed_docs = pack_input_columns(docs, key=fingerprint(text_or_empty()))
    joined = join_skewed(
        keyed_docs, _group_similar_texts(docs, width, threshold), "key"
    )
    component = when(col("size") > 0, col("leader.doc_id")).otherwise(col("row.doc_id"))
    return deliver(joined, n_shingles=col("size"), component_id=component)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` of each group of `near_duplicate_groups`.

    Null ids sort last, and row hashes break ties. Rows without words are kept once per id and text.
    """
    # Deduplicate identical texts, except that rows without words are also keyed by id.
    blank_doc_key = when(~text_or_empty().rlike(WORD), id_sort_key(col("doc_id")))
    sort_key = struct(
        id_sort_key(col("row.doc_id")), xxhash64(col("row").cast("string"))
    )
    keyed_docs = pack_input_columns(
        docs, slot=_text_join_key(fingerprint(text_or_empty()), blank_doc_key)
    )
    deduplicated = keyed_docs.groupBy("slot").agg(min_by("row", sort_key).alias("row"))
    duplicates = _group_similar_texts(docs, width, threshold).filter(
        "leader.key != key"
    )
    duplicate_keys = duplicates.select(
        _text_join_key(col("key"), lit(None)).alias("slot")
    )
    return deliver(deduplicated.join(duplicate_keys, "slot", "left_anti"))


def count_links(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add `n_links`, the number of other rows that each row matches in `near_duplicate_groups`.

    Every match between distinct texts is verified, so the cost is quadratic in the size of a
    near-duplicate group. Computing only the groups avoids that.
    """
    min_similarity = _rational_threshold(width, threshold)
    texts = _distinct_texts(docs, width, min_similarity)
    # Treat tiles as components, so a pair is compared in its initial tile or in exactly one probe.
    tile_columns = dict.fromkeys(("label", "standing"), col("tile"))
    sets = stored(
        _assign_initial_tiles(texts).filter("seat = 0").withColumns(tile_columns),
        "tiles",
    )
    prefixes = _prefix_shingles(
        sets,
        sets.select("node", "size", "tile", "component", "standing"),
        min_similarity,
    )
    probe_groups = _build_probe_groups(
        _find_probe_tiles(prefixes, min_similarity), prefixes, sets
    )

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("size")
        copies = tile["copies"].to_pylist()
        sides = tile["side"].to_numpy()
        counts = [0] * len(tile)
        for a, b in similar_pairs(
            to_numpy_arrays(tile["shingles"]), sides, sides, min_similarity
        ):
            counts[a], counts[b] = counts[a] + copies[b], counts[b] + copies[a]
        return pa.table({"node": tile["node"], "links": counts})

    tiles = probe_groups.union(sets.select(*probe_groups.columns)).groupBy("tile")
    match_counts = tiles.applyInArrow(count_tile_matches, "node long, links long")
    totals = texts.join(
        match_counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    counts_by_key = totals.selectExpr(
        "key", "coalesce(links, 0) + if(size > 0, copies - 1, 0) AS links"
    )
    joined = join_skewed(
        pack_input_columns(docs, key=fingerprint(text_or_empty())), counts_by_key, "key"
    )
    return deliver(joined, n_links=col("links"))


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    shingles = row_hashes(sliding_windows(words, width))
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            hashes = np.sort(shingles[start : stop - width + 1])
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        else:
            sets.append(
                row_hashes(sliding_windows(words[start:stop], max(stop - start, 1)))
            )
    return to_list_array(sets)


def _text_join_key(key: Column, alone: Column) -> Column:
    return join_key(high=key["high"], low=key["low"], alone=alone)


def _rational_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise InputError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _shingle_hashes(text: Column, width: int) -> Column:
    return map_texts(partial(shingle_sets, width=width), text, "array<long>").alias(
        "shingles"
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of this `size` must share with a match."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator}L + {denominator - 1}) DIV {denominator}")


def _group_similar_texts(
    docs: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return each distinct text's `key`, shingle set `size` and group representative (`leader`)."""
    threshold = _rational_threshold(width, min_similarity)
    texts = _distinct_texts(docs, width, threshold)
    tile_results = _search_tiles(_assign_initial_tiles(texts), threshold)
    primary_shingles = when(col("seat") == 0, col("shingles"))
    tile_results = stored(
        tile_results.withColumn("shingles", primary_shingles), "tiles"
    )
    sets = tile_results.filter("seat = 0")
    components = connected_components(_label_edges(tile_results))
    prefixes = _prefix_shingles(sets, _component_members(sets, components), threshold)
    probe_groups = _build_probe_groups(
        _find_probe_tiles(prefixes, threshold), prefixes, sets
    )
    cross_tile_edges = _label_edges(_search_tiles(probe_groups, threshold))
    components = connected_components(cross_tile_edges.union(components))

    sort_key = struct(id_sort_key(col("doc_id")).alias("rank"), "key", "doc_id")
    labelled = with_component(
        texts.select("node", "key", "size", sort_key.alias("own")), components
    )
    representatives = labelled.groupBy("component").agg(F.min("own").alias("leader"))
    grouped = join_skewed(labelled, representatives, "component").select(
        "key", "size", "leader"
    )
    return stored(grouped, "text-groups")


def _find_isolated_texts(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `key` and `size` of texts proven to have too many unique shingles to match.

    Only a fixed range of hashes is checked, covering 1.5 * (1 - `threshold`) of the hash space.
    """
    max_hash = min(int(3 * (1 - threshold) * 2**63), 2**64 - 1) - 2**63
    shingle_owners = (
        texts.select("key.*", _shingle_hashes(col("text"), width))
        .withColumn("size", size("shingles").cast("long"))
        .select("high", "low", "size", explode("shingles").alias("shingle"))
        .filter(col("shingle") <= max_hash)
        .groupBy("shingle")
        .agg(
            *[F.min(name).alias(name) for name in ("high", "low", "size")],
            F.max("high").alias("top"),
        )
    )
    unique_counts = (
        shingle_owners.filter("high = top").groupBy("high", "low", "size").count()
    )
    isolated = unique_counts.filter(
        col("size") - col("count") < _min_overlap(threshold)
    )
    return stored(isolated.select(struct("high", "low").alias("key"), "size"), "loners")


def _distinct_texts(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one `node` per text with its `copies`, min `doc_id`, and `shingles` if `may_link`."""
    texts = docs.select(
        "doc_id",
        fingerprint(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
    )
    candidate_text = when(col("size").isNull(), col("text")).otherwise("")
    deduplicated = (
        texts.groupBy("key")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            first("text").alias("text"),
            count("*").alias("copies"),
        )
        .join(_find_isolated_texts(texts, width, threshold), "key", "left")
        .select(
            "key", "doc_id", "copies", "size", _shingle_hashes(candidate_text, width)
        )
    )
    summary_columns = {
        "size": coalesce("size", size("shingles")),
        "may_link": size("shingles") > 0,
        "lowest": F.slice("shingles", 1, 2),
    }
    return materialize_with_row_id(
        deduplicated.withColumns(summary_columns), "node", "shingle-sets"
    )


def _required_tile_count() -> Column:
    return ceil(F.sum(col("size") + _LOAD_PER_SET) / TILE_LOAD).alias("tiles")


def _assign_initial_tiles(texts: DataFrame) -> DataFrame:
    """Assign each set to a `tile` by its minimum hash, and give it a unique `side`.

    A hot hash is salted across several tiles. Its sets then get a second assignment (`seat`) by
    their next hash, which is salted differently and so reconnects the split group.
    """
    sets = texts.filter("may_link").withColumns(
        dict.fromkeys(("component", "side"), col("node"))
    )
    n_tiles = sets.agg(_required_tile_count()).first().tiles or 1
    assignments = sets.select("*", posexplode("lowest").alias("seat", "hash"))
    hot_hashes = stored(
        assignments.groupBy("hash").agg(_required_tile_count()).filter("tiles > 1"),
        "crowded-hashes",
    )
    salt = pmod(xxhash64("hash", "node"), col("tiles"))
    return (
        join_lookup(assignments, hot_hashes, "hash", "left")
        .filter("seat = 0 OR tiles > 1")
        .withColumn("tile", pmod(xxhash64("hash", salt), lit(n_tiles)))
        .select(
            "tile", "seat", "side", "component", "node", "size", "copies", "shingles"
        )
    )


def _search_tiles(tiled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's `label`: the smallest `component` that it is connected to within its tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
        components = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        labels = merge_similar_labels(
            to_numpy_arrays(tile["shingles"]), components, sides, threshold
        )
        return tile.append_column("label", pa.array(labels))

    labelled = tiled_sets.withColumn("label", col("component"))
    return tiled_sets.groupBy("tile").applyInArrow(
        search_tile, labelled.schema.simpleString()
    )


def _label_edges(tile_results: DataFrame) -> DataFrame:
    return tile_results.selectExpr("component AS a", "label AS b")


def _component_members(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each set's `tile`, `component` and `standing`, a key ranking components by size."""
    members = with_component(sets.select("node", "size", "tile"), components)
    with_counts = join_skewed(
        members, members.groupBy("component").count(), "component"
    )
    return with_counts.select(
        *members.columns, struct("count", "component").alias("standing")
    )


def _min_prefix_matches(threshold: Fraction) -> Column:
    return floor(_min_overlap(threshold) / _PREFIX_BONUS) + 1


def _prefix_shingles(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix (rarest) shingles that also occur under another label.

    Shingles under a single label are treated as the rarest, so they are not joined back. Near
    duplicates are already co-located, so map-side aggregation does most of the counting.
    """
    shingle = explode("shingles").alias("shingle")
    shared_shingles = (
        sets.select("label", shingle)
        .groupBy("shingle")
        .agg(
            count("*").alias("sets"), (F.min("label") < F.max("label")).alias("shared")
        )
        .filter("shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("sets"), "shingle")
    suffix_length = _min_overlap(threshold) - floor(col("size") / _PREFIX_BONUS) - 1
    prefixes = (
        join_skewed(sets.select("node", shingle), shared_shingles, "shingle")
        .withColumn("place", row_number().over(frequency_window))
        .join(members, "node")
        .filter(col("place") > suffix_length)
    )
    return stored(prefixes.select("shingle", *members.columns), "prefixes")


def _find_probe_tiles(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the other tiles that each set must probe. Smaller components probe larger ones."""
    inverted_index = prefixes.groupBy("shingle", col("tile").alias("host")).agg(
        F.max("standing").alias("offered")
    )
    max_ranks = prefixes.groupBy("shingle").agg(F.max("standing").alias("best"))
    probe_shingles = (
        join_skewed(prefixes, max_ranks, "shingle")
        .filter("standing < best")
        .withColumn("chances", count("*").over(Window.partitionBy("node")))
        .filter(col("chances") >= _min_prefix_matches(threshold))
    )
    probes = (
        join_skewed(probe_shingles, inverted_index, "shingle")
        .filter("standing < offered AND host != tile")
        .groupBy("node", "size", "component", col("host").alias("tile"))
        .count()
        .filter(col("count") >= _min_prefix_matches(threshold))
    )
    return stored(probes.drop("count"), "visits")


def _build_probe_groups(
    probes: DataFrame, prefixes: DataFrame, sets: DataFrame
) -> DataFrame:
    """Group each tile's own sets (`side` 0) with the sets that probe it (`side` 1).

    A tile with many probes is salted, and its own sets are replicated for each salt value.
    """
    salt_counts = probes.groupBy("tile").agg(_required_tile_count())

    def assign_salted_tiles(df: DataFrame, salt: Column, side: int) -> DataFrame:
        salted = join_skewed(df, salt_counts, "tile").withColumn("lane", salt)
        tile = xxhash64("tile", "lane").alias("tile")
        return salted.select(tile, "node", "size", "component", lit(side).alias("side"))

    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    node_salt = pmod(xxhash64("node"), col("tiles"))
    build_side = assign_salted_tiles(
        prefixes.select(*probes.columns).distinct(), all_salts, 0
    )
    both_sides = build_side.union(assign_salted_tiles(probes, node_salt, 1))
    return both_sides.join(sets.select("node", "copies", "shingles"), "node")
