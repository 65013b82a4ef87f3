"""Exact near-duplicate detection among embeddings, prefiltered with int8 dot products.

The distinct vectors of a label are hash-partitioned into blocks, and each pair of blocks is a tile.
The first pass shuffles only int8 codes, with a bound on each vector's quantisation error, and finds
the vectors that may have a match in each tile. Only those are shuffled in full precision, and only
their candidate pairs are verified. Tasks emit counts and spanning edges, never the full pair list.

All pairs within a label are screened, so the cost is quadratic in its number of distinct vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.components import connected_components, merge_labels, with_component
from wattledger.llm.tables import (
    pack_input_columns,
    deliver,
    fingerprint,
    stored,
    materialize_with_row_id,
)
from wattledger.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from wattledger.operators.skew import join_skewed

BLOCK_ROWS = 4_096
_STRIP_ROWS = 256
_MAX_INT8_CODE = 127
# Covers all floating-point rounding in the bound and in the exact cosine.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as `codes * scales`, with their L2 quantisation `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(self.codes[rows], self.scales[rows], self.errors[rows])

    def upper_bounds(self, other: "Quantised") -> np.ndarray:
        """Return an upper bound on the true cosine similarity of each pair.

        With u = a + d and v = b + e, u.v = a.b + d.v + a.e, and |a| is at most 1 + |d|.
        """
        # Floats multiply faster than integers, and exactly while the sums fit their mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24
            else np.float64
        )
        bounds = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        bounds *= self.scales[:, None].astype(dtype)
        bounds *= other.scales.astype(dtype)
        bounds += (self.errors[:, None] + _ROUNDING_TOLERANCE).astype(dtype)
        bounds += ((1 + self.errors.max()) * other.errors).astype(dtype)
        return bounds


def quantise(unit_vectors: np.ndarray) -> Quantised:
    """Quantise unit vectors to int8 with a per-vector scale."""
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_INT8_CODE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return Quantised(
        codes, scales[:, 0], np.linalg.norm(unit_vectors - codes * scales, axis=1)
    )


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match rows with the same `label` whose `embedding`s have cosine similarity >= `threshold`.

    Adds `n_links` (the number of other rows matched), `component_id` (the smallest `vec_id` in the
    connected component) and `kept` (whether that id is the row's own).

    A row matches nothing if its label is null, or its vector is null, zero or has a null or
    non-finite element. Vectors of different dimensions never match. Duplicate rows are counted
    separately and match each other. A null id is only used as `component_id` if the component has
    no other id. Input columns are preserved, unless an output column has the same name.
    """
    if not -1 <= threshold <= 1:
        raise InputError("threshold must lie between -1 and 1")
    is_valid = col("label").isNotNull() & is_valid_vector(col("embedding"))
    key = fingerprint(col("label"), col("embedding"), is_valid)
    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy(
            struct("label", size("embedding").alias("length")).alias("group"),
            "embedding",
        )
        .agg(
            F.min(key).alias("key"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize_with_row_id(distinct_vectors, "node", "distinct-vectors")
    matches = _verify_candidates(
        _screen_candidates(_replicate_codes_to_tiles(nodes, block_rows), threshold),
        nodes,
        threshold,
    )
    joined = join_skewed(
        pack_input_columns(vectors, key=key),
        _summarise_components(nodes, matches),
        "key",
        "left",
    )
    component = coalesce("component_id", "row.vec_id")
    return deliver(
        joined,
        n_links=coalesce("n_links", lit(0)),
        component_id=component,
        kept=component.eqNullSafe(col("row.vec_id")),
    )


def _replicate_codes_to_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Quantise each vector and replicate its codes to every `tile` that includes its block."""

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for sub_batch in (batch.filter(dims == dim) for dim in np.unique(dims)):
                quantised = quantise(normalize_rows(as_matrix(sub_batch["embedding"])))
                yield (
                    sub_batch.drop_columns("embedding")
                    .append_column(
                        "codes", pa.array(map(bytes, quantised.codes), pa.binary())
                    )
                    .append_column("scale", pa.array(quantised.scales))
                    .append_column("error", pa.array(quantised.errors))
                )

    groups = nodes.groupBy("group").agg(
        F.min("node").alias("name"), ceil(count("*") / block_rows).alias("blocks")
    )
    encoded = (
        join_skewed(nodes, groups, "group")
        .select("node", "name", "blocks", "embedding")
        .mapInArrow(
            quantise_batches,
            "node long, name long, blocks long, codes binary, scale double, error double",
        )
    )
    block = pmod(xxhash64("node"), col("blocks"))
    other_block = col("other")
    tile = struct(
        "name",
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
    )
    return encoded.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        tile.alias("tile"),
        (block > other_block).alias("is_high"),
        "node",
        "codes",
        "scale",
        "error",
    )


def _candidate_pairs(
    tile: pa.Table, quantised: Quantised, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, later rows it may match) indices. The tile must have its low block first."""
    blocks = tile["tile"][0].as_py()
    n_low_rows = len(tile) - np.count_nonzero(tile["is_high"].to_numpy())
    for row_start in range(0, n_low_rows, _STRIP_ROWS):
        col_start = row_start if blocks["low"] == blocks["high"] else n_low_rows
        chunk = quantised[row_start : min(row_start + _STRIP_ROWS, n_low_rows)]
        is_candidate = np.triu(
            chunk.upper_bounds(quantised[col_start:]) >= threshold,
            row_start - col_start + 1,
        )
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield row_start + row, col_start + np.flatnonzero(is_candidate[row])


def _screen_candidates(tiled_codes: DataFrame, threshold: float) -> DataFrame:
    def screen_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_high")
        codes = np.frombuffer(b"".join(tile["codes"].to_numpy()), np.int8).reshape(
            len(tile), -1
        )
        quantised = Quantised(codes, tile["scale"].to_numpy(), tile["error"].to_numpy())
        is_candidate = np.zeros(len(tile), bool)
        for row, other_rows in _candidate_pairs(tile, quantised, threshold):
            is_candidate[row] = is_candidate[other_rows] = True
        return tile.select(output_schema.names).filter(is_candidate)

    output_schema = tiled_codes.select("tile", "is_high", "node").schema
    return tiled_codes.groupBy("tile").applyInArrow(screen_tile, output_schema)


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each matched `node` per tile, with its match count (`links`) and component `root`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_high")
        unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
        copies = tile["copies"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        roots = tile["node"].to_numpy().copy()
        for row, other_rows in _candidate_pairs(
            tile, quantise(unit_vectors), threshold
        ):
            matched_rows = other_rows[
                unit_vectors[other_rows] @ unit_vectors[row] >= threshold
            ]
            match_counts[row] += copies[matched_rows].sum()
            match_counts[matched_rows] += copies[row]
            merge_labels(roots, np.append(matched_rows, row))
        return pa.table(
            {"node": tile["node"], "links": match_counts, "root": roots}
        ).filter(match_counts > 0)

    candidate_vectors = candidates.join(
        nodes.select("node", "embedding", "copies"), "node"
    )
    matches = candidate_vectors.groupBy("tile").applyInArrow(
        verify_tile, "node long, links long, root long"
    )
    return stored(matches, "tile-links")


def _summarise_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = with_component(nodes.drop("embedding"), components)
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    joined = join_skewed(
        labelled.join(match_counts, "node", "left"), component_ids, "component"
    )
    return joined.select("key", n_links.alias("n_links"), "component_id")
