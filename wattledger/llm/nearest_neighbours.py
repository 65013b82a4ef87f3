"""Approximate maximum inner product search with calibrated recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. Adjacent
leaves form shards of bounded size; a large leaf spans several. Each query ranks the leaves in
best-bin-first order and is routed only to the shards of those it probes. The number of probes is
calibrated to reach the target recall on sample queries, against brute-force ground truth.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.batches import to_numpy_arrays, lengths_to_offsets, share
from wattledger.llm.kmeans_tree import Node, fit_tree
from wattledger.llm.tables import stored
from wattledger.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from wattledger.operators.ordering import top_n_per_group
from wattledger.operators.skew import shard_hot_keys

# Vector components per task. Applies separately to the index and to the queries.
SHARD_VALUES = 2**20
# Maximum number of vector components in the tree's training sample.
SAMPLE_VALUES = 2**23
_SCORES_AT_ONCE = 2**21
_QUERIES_AT_ONCE = 256
_STOPS = pa.map_(pa.int64(), pa.list_(pa.int32()))


@dataclass(frozen=True)
class ShardLayout:
    """Maps tree leaves to shards. `starts` holds each leaf's offset in the leaf-ordered vectors."""

    tree: Node
    starts: list[int]
    shard_rows: int

    def itinerary(
        self, unit_query: np.ndarray, num_probes: int, rows: int
    ) -> dict[int, list[int]]:
        """Return the top `num_probes` leaves by shard, adding more to cover `rows` vectors."""
        leaves_by_shard = defaultdict(list)
        starts = self.starts
        shard_rows = self.shard_rows
        for leaf in self.tree.best_bins(unit_query):
            start, end = starts[leaf], starts[leaf + 1]
            for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
                leaves_by_shard[shard].append(leaf)
            num_probes = num_probes - 1
            rows = rows - (end - start)
            if num_probes <= 0 and rows <= 0:
                break
        return leaves_by_shard


@dataclass(frozen=True)
class Index:
    """A materialized index of `vectors`, each with its `leaf` and its shard id in `part`."""

    layout: ShardLayout
    vectors: DataFrame

    @property
    def leaves(self) -> int:
        """The number of leaves. Probing all of them gives an exact search."""
        return len(self.layout.starts) - 1

    def search(self, queries: DataFrame, count: int, num_probes: int) -> DataFrame:
        """Return the top `count` matches per query: `query_id`, `rank`, `vec_id`, exact `score`.

        Queries are filtered and deduplicated like the indexed rows. A query never matches its own
        id, and ties go to the smaller id. Fewer than `count` matches are returned only if the index
        has no more.
        """
        probes = stored(
            self._probes(self._comparable(queries), num_probes, count + 1), "probes"
        )
        sharded = shard_hot_keys(
            probes, self.vectors, "part", "vec_id", self.layout.shard_rows
        )
        probe_groups, vector_groups = (df.groupBy("part", "shard") for df in sharded)
        matches = probe_groups.cogroup(vector_groups).applyInArrow(
            lambda probes, vectors: _scan_leaves(probes, vectors, count),
            "query_id long, vec_id array<long>, score array<double>",
        )
        pairs = matches.select("query_id", inline(arrays_zip("vec_id", "score")))
        top_k = top_n_per_group(pairs, ["query_id"], [desc("score"), "vec_id"], count)
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def calibrate(
        self, queries: DataFrame, count: int, recall: float, trials: int = 400
    ) -> int:
        """Return the fewest leaf probes that reach `recall` on up to `trials` sampled queries.

        Mean recall must exceed the target by two standard errors so that it generalizes to the
        remaining queries.
        """
        sample = stored(_sample(self._comparable(queries), trials), "trial-queries")
        ground_truth = self.search(sample, count, self.leaves).select(
            "query_id", "vec_id"
        )
        neighbours = self.vectors.join(broadcast(ground_truth), "vec_id").groupBy(
            "query_id"
        )
        true_leaves = dict(neighbours.agg(collect_list("leaf")).collect())
        recalls = []
        for query in sample.filter(col("vec_id").isin(list(true_leaves))).collect():
            (unit_query,) = normalize_rows(np.array([query.embedding]))
            ranks = np.argsort(list(self.layout.tree.best_bins(unit_query)))
            hits = np.bincount(
                ranks[true_leaves[query.vec_id]], minlength=self.leaves
            ).cumsum()
            recalls.append(hits / hits[-1])
        if not recalls:
            return self.leaves
        lower_bound = (
            np.mean(recalls, axis=0) - 2 * np.std(recalls, axis=0) / len(recalls) ** 0.5
        )
        return int(np.argmax(lower_bound >= recall)) + 1

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _filter_valid_vectors(queries), self.layout.tree.centres.shape[1]
        )

    def _probes(self, queries: DataFrame, num_probes: int, min_rows: int) -> DataFrame:
        """Return one row per query and probed shard (`part`), with the `leaves` to scan there."""
        layout = share(queries.sparkSession, self.layout)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _QUERIES_AT_ONCE):
                    chunk = batch.slice(offset, _QUERIES_AT_ONCE)
                    unit_queries = normalize_rows(as_matrix(chunk["embedding"]))
                    routes = [
                        layout.value.itinerary(q, num_probes, min_rows)
                        for q in unit_queries
                    ]
                    yield chunk.append_column("stops", pa.array(routes, _STOPS))

        schema = queries.withColumn(
            "stops", lit(None).cast("map<long, array<int>>")
        ).schema
        return queries.mapInArrow(route_queries, schema).select(
            "vec_id", "embedding", explode("stops").alias("part", "leaves")
        )


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_rows: int = 128,
    sample_rows: int = 100_000,
) -> Index:
    """Index the `embedding` of every `vec_id`, fitting the tree on at most `sample_rows` rows.

    A row is dropped if its id is null, or its vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids keep the greatest vector.
    Other columns are ignored, and an empty table gives an index that returns no matches.
    """
    if branching < 2 or min(leaf_rows, sample_rows) < 1:
        raise InputError(
            "branching must be at least 2, and leaf_rows and sample_rows at least 1"
        )
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    dim = most_common.length if most_common else 1
    deduped = _deduplicate_by_id(_filter_valid_vectors(vectors), dim)
    sample_size = min(sample_rows, max(SAMPLE_VALUES // dim, 1))
    # Downsample by hash first so that each task does not send a full-size sample.
    stride = max(most_common["count"] // (2 * sample_size), 1) if most_common else 1
    sample = _sample(
        deduped.filter(F.hash("vec_id") % stride == 0), sample_size
    ).toArrow()["embedding"]
    matrix = as_matrix(sample) if len(sample) else np.zeros((1, dim))
    tree = fit_tree(matrix, branching, leaf_rows)
    shared_tree = share(vectors.sparkSession, tree)

    @arrow_udf("int")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(shared_tree.value.leaves_of(as_matrix(embeddings)))

    indexed = stored(deduped.withColumn("leaf", assign_leaves("embedding")), "index")
    sizes = np.zeros(len(list(tree.best_bins(np.zeros(dim)))), np.int64)
    for leaf, size in indexed.groupBy("leaf").count().collect():
        sizes[leaf] = size
    layout = ShardLayout(
        tree, lengths_to_offsets(sizes).tolist(), max(SHARD_VALUES // dim, 1)
    )
    extents = pa.table(
        {"leaf": np.arange(len(sizes)), "start": layout.starts[:-1], "size": sizes}
    )
    position = col("start") + pmod(xxhash64("vec_id"), col("size"))
    joined = indexed.join(
        broadcast(vectors.sparkSession.createDataFrame(extents)), "leaf"
    )
    shard_id = floor(position / layout.shard_rows).alias("part")
    return Index(layout, joined.select(*indexed.columns, shard_id))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, recall: float = 0.95
) -> DataFrame:
    """Build an index, calibrate it for `recall`, and search it. See `build_index` and `Index`."""
    if count < 1 or not 0 < recall <= 1:
        raise InputError("count must be at least 1, and recall above 0 and at most 1")
    index = build_index(vectors)
    return index.search(queries, count, index.calibrate(queries, count, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))


def _deduplicate_by_id(rows: DataFrame, length: int) -> DataFrame:
    filtered = rows.filter(F.size("embedding") == length)
    return filtered.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample(rows: DataFrame, size: int) -> DataFrame:
    return rows.orderBy(xxhash64("vec_id"), "vec_id").limit(size)


def _scan_leaves(probes: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """Return each query's top `count` matches from the leaves it probes in one shard."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(probes) and len(vectors):
        vectors = vectors.sort_by("leaf")
        ids = vectors["vec_id"].to_numpy()
        leaves = vectors["leaf"].to_numpy()
        matrix = as_matrix(vectors["embedding"])
        step = max(_SCORES_AT_ONCE // len(vectors), 1)
        max_norm = np.linalg.norm(matrix, axis=1).max()
        for chunk in (
            probes.slice(offset, step) for offset in range(0, len(probes), step)
        ):
            queries = as_matrix(chunk["embedding"])
            scores = _score_probed_leaves(
                queries, to_numpy_arrays(chunk["leaves"]), matrix, leaves
            )
            for query_id, query, query_scores in zip(
                chunk["vec_id"].to_pylist(), queries, scores
            ):
                query_scores[ids == query_id] = -np.inf
                candidates = _top_k_with_ties(
                    query_scores, count, 1e-12 * max_norm * np.linalg.norm(query)
                )
                # Rescore row by row so that equal vectors get equal scores regardless of position.
                exact_scores = (matrix[candidates] * query).sum(axis=1)
                top_k = np.lexsort((ids[candidates], -exact_scores))[:count]
                for name, value in zip(
                    results, (query_id, ids[candidates][top_k], exact_scores[top_k])
                ):
                    results[name].append(value)
    types = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())
    return pa.table(results, pa.schema(zip(results, types)))


def _score_probed_leaves(
    queries: np.ndarray,
    probes: list[np.ndarray],
    matrix: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute query-by-vector scores with one matrix product per leaf; unprobed pairs get -inf."""
    scores = np.full((len(queries), len(matrix)), -np.inf)
    probed_leaves = np.concatenate(probes)
    query_indices = np.repeat(np.arange(len(queries)), list(map(len, probes)))[
        np.argsort(probed_leaves)
    ]
    leaf_ids, counts = np.unique(probed_leaves, return_counts=True)
    extents = np.searchsorted(leaves, leaf_ids), np.searchsorted(
        leaves, leaf_ids, "right"
    )
    for rows, start, end in zip(np.split(query_indices, counts.cumsum()), *extents):
        scores[rows, start:end] = queries[rows] @ matrix[start:end].T
    return scores


def _top_k_with_ties(scores: np.ndarray, count: int, tolerance: float) -> np.ndarray:
    """Return the indices of the top `count` scores, including ties within `tolerance`."""
    indices = np.flatnonzero(scores > -np.inf)
    if len(indices) <= count:
        return indices
    return indices[
        scores[indices] >= np.partition(scores[indices], -count)[-count] - tolerance
    ]
