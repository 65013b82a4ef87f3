"""Corpus resampling to meet target word counts per source or any other grouping.

Documents with the same values in all grouping columns form a cell (stratum) with one sampling rate,
fitted by entropy balancing. A rate of 2.3 means two copies of each document, plus a third for a
random sample covering 0.3 of the cell's words. Each cell is thus within half a document of its
target. The plan is just one rate and one hash cutoff per cell, so no text is ever shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.llm.entropy_balancing import fit_sampling_rate
from wattledger.llm.tables import (
    pack_input_columns,
    deliver,
    stored,
    text_or_empty,
    word_count,
)
from wattledger.operators.ordering import with_running_total

# Enforced upper bound on the size of everything this module collects or broadcasts.
MAX_CELLS = 500_000
_GROUPS = pa.schema({"column": pa.int32(), "value": pa.string(), "group": pa.int32()})

GroupAmounts = Mapping[str | None, float]


@dataclass(frozen=True)
class CorpusStats:
    """Word counts (`size`) for the `documents` and `cells` of a corpus, without the text."""

    columns: tuple[str, ...]
    seed: int
    documents: DataFrame
    cells: DataFrame

    def sizes(self, column: str) -> dict[str | None, int]:
        """Return the word count per value of a grouping column, in code point order, null last."""
        value = col("cell")[self.columns.index(column)]
        rows = self.cells.groupBy(value).agg(F.sum("size")).collect()
        return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


@dataclass(frozen=True)
class SamplingPlan:
    """The sampling `rate` and hash `cutoff` of each cell.

    A document gets one extra copy if its sampling hash (`ticket`) is at or below the cutoff.
    """

    inventory: CorpusStats
    cells: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `cell`, `size`, `rate` and `copies` for each document in `inventory`."""
        with_copies = self._drawn(self.inventory.documents)
        return with_copies.select("doc_id", "cell", "size", "rate", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit the planned number of unchanged copies of each row; drop rows in unknown cells."""
        sampling_cols = _sampling_columns(self.inventory.columns, self.inventory.seed)
        repeats = explode(array_repeat(lit(0), col("copies")))
        return deliver(
            self._drawn(pack_input_columns(docs, **sampling_cols)).withColumn(
                "copy", repeats
            )
        )

    def _drawn(self, rows: DataFrame) -> DataFrame:
        has_extra_copy = coalesce(col("ticket") <= col("cutoff"), lit(False))
        copies = floor("rate").cast("int") + has_extra_copy.cast("int")
        return rows.join(broadcast(self.cells), "cell").withColumn("copies", copies)


def compute_corpus_stats(
    docs: DataFrame, columns: Sequence[str] = ("source",), seed: int = 0
) -> CorpusStats:
    """Count words per document and cell. Grouping `columns` are cast to string; null is a group.

    A null text has size 0. Every row is counted; rows with the same `doc_id` and `text` get the
    same sampling hash, even if the id is null. Other columns are ignored.
    """
    sampling_cols = [
        value.alias(name) for name, value in _sampling_columns(columns, seed).items()
    ]
    documents = stored(
        docs.select(
            "doc_id", *sampling_cols, word_count(text_or_empty()).alias("size")
        ),
        "sizes",
    )
    cells = stored(documents.groupBy("cell").agg(F.sum("size").alias("size")), "cells")
    if cells.count() > MAX_CELLS:
        raise InputError(
            f"{', '.join(columns)} form more than {MAX_CELLS} groups; coarsen them"
        )
    return CorpusStats(tuple(columns), seed, documents, cells)


def capped_targets(
    sizes: GroupAmounts, weights: GroupAmounts, total: float, max_copies: int = 3
) -> GroupAmounts:
    """Allocate `total` by weight, capping each group at `max_copies` times its size.

    Any excess is redistributed among the remaining groups.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_groups = [name for name in sizes if weights.get(name, 0) > 0]
    remaining_weight = sum(weights[name] for name in weighted_groups)
    for name in sorted(weighted_groups, key=lambda name: sizes[name] / weights[name]):
        targets[name] = float(
            min(max_copies * sizes[name], total * weights[name] / remaining_weight)
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


def plan_mix(
    stats: CorpusStats, targets: Mapping[str, GroupAmounts], max_copies: int = 3
) -> SamplingPlan:
    """Build a sampling plan that meets all `targets`: word counts by grouping column and value.

    Values without a target are unconstrained, and a target of 0 drops the value's documents. The
    same rows and seed give the same plan regardless of partitioning. Raises if the targets cannot
    all be met.
    """
    if max_copies < 1 or any(
        not words >= 0 for amounts in targets.values() for words in amounts.values()
    ):
        raise InputError("max_copies must be at least 1, and no target may be negative")
    cells, totals = _constrained_cells(stats, targets)
    fitted_rate = fit_sampling_rate(cells.filter("NOT dropped"), totals, max_copies)
    rate = when(col("dropped"), 0.0).otherwise(F.round(fitted_rate, 12))
    cell_rates = cells.select(
        "cell", rate.alias("rate"), (rate % 1 * col("size")).alias("extra")
    )
    sizes_by_hash = stats.documents.groupBy("cell", "ticket").agg(
        F.sum("size").alias("size")
    )
    has_extra_copy = col("drawn") - col("size") / 2 < col("extra")
    cutoffs = (
        with_running_total(sizes_by_hash, ["cell"], ["ticket"], "size", "drawn")
        .join(broadcast(cell_rates), "cell")
        .groupBy("cell", "rate")
        .agg(F.max(when(has_extra_copy, col("ticket"))).alias("cutoff"))
    )
    return SamplingPlan(stats, stored(cutoffs, "mix"))


def _sampling_columns(columns: Sequence[str], seed: int) -> dict[str, Column]:
    return {
        "cell": array(*[col(name).cast("string") for name in columns]),
        "ticket": xxhash64(lit(seed), "doc_id", text_or_empty()),
    }


def _constrained_cells(
    stats: CorpusStats, targets: Mapping[str, GroupAmounts]
) -> tuple[DataFrame, np.ndarray]:
    """Return the cells with their constraint `groups` and `dropped` flag, and the group targets."""
    group_rows, totals = [], []
    for name, amounts in targets.items():
        for value, words in amounts.items():
            group_id = len(totals) if words else -1
            group_rows.append(
                {"column": stats.columns.index(name), "value": value, "group": group_id}
            )
            totals += [words] if words else []
    groups = stats.cells.sparkSession.createDataFrame(
        pa.Table.from_pylist(group_rows, _GROUPS)
    )
    # A struct key makes the join null-safe, because null fields compare equal.
    join_key = struct("column", "value").alias("member")
    cells = (
        stats.cells.select("cell", "size", posexplode("cell").alias("column", "value"))
        .select("cell", "size", join_key)
        .join(broadcast(groups.select(join_key, "group")), "member", "left")
        .groupBy("cell", "size")
        .agg(sort_array(collect_list("group")).alias("groups"))
        .withColumn("dropped", array_contains("groups", -1))
    )
    return stored(cells, "constraints"), np.array(totals, float)
