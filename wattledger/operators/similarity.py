"""Find the historical months most similar to each scenario within its state.

A join on state would shuffle and sort one row per scenario and month. Instead, scenarios and months
are cogrouped by state, and each task compares them as matrices and emits only the top matches.
A state has at most twelve months per year and its scenarios are sharded, so group size stays
bounded even if the requests are heavily skewed towards one state.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from wattledger.functions import month_matching
from wattledger.operators.skew import shard_hot_keys
from wattledger.schemas import FEATURES, FUELS, STATE_MONTH

SHARD_ROWS = 20_000
# Scenarios per kernel call; their scores against all months should fit in the CPU cache.
_BLOCK_ROWS = 512

Kernel = Callable[[np.ndarray, np.ndarray], month_matching.Matches]


def as_matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Convert `rows` to a float64 matrix with one column per feature."""
    return np.column_stack([rows[name].to_numpy() for name in features]).astype(
        float, copy=False
    )


def _search_similar_months(
    scenarios: DataFrame,
    history: DataFrame,
    kernel: Kernel,
    carry: Sequence[str],
    score: str = "r",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return `scenario_id`, `match_rank`, `state`, `date`, score and `carry` columns per match."""
    required_cols = dict.fromkeys([*STATE_MONTH, *features, *carry])
    history = history.fillna(0.0, list(FUELS)).select(*required_cols)
    output_fields = [
        scenarios.schema["scenario_id"],
        StructField("match_rank", IntegerType()),
        *[history.schema[name] for name in STATE_MONTH],
        StructField(score, DoubleType()),
        *[history.schema[name] for name in carry],
    ]
    arrow_schema = to_arrow_schema(StructType(output_fields))

    def match_shard(shard_scenarios: pa.Table, months: pa.Table) -> pa.Table:
        if not shard_scenarios.num_rows or not months.num_rows:
            return arrow_schema.empty_table()
        months = months.sort_by("date")
        queries = as_matrix(shard_scenarios, features)
        candidates = as_matrix(months, features)
        block_starts = range(0, len(queries), _BLOCK_ROWS)
        results = [
            kernel(queries[start : start + _BLOCK_ROWS], candidates)
            for start in block_starts
        ]
        indices, scores = (
            np.concatenate(arrays) for arrays in zip(*results, strict=True)
        )
        matches = months.select([*STATE_MONTH, *carry]).take(indices.ravel())
        matches_per_scenario = indices.shape[1]
        columns = [
            np.repeat(shard_scenarios["scenario_id"].to_numpy(), matches_per_scenario),
            np.tile(
                np.arange(1, matches_per_scenario + 1, dtype=np.int32), len(queries)
            ),
            *[matches[name] for name in STATE_MONTH],
            pa.array(scores.ravel(), mask=np.isnan(scores.ravel())),
            *[matches[name] for name in carry],
        ]
        return pa.Table.from_arrays(columns, schema=arrow_schema)

    sharded_scenarios, sharded_history = shard_hot_keys(
        scenarios.select("scenario_id", "state", *features),
        history,
        key="state",
        salt="scenario_id",
        shard_rows=SHARD_ROWS,
    )
    cogrouped = sharded_scenarios.groupBy("state", "shard").cogroup(
        sharded_history.groupBy("state", "shard")
    )
    return cogrouped.applyInArrow(match_shard, StructType(output_fields))


def closest_months(
    scenarios: DataFrame, history: DataFrame, count: int = 5, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` months most similar to each scenario in generation and population.

    Both sides are converted to z-scores using the state's history, and `r` is the Pearson
    correlation across the eight scores. An undefined `r` ranks last; ties go to the earlier month.

    `history` is the panel, optionally with extra columns. Columns in `carry` are passed through to
    each match, avoiding a join in which frequently matched months would be hot keys. `scenarios`
    is scanned more than once, so pass a materialized table.
    """
    return _search_similar_months(
        scenarios, history, partial(month_matching.most_alike, count=count), carry
    )


def closest_months_approx(
    scenarios: DataFrame, history: DataFrame, count: int = 5, carry: Sequence[str] = ()
) -> DataFrame:
    """Approximate `closest_months` with a cheaper single-precision scan.

    Every `r` returned is exact, and within about 1e-6 of the exact search's at the same rank.
    """
    kernel = partial(month_matching.nearly_most_alike, count=count)
    return _search_similar_months(scenarios, history, kernel, carry)


def closest_months_prefiltered(
    scenarios: DataFrame,
    history: DataFrame,
    count: int = 5,
    carry: Sequence[str] = (),
    pool: int = 10,
) -> DataFrame:
    """Run `closest_months` with the `pool` months nearest in population as a scenario's history."""
    kernel = partial(month_matching.most_alike_in_pool, count=count, pool=pool)
    return _search_similar_months(scenarios, history, kernel, carry)


def nearest_population_months(
    scenarios: DataFrame, panel: DataFrame, count: int = 10
) -> DataFrame:
    """Return the months nearest in population to each scenario; ties go to the earlier month."""
    kernel = partial(month_matching.nearest_in_population, count=count)
    nearest_df = _search_similar_months(
        scenarios, panel, kernel, ["population"], "distance", ["population"]
    )
    return nearest_df.select(
        "scenario_id", "match_rank", *STATE_MONTH, "population", "distance"
    )
