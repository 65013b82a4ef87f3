"""Tune the number of nearest-neighbour months using the price error on held-out months."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import least, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.errors import InputError
from wattledger.functions import month_matching
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.operators.similarity import as_matrix
from wattledger.schemas import FEATURES, MEASURES, STATE_MONTH, TARGETS

MATCH_COUNTS = range(1, 21)
_STATE_ERRORS_SCHEMA = pa.schema(
    {
        "match_count": pa.int32(),
        "scenarios": pa.int64(),
        **dict.fromkeys(TARGETS, pa.float64()),
    }
)


def match_count_errors(
    split_df: DataFrame, k_values: Iterable[int] = MATCH_COUNTS
) -> DataFrame:
    """Compute the `rmse` of the k-nearest-neighbour mean price per `match_count` (k) and target.

    Each test row from `assign_train_test_folds` is matched to its state's k nearest training rows
    as in `closest_months`, or to all of them if there are fewer than k. Rows with a zero-filled
    price and states without training rows are excluded. `is_best` flags each target's lowest RMSE,
    rounded to nine decimals, with ties going to the smaller k.

    Each state has at most twelve rows per year. One search for the largest k is reused for every k,
    and each task emits only the per-state sums of squared errors.
    """
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1:
        raise InputError(
            "give at least one number of similar months to try, each 1 or more"
        )

    def sum_squared_errors(months: pa.Table) -> pa.Table:
        months = months.sort_by("date")
        is_test = months["is_test"].to_numpy()
        if is_test.all() or not is_test.any():
            return _STATE_ERRORS_SCHEMA.empty_table()
        features = as_matrix(months, FEATURES)
        prices = as_matrix(months, TARGETS)
        neighbours, _ = month_matching.most_alike(
            features[is_test], features[~is_test], k_values[-1]
        )
        capped_k = np.minimum(k_values, neighbours.shape[1])
        estimates = (
            prices[~is_test][neighbours].cumsum(axis=1)[:, capped_k - 1]
            / capped_k[:, np.newaxis]
        )
        sse = np.square(estimates - prices[is_test][:, np.newaxis]).sum(axis=0)
        return pa.table(
            [k_values, np.full(len(k_values), is_test.sum()), *sse.T],
            _STATE_ERRORS_SCHEMA,
        )

    valid_df = fill_missing_with_zero(split_df).where(least(*TARGETS) > 0)
    by_state = valid_df.select(*STATE_MONTH, "is_test", *MEASURES).groupBy("state")
    pooled_metrics = unpivot_column_groups(
        "target",
        TARGETS,
        test_rows="sum(scenarios)",
        rmse="sqrt(sum({}) / sum(scenarios))",
    )
    rank_window = Window.partitionBy("target").orderBy(
        F.round("rmse", 9), "match_count"
    )
    return (
        by_state.applyInArrow(
            sum_squared_errors, from_arrow_schema(_STATE_ERRORS_SCHEMA)
        )
        .groupBy("match_count")
        .agg(pooled_metrics)
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
