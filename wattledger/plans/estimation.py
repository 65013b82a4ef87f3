"""Batch job that estimates prices and finds similar months for free-text what-if requests."""

from pyspark.sql import DataFrame

from wattledger.errors import InputError
from wattledger.operators.history import typical_values
from wattledger.operators.scenarios import (
    summarize_answers,
    parse_requests,
    filter_valid_scenarios,
)
from wattledger.operators.similarity import closest_months
from wattledger.plans.training import Trained
from wattledger.schemas import MEASURES
from wattledger.scratch import materialize
from wattledger.sources.store import Store

SIMILAR_MONTHS = 5


def estimate_scenarios(
    requests: DataFrame,
    trained: Trained,
    store: Store,
    num_months: int = SIMILAR_MONTHS,
) -> DataFrame:
    """Write `estimates`, `matched_months`, `typical_values` and `failed_requests`.

    Returns one summary row per request. Each valid request is matched to its `num_months` most
    similar months. A matched month without a fact row is written with null prices.
    """
    if num_months < 1:
        raise InputError("the number of similar months must be at least 1")
    raw_cols = ["requested_at", "query_text"]
    parsed_df = materialize(
        parse_requests(requests, trained.states, raw_cols), "requests"
    )
    scenarios = filter_valid_scenarios(parsed_df)
    failed_df = parsed_df.filter("NOT is_pass").select(
        "scenario_id", *raw_cols, "reason"
    )
    requested_states_df = scenarios.select("state").distinct()
    outputs = store.write_all(
        {
            "estimates": trained.model.estimate(scenarios),
            "matched_months": closest_months(
                scenarios, trained.history, num_months, carry=MEASURES
            ),
            "typical_values": typical_values(trained.history).join(
                requested_states_df, "state", "left_semi"
            ),
            "failed_requests": failed_df,
        }
    )
    return summarize_answers(
        parsed_df,
        outputs["estimates"],
        outputs["matched_months"],
        outputs["typical_values"],
    )
