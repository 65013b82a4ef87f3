"""Deduplicate, score and count streaming what-if scenario requests.

Duplicates can arrive arbitrarily late, so the deduplication state retains every request ID, but
not the payloads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.dates import utc_hour_start
from wattledger.operators.scenarios import parse_requests, filter_valid_scenarios
from wattledger.operators.similarity import closest_months
from wattledger.plans.training import Trained
from wattledger.scratch import held_in_memory, materialize
from wattledger.sources.folders import Folder
from wattledger.sources.store import Store, StoredTable
from wattledger.streaming.runner import StreamRunner


def get_answers_table(store: Store) -> StoredTable:
    """Return the table of each request's pass flag, estimated prices and most similar month."""
    return store.table("answers")


def get_outcomes_table(store: Store) -> StoredTable:
    """Return the table of request counts by UTC hour and outcome."""
    return store.table("request_outcomes", ["hour_start", "outcome"])


def _read_request_stream(
    folder: Folder, states_df: DataFrame, runner: StreamRunner
) -> DataFrame:
    requests_df = runner.read(folder, "scenario_requests")
    return parse_requests(
        requests_df, materialize(states_df, "states"), keep=["requested_at"]
    )


def _score_requests(parsed_df: DataFrame, trained: Trained) -> DataFrame:
    scenarios_df = filter_valid_scenarios(parsed_df)
    best_match_df = closest_months(
        scenarios_df, trained.history, count=1, carry=["all_sectors"]
    ).selectExpr("scenario_id", "date AS best_date", "all_sectors AS best_price")
    return (
        parsed_df.select("scenario_id", "requested_at", "is_pass", "reason")
        .join(trained.model.estimate(scenarios_df), "scenario_id", "left")
        .join(best_match_df, "scenario_id", "left")
    )


def stream_scenario_answers(
    folder: Folder, trained: Trained, runner: StreamRunner
) -> list[StreamingQuery]:
    """Score each new request with a fixed model and append the result to `answers`."""
    answers_table = get_answers_table(runner.store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_in_memory(batch_df) as parsed_df:
            # Force evaluation even on replay: IDs reach the state store only as the batch is read.
            parsed_df.count()
            answers_table.append_once(_score_requests(parsed_df, trained), batch_id)

    return [
        runner.for_each_batch(
            _read_request_stream(folder, trained.states, runner),
            "answers",
            process_batch,
        )
    ]


def stream_request_outcomes(
    folder: Folder, states_df: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert hourly counts into `request_outcomes`. Late requests are counted by event time."""
    counts_df = (
        _read_request_stream(folder, states_df, runner)
        .groupBy(
            utc_hour_start("requested_at").alias("hour_start"),
            coalesce("reason", lit("pass")).alias("outcome"),
        )
        .agg(count("*").alias("requests"))
    )
    return [runner.keep_current(counts_df, get_outcomes_table(runner.store))]
