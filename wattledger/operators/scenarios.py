"""Parse free-text what-if requests into scenarios and summarize their results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    upper,
    when,
)

from wattledger.functions.numbers import parse_decimal_array, finite_or_null
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.skew import deduplicate, join_lookup
from wattledger.schemas import FEATURES, TARGETS

SCENARIO_COLUMNS = ("scenario_id", *FEATURES, "state")


def _tokenize(text: Column) -> Column:
    """Split on commas if there are any, ignoring whitespace; otherwise split on whitespace."""
    comma_tokens = split(regexp_replace(text, r"\p{IsWhite_Space}+", ""), ",")
    whitespace_tokens = regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)
    return when(text.contains(","), comma_tokens).otherwise(whitespace_tokens)


def parse_requests(
    requests: DataFrame, states: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `scenario_id` with `is_pass`, `reason`, the eight features and `state`.

    `query_text` must contain the MWh of the seven fuels, the population and one of the distinct
    `states` (case-insensitive). Otherwise `reason` is the first of 'token_count', 'bad_number' and
    'unknown_state' that applies, and the parsed values are null. Columns in `keep` are passed
    through. Supports both batch and streaming DataFrames.
    """
    has_valid_token_count = size("tokens") == len(FEATURES) + 1
    features = {
        name: finite_or_null(f"numbers[{index}]") for index, name in enumerate(FEATURES)
    }
    # Parse before deduplicating, so long query text is shuffled only if it is listed in `keep`.
    parsed_df = (
        requests.withColumn("tokens", _tokenize(coalesce("query_text", lit(""))))
        .withColumn("tokens", when(has_valid_token_count, col("tokens")))
        .withColumn("numbers", parse_decimal_array(F.slice("tokens", 1, len(FEATURES))))
        .withColumns({**features, "state": upper(get("tokens", len(FEATURES)))})
        .select(*SCENARIO_COLUMNS, *keep)
    )
    reason = (
        when(isnull("state"), "token_count")
        .when(expr(" OR ".join(f"{name} IS NULL" for name in FEATURES)), "bad_number")
        .when(isnull("is_known"), "unknown_state")
    )
    value_exprs = [
        f"if(reason IS NULL, {name}, null) AS {name}" for name in (*FEATURES, "state")
    ]
    known_states_df = states.selectExpr("state", "true AS is_known")
    return (
        join_lookup(
            deduplicate(parsed_df, "scenario_id"), known_states_df, "state", "left"
        )
        .withColumn("reason", reason)
        .selectExpr(
            "scenario_id", *keep, "reason IS NULL AS is_pass", "reason", *value_exprs
        )
    )


def filter_valid_scenarios(parsed_df: DataFrame) -> DataFrame:
    """Return the scenario columns of requests that passed validation."""
    return parsed_df.filter("is_pass").select(*SCENARIO_COLUMNS)


def scenario_history_gap(estimates: DataFrame, matched_months: DataFrame) -> DataFrame:
    """Compare each estimated price with the positive prices in the scenario's matched months."""
    aggregations = {
        "priced_matches": "count",
        "history_mean": "avg",
        "history_min": "min",
        "history_max": "max",
    }
    history_stats_df = matched_months.groupBy("scenario_id").agg(
        *[
            expr(f"{agg_func}(if({target} > 0, {target}, null)) AS {agg_func}_{target}")
            for target in TARGETS
            for agg_func in aggregations.values()
        ]
    )
    templates = {name: f"{agg_func}_{{}}" for name, agg_func in aggregations.items()}
    return (
        estimates.join(history_stats_df, "scenario_id", "left")
        .select(
            "scenario_id",
            unpivot_column_groups("target", TARGETS, predicted="{}", **templates),
        )
        .withColumn("priced_matches", expr("int(coalesce(priced_matches, 0))"))
        .withColumn("ratio", try_divide("predicted", "history_mean"))
    )


def summarize_answers(
    parsed_df: DataFrame,
    estimates: DataFrame,
    matched_months: DataFrame,
    typical_values: DataFrame,
) -> DataFrame:
    """Return one summary row per request.

    Each row has the validation result, estimated prices, matched dates and the state's typical
    fossil generation and population. `matched_months` must include months that have no fact row.
    """
    dates = sort_array(collect_list(struct("match_rank", "date")))["date"]
    matches_df = matched_months.groupBy("scenario_id").agg(
        array_join(dates.cast("array<string>"), ",").alias("match_dates"),
        count("all_sectors").cast("int").alias("priced_matches"),
    )
    state_means_df = typical_values.groupBy("state").agg(
        *[
            expr(f"max(if(feature = '{name}', mean_value, null)) AS typical_{name}")
            for name in ("fossil", "population")
        ]
    )
    status_df = parsed_df.select("scenario_id", "is_pass", "reason", "state")
    return (
        join_lookup(status_df, state_means_df, "state", "left")
        .join(estimates.drop("state"), "scenario_id", "left")
        .join(matches_df, "scenario_id", "left")
        .select(
            *status_df.columns,
            *TARGETS,
            *matches_df.columns[1:],
            *state_means_df.columns[1:],
        )
    )
