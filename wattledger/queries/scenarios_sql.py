"""DuckDB SQL for the scenario queries that need no model, using brute-force similarity search."""

from wattledger.queries.panel_sql import (
    FILLED_PANEL,
    POPULATION_PANEL,
    STATE_MONTH_FACTS,
)
from wattledger.queries.sql_text import expand_template, is_decimal
from wattledger.schemas import FEATURES, MEASURES

# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_FEATURE_TOKENS = {name: f"tokens[{index}]" for index, name in enumerate(FEATURES, 1)}
_FEATURE_VALUES = [
    f"if(is_pass, try_cast({token} AS DOUBLE), NULL) AS {name}"
    for name, token in _FEATURE_TOKENS.items()
]

PARSE_SCENARIOS = f"""
WITH split AS (
    SELECT DISTINCT scenario_id,
        CASE WHEN contains(query_text, ',')
             THEN string_split(regexp_replace(query_text, '[{_WHITESPACE_CHARS}]', '', 'g'), ',')
             ELSE regexp_extract_all(coalesce(query_text, ''), '[^{_WHITESPACE_CHARS}]+') END AS tokens
    FROM scenario_requests),
judged AS (
    SELECT *,
        CASE WHEN len(tokens) <> 9 THEN 'token_count'
             WHEN NOT ({" AND ".join(map(is_decimal, _FEATURE_TOKENS.values()))}) THEN 'bad_number'
             WHEN upper(tokens[9]) NOT IN (SELECT state FROM ({POPULATION_PANEL}))
                 THEN 'unknown_state' END AS reason
    FROM split)
SELECT scenario_id, reason IS NULL AS is_pass, reason, {", ".join(_FEATURE_VALUES)},
    if(is_pass, upper(tokens[9]), NULL) AS state
FROM judged
"""

_CANDIDATE_PAIRS = f"""
SELECT scenario_id, m.*, {expand_template("s.@ AS asked_@", FEATURES)}
FROM ({PARSE_SCENARIOS}) s JOIN ({FILLED_PANEL}) m ON s.state = m.state
"""

_SCENARIO_ZSCORE = (
    "if(max(@) - min(@) < 1e-6, 0, (max(asked_@) - avg(@)) / stddev_samp(@)) AS z_@"
)
_IS_OUTSIDE = "(max(asked_@) < min(@) - 1e-6 OR max(asked_@) > max(@) + 1e-6)::INT"

SCENARIO_ZSCORES = f"""
SELECT scenario_id, state, {expand_template(_SCENARIO_ZSCORE, FEATURES)},
    {expand_template(_IS_OUTSIDE, FEATURES, " + ")} AS outside_count
FROM ({_CANDIDATE_PAIRS}) GROUP BY scenario_id, state
"""

_NEAREST_PAIRS = f"""
SELECT *, abs(population - asked_population) AS distance,
    row_number() OVER (PARTITION BY scenario_id ORDER BY distance, date)::INT AS match_rank
FROM ({_CANDIDATE_PAIRS}) QUALIFY match_rank <= 10
"""

NEAREST_POPULATION_MONTHS = f"""
SELECT scenario_id, match_rank, state, date, population, distance FROM ({_NEAREST_PAIRS})
"""


def closest_months_sql(pairs_sql: str, count: int = 5) -> str:
    """Build SQL that selects the `count` most similar months for each scenario.

    Each row of `pairs_sql` pairs a scenario's `asked_*` features with a candidate month's features.
    """
    stats_template = (
        "avg(@) AS mean_@, if(max(@) - min(@) < 1e-6, NULL, stddev_samp(@)) AS std_@"
    )
    return f"""
WITH pairs AS MATERIALIZED ({pairs_sql}),
statistics AS (SELECT scenario_id, {expand_template(stats_template, FEATURES)} FROM pairs GROUP BY ALL),
scores AS (
    SELECT scenario_id, state, date,
        unnest([{expand_template("coalesce((@ - mean_@) / std_@, 0)", FEATURES)}]) AS x,
        unnest([{expand_template("coalesce((asked_@ - mean_@) / std_@, 0)", FEATURES)}]) AS y
    FROM pairs JOIN statistics USING (scenario_id)),
correlated AS (
    SELECT scenario_id, state, date,
        if(max(x) - min(x) < 1e-9 OR max(y) - min(y) < 1e-9, NULL, corr(x, y)) AS r
    FROM scores GROUP BY ALL)
SELECT scenario_id, row_number() OVER (
    PARTITION BY scenario_id ORDER BY round(r, 9) DESC NULLS LAST, date)::INT AS match_rank,
    state, date, r
FROM correlated QUALIFY match_rank <= {count}
"""


def _join_facts_sql(matches_sql: str) -> str:
    return f"""
SELECT m.*, {expand_template("@", MEASURES)} FROM ({matches_sql}) m
JOIN ({STATE_MONTH_FACTS}) USING (state, date)
"""


CLOSEST_MONTHS = closest_months_sql(_CANDIDATE_PAIRS)
CLOSEST_MONTHS_PREFILTERED = closest_months_sql(_NEAREST_PAIRS)
MATCHED_MONTH_PRICES = _join_facts_sql(CLOSEST_MONTHS)
PREFILTERED_MONTH_PRICES = _join_facts_sql(CLOSEST_MONTHS_PREFILTERED)
