"""DuckDB SQL for the panel and fact table queries. Expects views named after the input tables."""

from wattledger.queries.generation_sql import STATE_MONTHLY
from wattledger.queries.prices_sql import SECTOR_PRICES
from wattledger.queries.sql_text import expand_template, union_all_sql
from wattledger.schemas import FEATURES, FUELS, MEASURES, TARGETS

_COMPLETE_CENSUS = (
    "SELECT * FROM census WHERE pop_2000 + pop_2010 + pop_2020 IS NOT NULL"
)

POPULATION_PANEL = f"""
SELECT state, date, {expand_template("@", FUELS)},
    trunc(CASE WHEN t <= 2010 THEN (pop_2010 - pop_2000)::DOUBLE / 10 * (t - 2000) + pop_2000
               ELSE (pop_2020 - pop_2010)::DOUBLE / 10 * (t - 2010) + pop_2010
          END)::BIGINT AS population
FROM (SELECT *, year(date) + month(date)::DOUBLE / 12 AS t FROM ({STATE_MONTHLY}))
JOIN ({_COMPLETE_CENSUS}) USING (state)
"""
PANEL_CSV_EXPORT = POPULATION_PANEL

FILLED_PANEL = f"""
SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", FUELS)}) FROM ({POPULATION_PANEL})
"""

STATES_WITHOUT_CENSUS = f"""
SELECT state, count(*) AS months, sum({expand_template("coalesce(@, 0)", FUELS, " + ")}) AS mwh
FROM ({STATE_MONTHLY}) ANTI JOIN ({_COMPLETE_CENSUS}) USING (state) GROUP BY ALL
"""

PANEL_WITH_PRICES = (
    f"SELECT * FROM ({POPULATION_PANEL}) JOIN ({SECTOR_PRICES}) USING (state, date)"
)

STATE_MONTH_FACTS = f"""
SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", FUELS + TARGETS)}) FROM ({PANEL_WITH_PRICES})
"""
FACTS_CSV_EXPORT = STATE_MONTH_FACTS

STATE_COVERAGE = f"""
SELECT state, count(*) FILTER (g.date = p.date) AS both_months,
    count(*) FILTER (p.date IS NULL) AS generation_only_months,
    count(*) FILTER (g.date IS NULL) AS price_only_months,
    date_diff('month', min(date), max(date)) + 1 - count(*) AS missing_months,
    min(date) AS first_date, max(date) AS last_date
FROM ({POPULATION_PANEL}) g FULL JOIN ({SECTOR_PRICES}) p USING (state, date) GROUP BY state
"""

FACTS_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY state, date)::INT AS position, *
FROM ({STATE_MONTH_FACTS}) QUALIFY position <= 5
"""

_LONG_MEASURES = f"""
joined AS MATERIALIZED ({PANEL_WITH_PRICES}),
names AS (SELECT unnest({list(MEASURES)}) AS name),
long AS ({union_all_sql("SELECT state, date, '@' AS name, @::DOUBLE AS v FROM joined", MEASURES)})
"""

DESCRIBE_FACTS = f"""
WITH {_LONG_MEASURES}
SELECT name AS column_name, count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM names LEFT JOIN long USING (name) GROUP BY ALL
"""

ABS_CORRELATION_MATRIX = f"""
WITH {_LONG_MEASURES},
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN abs(corr(a.v, b.v)) END AS abs_r
    FROM long a JOIN long b USING (state, date)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS pair_count, abs_r
FROM (SELECT name AS column_a, unnest({list(MEASURES)}) AS column_b FROM names)
LEFT JOIN pairs USING (column_a, column_b)
"""

TYPICAL_VALUES = f"""
WITH panel AS MATERIALIZED ({FILLED_PANEL})
SELECT state, feature,
    (round_even(trunc(avg(v)) / 1000, 0) * 1000)::BIGINT AS mean_value,
    (round_even(trunc(stddev_samp(v)) / 1000, 0) * 1000)::BIGINT AS std_value
FROM ({union_all_sql("SELECT state, '@' AS feature, @::DOUBLE AS v FROM panel", FEATURES)})
GROUP BY ALL
"""

_STATE_ZSCORE = """
CASE WHEN max(@) OVER own - min(@) OVER own < 1e-6 THEN 0
     ELSE (@ - avg(@) OVER own) / stddev_samp(@) OVER own END AS z_@
"""

STANDARDIZED_HISTORY = f"""
SELECT state, date, {expand_template(_STATE_ZSCORE, FEATURES)}
FROM ({FILLED_PANEL}) WINDOW own AS (PARTITION BY state)
"""
