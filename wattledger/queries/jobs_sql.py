"""DuckDB SQL equivalents of the job summaries that need no model or file decoding."""

from wattledger.queries import trends_sql
from wattledger.queries.generation_sql import FUEL_MONTHLY, STATE_ANNUAL, STATE_MONTHLY
from wattledger.queries.model_sql import SPLIT_TRAIN_TEST
from wattledger.queries.panel_sql import STATE_MONTH_FACTS
from wattledger.queries.prices_sql import UNAMBIGUOUS_SALES, CLEAN_PRICES
from wattledger.queries.scenarios_sql import closest_months_sql
from wattledger.queries.sql_text import expand_template, union_all_sql
from wattledger.schemas import FEATURES, FUELS, TARGETS

_FUEL_SUM = expand_template("coalesce(@, 0)", FUELS, " + ")

ENERGY_CLEANING_JOB = f"""
SELECT table_name, subject, year::INT AS year, count(*) AS row_count,
    sum(coalesce(v, 0)) AS value_sum
FROM (SELECT 'fuel_monthly', fuel_category, year(date), mwh FROM ({FUEL_MONTHLY})
      UNION ALL SELECT 'state_annual', state, year, {_FUEL_SUM} FROM ({STATE_ANNUAL})
      UNION ALL SELECT 'state_monthly', state, year(date), {_FUEL_SUM} FROM ({STATE_MONTHLY})
      UNION ALL SELECT 'clean_prices', state, year(date), price FROM ({CLEAN_PRICES})
) stored(table_name, subject, year, v)
GROUP BY ALL
"""

EXPLORATORY_REPORT_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        coalesce(sum({column}), 0)::DOUBLE AS value_sum FROM ({query})"""
    for name, query, column in [
        ("national_monthly_total", trends_sql.NATIONAL_MONTHLY_TOTAL, "mwh"),
        ("annual_by_fuel", trends_sql.ANNUAL_BY_FUEL, "fossil"),
        ("monthly_by_fuel", trends_sql.MONTHLY_BY_FUEL, "mwh"),
        ("seasonal_profile", trends_sql.SEASONAL_PROFILE, "mwh"),
        ("per_capita_monthly", trends_sql.PER_CAPITA_MONTHLY, "total_kwh"),
        ("per_capita_annual", trends_sql.PER_CAPITA_ANNUAL, "total_kwh"),
        ("state_mix_by_period", trends_sql.STATE_MIX_BY_PERIOD, "wind"),
        ("decade_price_rank", trends_sql.DECADE_PRICE_RANK, "mean_price"),
        ("price_rank_extremes", trends_sql.PRICE_RANK_EXTREMES, "rank_2020"),
    ]
)

DASHBOARD_FEED_JOB = f"""
SELECT 'series' AS chart, fuel, state, strftime(date, '%Y-%m') AS period, mwh AS value
FROM ({trends_sql.GENERATION_SERIES})
UNION ALL
SELECT 'season', fuel, '', printf('%02d', month), peak_ratio FROM ({trends_sql.SEASONAL_PEAK_RATIO})
"""

SECTOR_DEMAND_JOB = f"""
WITH agreed AS (
    SELECT * FROM ({UNAMBIGUOUS_SALES})
    WHERE sector IN ('commercial', 'industrial', 'residential', 'transportation', 'other')),
paired AS (
    SELECT unnest(['state', 'all']) AS scope, unnest([b.state, '']) AS state,
        year(b.date)::INT AS year, b.sector, b.sales, a.sales AS earlier
    FROM agreed b LEFT JOIN agreed a
        ON a.state = b.state AND a.sector = b.sector AND a.date + INTERVAL 1 YEAR = b.date)
SELECT scope, state, year, sector, count(*) AS readings, sum(sales) AS sales_gwh,
    count(earlier) AS pairs, sum(sales - earlier) AS change_gwh,
    change_gwh / nullif(sum(earlier), 0) AS growth,
    change_gwh / nullif(sum(sum(earlier)) OVER (PARTITION BY scope, state, year), 0) AS contribution
FROM paired GROUP BY scope, state, year, sector
"""

_HELD_OUT_PAIRS = f"""
SELECT s.month_id AS scenario_id, m.*, {expand_template("s.@ AS asked_@", FEATURES)}
FROM priced s JOIN priced m ON s.state = m.state WHERE s.is_test AND NOT m.is_test
"""

MATCH_COUNT_TUNING_JOB = f"""
WITH priced AS MATERIALIZED (
    SELECT *, state || '|' || date AS month_id
    FROM ({STATE_MONTH_FACTS}) JOIN ({SPLIT_TRAIN_TEST}) USING (state, date)
    WHERE {expand_template("@ > 0", TARGETS, " AND ")}),
prices AS ({union_all_sql("SELECT month_id, '@' AS target, @ AS price FROM priced", TARGETS)}),
matches AS (
    SELECT *, unnest(range(match_rank, 21))::INT AS match_count
    FROM ({closest_months_sql(_HELD_OUT_PAIRS, 20)})),
errors AS (
    SELECT scenario_id, match_count, own.target, avg(other.price) - max(own.price) AS miss
    FROM matches JOIN prices own ON own.month_id = scenario_id
        JOIN prices other ON other.month_id = state || '|' || date AND other.target = own.target
    GROUP BY ALL)
SELECT *,
    row_number() OVER (PARTITION BY target ORDER BY round(rmse, 9), match_count) = 1 AS is_best
FROM (SELECT match_count, target, count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse
      FROM errors GROUP BY ALL)
"""
