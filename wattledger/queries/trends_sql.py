"""DuckDB SQL for the exploratory queries. Expects views named after the input tables."""

from wattledger.queries.generation_sql import STATE_MONTHLY
from wattledger.queries.panel_sql import FILLED_PANEL, STATE_MONTH_FACTS
from wattledger.queries.prices_sql import UNAMBIGUOUS_SALES
from wattledger.queries.sql_text import ALL_FUELS_SUM, GREEN_FUELS_SUM, expand_template
from wattledger.schemas import FUELS, TARGETS

GENERATION_SERIES = f"""
SELECT unnest({list(FUELS)}) AS fuel, state, date, unnest([{expand_template("@", FUELS)}]) AS mwh
FROM ({FILLED_PANEL})
"""

NATIONAL_MONTHLY_TOTAL = f"""
SELECT date, sum({ALL_FUELS_SUM}) AS mwh, count(*) AS state_count FROM ({FILLED_PANEL}) GROUP BY ALL
"""

ANNUAL_BY_FUEL = f"""
SELECT year(date)::INT AS year, {expand_template("sum(@) AS @", FUELS)} FROM ({FILLED_PANEL}) GROUP BY ALL
"""

MONTHLY_BY_FUEL = (
    f"SELECT date, fuel, sum(mwh) AS mwh FROM ({GENERATION_SERIES}) GROUP BY ALL"
)

_SEASONAL_SUMS = f"""
SELECT fuel, month(date)::INT AS month, sum(mwh ORDER BY mwh) AS mwh
FROM ({GENERATION_SERIES}) WHERE year(date) > 2010 GROUP BY ALL
"""

SEASONAL_PROFILE = f"""
SELECT *, CASE WHEN min(mwh) OVER own < max(mwh) OVER own
               THEN (mwh - avg(mwh) OVER own) / stddev_samp(mwh) OVER own END AS zscore
FROM ({_SEASONAL_SUMS}) WINDOW own AS (PARTITION BY fuel)
"""

SEASONAL_PEAK_RATIO = f"""
SELECT *, mwh / nullif(max(mwh) OVER (PARTITION BY fuel), 0) AS peak_ratio FROM ({_SEASONAL_SUMS})
"""

PER_CAPITA_MONTHLY = f"""
SELECT *, {ALL_FUELS_SUM} * 1000 AS total_kwh FROM (
    SELECT date, sum(population)::BIGINT AS population,
        {expand_template("sum(@) / nullif(sum(population), 0) AS @", FUELS)}
    FROM ({FILLED_PANEL}) GROUP BY date)
"""

PER_CAPITA_ANNUAL = f"""
SELECT year(date)::INT AS year, avg(population) AS population, sum(total_kwh) AS total_kwh
FROM ({PER_CAPITA_MONTHLY}) GROUP BY ALL
"""

NON_FOSSIL_SHARE_TREND = f"""
WITH shares AS MATERIALIZED (
    SELECT year, {ALL_FUELS_SUM} AS total_mwh,
        ({GREEN_FUELS_SUM} + nuclear + secondary) / nullif(total_mwh, 0) AS non_fossil_share,
        {GREEN_FUELS_SUM} / nullif(total_mwh, 0) AS green_share
    FROM ({ANNUAL_BY_FUEL}))
SELECT a.*, a.non_fossil_share - b.non_fossil_share AS share_change
FROM shares a LEFT JOIN shares b ON b.year = a.year - 1
"""

FUEL_PEAK_AND_CHANGE = f"""
SELECT *, CASE WHEN first_mwh > 0 THEN last_mwh / first_mwh - 1 END AS change_since_first,
    CASE WHEN peak_mwh > 0 THEN last_mwh / peak_mwh - 1 END AS change_since_peak
FROM (
    SELECT fuel, first(mwh ORDER BY year) AS first_mwh, last(mwh ORDER BY year) AS last_mwh,
        first(year ORDER BY round(mwh, 3) DESC, year) AS peak_year,
        first(mwh ORDER BY round(mwh, 3) DESC, year) AS peak_mwh
    FROM (SELECT year, unnest({[*FUELS, "total"]}) AS fuel,
              unnest([{expand_template("@", FUELS)}, {ALL_FUELS_SUM}]) AS mwh FROM ({ANNUAL_BY_FUEL}))
    GROUP BY fuel)
"""

STATE_MIX_BY_PERIOD = f"""
SELECT (year(date) // 5 * 5)::INT AS period, state, count(*) AS months,
    {expand_template(f"avg(@) / nullif(avg({ALL_FUELS_SUM}), 0) AS @", FUELS)}
FROM ({FILLED_PANEL}) GROUP BY ALL
"""

GREEN_GROWTH_LEADERS = f"""
SELECT *, gain_mwh / nullif(sum(gain_mwh) OVER (), 0) AS gain_share,
    dense_rank() OVER (ORDER BY round(gain_mwh, 6) DESC)::INT AS gain_rank
FROM (SELECT state, avg({GREEN_FUELS_SUM}) FILTER (year(date) BETWEEN 2000 AND 2004) AS early_mwh,
          avg({GREEN_FUELS_SUM}) FILTER (year(date) BETWEEN 2020 AND 2024) AS late_mwh,
          late_mwh - early_mwh AS gain_mwh
      FROM ({FILLED_PANEL}) GROUP BY state)
WHERE gain_mwh IS NOT NULL
"""

FUEL_SHARE_LEADERS = f"""
WITH sums AS (SELECT year(date)::INT AS year, fuel, state, sum(mwh) AS mwh
              FROM ({GENERATION_SERIES}) GROUP BY ALL)
SELECT year, fuel,
    row_number() OVER (
        PARTITION BY year, fuel ORDER BY round(mwh / total, 9) DESC, state)::INT AS position,
    state, mwh, mwh / total AS share
FROM (SELECT *, sum(mwh) OVER (PARTITION BY year, state) AS total FROM sums)
WHERE mwh > 0 AND total > 0 QUALIFY position <= 5
"""

STATE_PER_CAPITA_CHANGE = f"""
WITH yearly AS MATERIALIZED (
    SELECT state, year(date)::INT AS year, sum(1000 * {ALL_FUELS_SUM} / population) AS kwh
    FROM ({FILLED_PANEL}) WHERE population > 0 GROUP BY ALL)
SELECT a.state, a.year, a.kwh AS kwh_per_person,
    CASE WHEN b.kwh > 0 THEN a.kwh / b.kwh END AS ratio_to_previous,
    CASE WHEN peak > 0 THEN a.kwh / peak END AS ratio_to_peak
FROM (SELECT *, max(kwh) OVER (PARTITION BY state ORDER BY year) AS peak FROM yearly) a
LEFT JOIN yearly b ON a.state = b.state AND b.year = a.year - 1
"""

STATE_SEASONAL_PEAKS = f"""
SELECT state, fuel, first(month ORDER BY round(mwh, 3) DESC, month) AS peak_month,
    first(month ORDER BY round(mwh, 3), month) AS trough_month,
    first(mwh ORDER BY round(mwh, 3) DESC, month) AS peak_mwh,
    first(mwh ORDER BY round(mwh, 3), month) / nullif(peak_mwh, 0) AS trough_ratio
FROM (SELECT state, fuel, month(date)::INT AS month, sum(mwh) AS mwh
      FROM ({GENERATION_SERIES}) WHERE year(date) > 2010 GROUP BY ALL)
GROUP BY state, fuel HAVING max(mwh) > 0
"""

_LONG_PRICES = f"""
SELECT state, date, unnest({list(TARGETS)}) AS target, unnest([{expand_template("@", TARGETS)}]) AS price
FROM ({STATE_MONTH_FACTS})
"""

DECADE_PRICE_RANK = f"""
SELECT *, dense_rank() OVER (
    PARTITION BY target, decade ORDER BY round(mean_price, 9))::INT AS price_rank
FROM (SELECT target, (year(date) // 10 * 10)::INT AS decade, state, count(*) AS months,
          avg(price) AS mean_price
      FROM ({_LONG_PRICES}) WHERE target IN ('all_sectors', 'residential') GROUP BY ALL)
"""

_RANK_COLUMNS = expand_template(
    "max(price_rank) FILTER (decade = @) AS rank_@", ["2000", "2010", "2020"]
)

PRICE_RANK_MATRIX = (
    f"SELECT target, state, {_RANK_COLUMNS} FROM ({DECADE_PRICE_RANK}) GROUP BY ALL"
)

PRICE_RANK_EXTREMES = f"""
SELECT target, state, {_RANK_COLUMNS}
FROM (SELECT *, dense_rank() OVER (PARTITION BY target, decade ORDER BY price_rank DESC) AS from_top
      FROM ({DECADE_PRICE_RANK}))
GROUP BY target, state HAVING min(price_rank) <= 3 OR min(from_top) <= 4
"""

SECTOR_COST_EXTREMES = f"""
WITH means AS (SELECT target, year(date)::INT AS year, state, avg(price) AS mean_price
               FROM ({_LONG_PRICES}) WHERE price > 0 GROUP BY ALL)
SELECT target, year, side,
    row_number() OVER (PARTITION BY target, year, side ORDER BY
        round(mean_price, 9) * if(side = 'cheapest', 1, -1), state)::INT AS position,
    state, mean_price
FROM (SELECT *, unnest(['cheapest', 'dearest']) AS side FROM means) QUALIFY position <= 3
"""

GREEN_SHIFT_PRICE_IMPACT = f"""
SELECT state, count(*) AS months, avg(x) AS mean_green_share, avg(y) AS mean_price,
    CASE WHEN max(x) - min(x) < 1e-9 THEN NULL WHEN max(y) - min(y) < 1e-9 THEN 0
         ELSE regr_slope(y, x) END AS slope,
    CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(y, x) END AS r
FROM (SELECT state, {GREEN_FUELS_SUM} / {ALL_FUELS_SUM} AS x, all_sectors AS y
      FROM ({STATE_MONTH_FACTS}) WHERE all_sectors > 0 AND {ALL_FUELS_SUM} > 0)
GROUP BY state
"""

GENERATION_DECOMPOSITION = f"""
WITH series AS MATERIALIZED (
    {GENERATION_SERIES} UNION ALL SELECT 'total', state, date, {ALL_FUELS_SUM} FROM ({FILLED_PANEL})),
trends AS (
    SELECT state, fuel, (date + to_months(step))::DATE AS date,
        sum(mwh / if(abs(step) = 6, 24, 12)) AS trend
    FROM (SELECT *, unnest(range(-6, 7))::INT AS step FROM series)
    GROUP BY ALL HAVING count(*) = 13),
means AS (
    SELECT state, fuel, month(date) AS month, avg(mwh - trend) AS mean
    FROM series JOIN trends USING (state, fuel, date) GROUP BY ALL),
seasons AS (
    SELECT state, fuel, month, mean - avg(mean) OVER own AS seasonal FROM means
    WINDOW own AS (PARTITION BY state, fuel) QUALIFY count(*) OVER own = 12)
SELECT state, fuel, date, mwh, trend, seasonal, mwh - seasonal AS adjusted_mwh,
    adjusted_mwh - trend AS remainder
FROM (SELECT *, month(date) AS month FROM series)
    LEFT JOIN trends USING (state, fuel, date) LEFT JOIN seasons USING (state, fuel, month)
"""

STATE_SELF_SUPPLY = f"""
SELECT state, year(date)::INT AS year, count(*)::INT AS months, sum({ALL_FUELS_SUM}) AS generated_mwh,
    1000 * sum(sales) AS sold_mwh, generated_mwh - sold_mwh AS surplus_mwh,
    generated_mwh / nullif(sold_mwh, 0) AS self_supply,
    sum({GREEN_FUELS_SUM}) / nullif(sold_mwh, 0) AS green_cover,
    (count(*) FILTER (1000 * sales - {ALL_FUELS_SUM} > 0.0001))::INT AS deficit_months
FROM (SELECT state, date, {expand_template("coalesce(@, 0) AS @", FUELS)} FROM ({STATE_MONTHLY}))
    JOIN ({UNAMBIGUOUS_SALES}) USING (state, date)
WHERE sector = 'all sectors' GROUP BY state, year(date)
"""
