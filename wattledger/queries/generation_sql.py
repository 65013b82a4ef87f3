"""DuckDB SQL equivalents of the generation queries, over views named after the input tables."""

from wattledger.queries.sql_text import expand_template, is_decimal
from wattledger.schemas import FUELS, MONTH_COLUMNS

_IS_VALID_CELL = (
    f"(@ IS NULL OR trim(@, ' ') IN ('', '.') OR {is_decimal('''trim(@, ' ')''')})"
)
_CELL_VALUE = "CASE WHEN trim(@, ' ') = '.' THEN 0 ELSE try_cast(@ AS DOUBLE) END AS @"
_LINE_MWH = f"({expand_template('coalesce(@, 0)', MONTH_COLUMNS, ' + ')})"

_VALIDATED_LINES = f"""
SELECT g.*, f.fuel_category,
    CASE {expand_template(f"WHEN NOT {_IS_VALID_CELL} THEN '@'", MONTH_COLUMNS, " ")} END AS bad_month,
    CASE WHEN year NOT BETWEEN 2001 AND 2023 THEN 'out_of_range'
         WHEN g.fuel_code = 'HPS' THEN 'excluded_fuel'
         WHEN fuel_category IS NULL OR fuel_category NOT IN {FUELS} THEN 'unknown_fuel'
         WHEN bad_month IS NOT NULL THEN 'bad_number' END AS reason
FROM generation_raw g LEFT JOIN fuel_types f ON g.fuel_code = f.fuel_code
"""

CLEAN_GENERATION = f"""
SELECT line_id, year, nullif(state, '') AS state, fuel_code, fuel_category,
    {expand_template(_CELL_VALUE, MONTH_COLUMNS)},
    CASE WHEN isfinite(annual_mwh) THEN annual_mwh END AS annual_mwh
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

GENERATION_REJECTS = f"""
SELECT line_id, year, reason,
    CASE reason WHEN 'out_of_range' THEN 'year' WHEN 'bad_number' THEN bad_month
        ELSE 'fuel_code' END AS bad_column,
    CASE bad_column WHEN 'year' THEN year::VARCHAR WHEN 'fuel_code' THEN fuel_code
        {expand_template("WHEN '@' THEN @", MONTH_COLUMNS, " ")} END AS bad_value
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

GENERATION_LONG = f"""
SELECT line_id, make_date(year, unnest(range(1, 13)), 1) AS date, state, fuel_category,
    unnest([{expand_template("@", MONTH_COLUMNS)}]) AS mwh
FROM ({CLEAN_GENERATION})
"""

FUEL_MONTHLY = f"""
SELECT fuel_category, date, sum(coalesce(mwh, 0)) AS mwh FROM ({GENERATION_LONG}) GROUP BY ALL
"""

STATE_FUEL_ANNUAL = f"""
SELECT *, row_number() OVER (
    PARTITION BY year ORDER BY round(mwh, 3) DESC, state, fuel_category) AS position
FROM (SELECT year, state, fuel_category, sum(coalesce(annual_mwh, 0)) AS mwh
      FROM ({CLEAN_GENERATION}) WHERE state IS NOT NULL GROUP BY ALL)
"""

STATE_ANNUAL = f"""
SELECT state, year,
    {expand_template("sum(coalesce(annual_mwh, 0)) FILTER (fuel_category = '@') AS @", FUELS)}
FROM ({CLEAN_GENERATION}) WHERE state IS NOT NULL GROUP BY ALL
"""

STATE_MONTHLY = f"""
SELECT state, date, {expand_template("sum(coalesce(mwh, 0)) FILTER (fuel_category = '@') AS @", FUELS)}
FROM ({GENERATION_LONG}) WHERE state IS NOT NULL GROUP BY ALL
"""

STATE_FUEL_SHARE = f"""
SELECT state, year, total_mwh, {expand_template("@ / nullif(total_mwh, 0) AS @", FUELS)}
FROM (SELECT *, {expand_template("coalesce(@, 0)", FUELS, " + ")} AS total_mwh FROM ({STATE_ANNUAL}))
"""

ANNUAL_MONTHLY_MISMATCHES = f"""
SELECT state, year, fuel_category, sum(reported) AS annual_mwh, sum(summed) AS monthly_mwh,
    count(*) AS line_count, count(*) FILTER (abs(reported - summed) > 0.5) AS differing_lines
FROM (SELECT *, coalesce(annual_mwh, 0) AS reported, {_LINE_MWH} AS summed
      FROM ({CLEAN_GENERATION}) WHERE state IS NOT NULL)
GROUP BY ALL HAVING abs(sum(reported) - sum(summed)) > 0.5
"""

NATIONAL_STATE_BALANCE = f"""
SELECT year, fuel_category, sum(mwh) AS total_mwh,
    coalesce(sum(mwh) FILTER (state IS NULL), 0) AS no_state_mwh,
    coalesce(sum(mwh) FILTER (state IS NOT NULL AND NOT counted), 0) AS no_census_mwh,
    coalesce(sum(mwh) FILTER (counted), 0) AS panel_mwh
FROM (SELECT *, {_LINE_MWH} AS mwh, pop_2000 + pop_2010 + pop_2020 IS NOT NULL AS counted
      FROM ({CLEAN_GENERATION}) LEFT JOIN census USING (state))
GROUP BY ALL
"""

_PLANT_KINDS = ("entering", "leaving", "continuing")

PLANT_TURNOVER = f"""
WITH plants AS (
    SELECT state, fuel_category, plant_id, year, sum({_LINE_MWH}) AS mwh
    FROM ({CLEAN_GENERATION}) JOIN (SELECT line_id, plant_id FROM generation_raw) USING (line_id)
    WHERE state IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT coalesce(a.state, b.state) AS state,
        coalesce(a.fuel_category, b.fuel_category) AS fuel_category,
        coalesce(b.year, a.year + 1) AS year, coalesce(b.mwh, 0) - coalesce(a.mwh, 0) AS change,
        CASE WHEN coalesce(a.plant_id, b.plant_id) IS NULL THEN 'unassigned'
             WHEN a.year IS NULL THEN 'entering' WHEN b.year IS NULL THEN 'leaving'
             ELSE 'continuing' END AS kind
    FROM plants a FULL JOIN plants b ON a.state = b.state AND a.fuel_category = b.fuel_category
        AND a.plant_id IS NOT DISTINCT FROM b.plant_id AND a.year + 1 = b.year)
SELECT state, fuel_category, year,
    {expand_template("count(*) FILTER (kind = '@') AS @_plants", _PLANT_KINDS)},
    {expand_template("sum(if(kind = '@', change, 0)) AS @_mwh", (*_PLANT_KINDS, "unassigned"))},
    sum(change) AS change_mwh
FROM compared WHERE year BETWEEN 2002 AND 2023 GROUP BY ALL
"""
