"""DuckDB SQL for the price queries. Expects views named after the input tables."""

from wattledger.queries.sql_text import expand_template
from wattledger.schemas import PRICE_MEASURES, TARGET_SECTORS, TARGETS

MODELLED_SECTORS = tuple(TARGET_SECTORS.values())

# Shared projection and filters for cleaning raw prices and price revisions.
CLEAN_COLUMNS = f"""
shorthand AS state, try(make_date(year, month, 1)) AS date, sector_name AS sector,
{expand_template("CASE WHEN isfinite(@) THEN @ END AS @", PRICE_MEASURES)}
"""
DATED_STATE_ROWS = """
JOIN state_codes ON state_description = state_name
WHERE year BETWEEN 1900 AND 2023 AND month BETWEEN 1 AND 12
"""
PRICE_LEVELS = (
    "SELECT year AS level_year, adj FROM inflation WHERE isfinite(adj) AND adj > 0"
)

CLEAN_PRICES = f"SELECT {CLEAN_COLUMNS} FROM prices_raw {DATED_STATE_ROWS}"

UNAMBIGUOUS_SALES = f"""
SELECT state, date, sector, max(sales_gwh) AS sales FROM ({CLEAN_PRICES})
WHERE sales_gwh >= 0 GROUP BY ALL HAVING count(DISTINCT sales_gwh) = 1
"""

PRICE_AREAS = """
SELECT state_description AS area_name, count(*) AS row_count,
    min(year) AS first_year, max(year) AS last_year, shorthand AS state
FROM prices_raw LEFT JOIN state_codes ON state_description = state_name
WHERE state_description IS NOT NULL GROUP BY ALL
"""

UNMATCHED_REGIONS = f"SELECT * EXCLUDE (state) FROM ({PRICE_AREAS}) WHERE state IS NULL"

PRICE_SERIES = f"""
SELECT state, date, sector, price FROM ({CLEAN_PRICES})
WHERE state = coalesce((SELECT shorthand FROM state_codes WHERE state_name = 'Velaria'), 'Velaria')
    AND sector IN ('commercial', 'residential', 'industrial', 'transportation')
"""

_USABLE_PRICES = f"""
SELECT * FROM ({CLEAN_PRICES}) LEFT JOIN ({PRICE_LEVELS}) ON year(date) = level_year
WHERE price > 0 AND coalesce(sector, '') NOT IN ('other', 'transportation')
"""

YEARS_WITHOUT_INFLATION = f"""
SELECT year(date)::INT AS year, count(*) AS row_count
FROM ({_USABLE_PRICES}) WHERE adj IS NULL GROUP BY ALL
"""

REAL_PRICES = f"""
SELECT state, date, sector, price AS nominal_price, price / adj AS real_price
FROM ({_USABLE_PRICES}) WHERE adj IS NOT NULL
"""

SECTOR_PRICES = f"""
SELECT state, date, {expand_template("max(price) FILTER (replace(sector, ' ', '_') = '@') AS @", TARGETS)}
FROM (SELECT state, date, sector,
          CASE WHEN count(DISTINCT nominal_price) = 1 THEN max(real_price) END AS price
      FROM ({REAL_PRICES}) WHERE sector IN {MODELLED_SECTORS} GROUP BY ALL)
GROUP BY ALL
"""

PRICE_REJECTS = f"""
WITH judged AS (
    SELECT shorthand AS state, year, month, sector_name AS sector,
        CASE WHEN isfinite(p.price) THEN p.price END AS price,
        CASE WHEN year IS NULL OR year < 1900 OR month IS NULL OR month NOT BETWEEN 1 AND 12
                 THEN 'bad_date'
             WHEN p.price IS NULL OR NOT isfinite(p.price) OR p.price <= 0 THEN 'bad_price'
             WHEN sector IS NULL OR sector NOT IN {MODELLED_SECTORS} THEN 'unknown_sector'
             WHEN adj IS NULL THEN 'no_inflation' END AS fault
    FROM prices_raw p JOIN state_codes ON state_description = state_name
        LEFT JOIN ({PRICE_LEVELS}) ON year = level_year
    WHERE coalesce(year, 0) <= 2023
        AND coalesce(sector_name, '') NOT IN ('other', 'transportation'))
SELECT * EXCLUDE (fault), coalesce(fault, 'conflict') AS reason FROM judged a
WHERE fault IS NOT NULL OR EXISTS (
    SELECT 1 FROM judged b WHERE b.fault IS NULL AND a.price <> b.price AND a.state = b.state
        AND a.year = b.year AND a.month = b.month AND a.sector = b.sector)
"""
