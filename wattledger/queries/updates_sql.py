"""DuckDB batch SQL equivalents of the incremental and streaming jobs' final outputs."""

from wattledger.queries.generation_sql import (
    CLEAN_GENERATION,
    STATE_ANNUAL,
    STATE_MONTHLY,
)
from wattledger.queries.panel_sql import POPULATION_PANEL, STATE_MONTH_FACTS
from wattledger.queries.prices_sql import (
    CLEAN_COLUMNS,
    CLEAN_PRICES,
    DATED_STATE_ROWS,
    MODELLED_SECTORS,
    PRICE_LEVELS,
)
from wattledger.queries.scenarios_sql import PARSE_SCENARIOS
from wattledger.queries.sql_text import expand_template
from wattledger.schemas import PRICE_MEASURES, TARGETS

_DELIVERIES = f"""
SELECT c.state, c.year, count(*) AS line_count, max(received_at) AS last_received_at,
    count(DISTINCT year(make_timestamp(epoch_us(received_at))))::INT AS batches,
    max(year(make_timestamp(epoch_us(received_at))))::INT AS last_batch
FROM ({CLEAN_GENERATION}) c JOIN generation_raw USING (line_id) GROUP BY ALL
"""

INCREMENTAL_YEAR_LOAD = f"""
SELECT a.*, line_count, batches, last_batch
FROM ({STATE_ANNUAL}) a JOIN ({_DELIVERIES}) USING (state, year)
"""

STREAM_STATE_MONTHLY = f"""
SELECT m.*, line_count, make_timestamp(epoch_us(last_received_at)) AS last_received_at
FROM ({STATE_MONTHLY}) m JOIN ({_DELIVERIES}) d ON m.state = d.state AND year(date) = d.year
"""

STREAM_STATE_MONTH_FACTS = STATE_MONTH_FACTS

_LATEST_REVISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY state, date, sector) AS revision_count
FROM (SELECT DISTINCT revision_id, issued_at, {CLEAN_COLUMNS}
      FROM price_revisions {DATED_STATE_ROWS} AND sector_name IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY state, date, sector ORDER BY issued_at DESC, revision_id DESC) = 1
"""

UPSERT_PRICE_REVISIONS = f"""
WITH stored AS (
    SELECT state, date, sector,
        {expand_template("if(count(DISTINCT @) = 1, max(@), NULL) AS @", PRICE_MEASURES)}
    FROM ({CLEAN_PRICES}) WHERE sector IS NOT NULL GROUP BY ALL)
SELECT state, date, sector, {expand_template("if(revision_id IS NULL, s.@, w.@) AS @", PRICE_MEASURES)},
    revision_id,
    CASE WHEN revision_id IS NULL THEN 'kept' WHEN s.state IS NULL THEN 'inserted'
         ELSE 'updated' END AS action
FROM stored s FULL JOIN ({_LATEST_REVISIONS}) w USING (state, date, sector)
"""

STREAM_PRICE_REVISIONS = f"""
SELECT state, date, sector, revision_id, make_timestamp(epoch_us(issued_at)) AS issued_at, price,
    CASE WHEN price > 0 THEN price / adj END AS real_price, revision_count
FROM ({_LATEST_REVISIONS}) LEFT JOIN ({PRICE_LEVELS}) ON year(date) = level_year
"""

REVISED_FACT_PRICES = f"""
SELECT * FROM (
    SELECT state, date, replace(sector, ' ', '_') AS target,
        coalesce(CASE target {expand_template("WHEN '@' THEN @", TARGETS, " ")} END, 0) AS old_price,
        coalesce(real_price, 0) AS new_price,
        CASE WHEN old_price = 0 THEN 'filled' WHEN new_price = 0 THEN 'lost'
             ELSE 'corrected' END AS change_kind,
        revision_id
    FROM ({STREAM_PRICE_REVISIONS}) SEMI JOIN ({POPULATION_PANEL}) USING (state, date)
        LEFT JOIN ({STATE_MONTH_FACTS}) USING (state, date)
    WHERE sector IN {MODELLED_SECTORS})
WHERE abs(old_price - new_price) > 1e-9
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    coalesce(reason, 'pass') AS outcome, count(DISTINCT scenario_id) AS requests
FROM scenario_requests JOIN ({PARSE_SCENARIOS}) USING (scenario_id) GROUP BY ALL
"""
