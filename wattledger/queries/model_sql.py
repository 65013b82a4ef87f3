"""DuckDB SQL for the model inputs. Model fitting is tested against a dense solver instead."""

from wattledger.queries.panel_sql import STATE_MONTH_FACTS
from wattledger.queries.sql_text import expand_template
from wattledger.schemas import FEATURES, MEASURES

MODEL_FEATURES = f"""
SELECT state, date, (max(state_slot) OVER () + 1)::INT AS feature_count, state_slot,
    array_to_string(list_append(
        list_where(range(8), [{expand_template("@ <> 0", FEATURES)}]), state_slot), ',') AS active_slots,
    {expand_template("@", MEASURES)}
FROM (SELECT *, (7 + dense_rank() OVER (ORDER BY state))::INT AS state_slot
      FROM ({STATE_MONTH_FACTS}))
"""

SPLIT_TRAIN_TEST = f"""
SELECT state, date,
    (('0x' || left(md5('42|' || state || '|' || strftime(date, '%Y-%m-%d')), 8))::BIGINT % 4)::INT
        AS fold,
    fold = 0 AS is_test
FROM ({STATE_MONTH_FACTS})
"""
