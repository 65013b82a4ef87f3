"""Feature encoding and a deterministic train/test split for the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit

from wattledger.operators.ordering import with_row_number
from wattledger.operators.skew import join_lookup
from wattledger.schemas import FEATURES, MEASURES, STATE_MONTH

FOLDS = 4
SEED = 42
STATE_PREFIX = "state_"


def assign_train_test_folds(facts: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `fold` from 0 to 3, and an `is_test` flag that is true for fold 0.

    The fold is a hash of seed, state and date, so a row's assignment is stable across inserts and
    deletes of other rows, repartitioning and task retries.
    """
    digest = f"md5(concat_ws('|', '{seed:d}', state, string(date)))"
    fold = expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {FOLDS})")
    return facts.withColumn("fold", fold).withColumn("is_test", col("fold") == 0)


def with_state_feature_index(states_df: DataFrame) -> DataFrame:
    """Add the one-hot `feature` name and index (`slot`) to a DataFrame of distinct states.

    The one-hot features follow the numeric features, in code point order.
    """
    return with_row_number(states_df, [], ["state"], "slot").withColumns(
        {
            "slot": (col("slot") + len(FEATURES) - 1).cast("int"),
            "feature": concat(lit(STATE_PREFIX), "state"),
        }
    )


def feature_order(facts: DataFrame) -> DataFrame:
    """Return the index (`slot`) of every `feature`, with the `state` for one-hot features."""
    numeric_df = facts.sparkSession.tvf.posexplode(lit(list(FEATURES))).toDF(
        "slot", "feature"
    )
    one_hot_df = with_state_feature_index(facts.select("state").distinct())
    return numeric_df.unionByName(one_hot_df, allowMissingColumns=True)


def encode_features(facts: DataFrame, feature_index_df: DataFrame) -> DataFrame:
    """Encode the facts in sparse form.

    `state_slot` is the state's one-hot index, and `active_slots` lists all non-zero indices.
    """
    numeric_slots = [
        f"if({name} != 0, '{slot}', null)" for slot, name in enumerate(FEATURES)
    ]
    return join_lookup(facts, feature_index_df.select("state", "slot"), "state").select(
        *STATE_MONTH,
        feature_index_df.agg(count("*").cast("int")).scalar().alias("feature_count"),
        col("slot").alias("state_slot"),
        expr(
            f"concat_ws(',', {', '.join(numeric_slots)}, string(slot)) AS active_slots"
        ),
        *MEASURES,
    )
