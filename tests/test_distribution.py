"""Test that ranks, quantiles, joins and searches stay exact and balanced on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, row_number

from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from wattledger.operators import ordering, profiling, similarity, skew
from wattledger.queries import scenarios
from wattledger.scratch import materialize


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "23"})


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build skewed data: a third of the rows share a value, and one of three groups has one row."""
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id = 7, 2, id % 2) AS group",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS value",
    )
    return materialize(df, "lopsided")


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_distributed_windows_match_builtin_window_functions(
    lopsided, many_slices, groups
):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    assert_same_rows(
        ordering.with_row_number(lopsided, groups, order_by, "n"),
        lopsided.withColumn("n", row_number().over(window).cast("long")),
    )
    assert_same_rows(
        ordering.with_running_total(lopsided, groups, order_by, "value", "n"),
        lopsided.withColumn("n", F.sum("value").over(window)),
    )
    assert_same_rows(
        ordering.with_dense_rank(lopsided, groups, col("value"), "id", "n"),
        lopsided.withColumn(
            "n", dense_rank().over(Window.partitionBy(*groups).orderBy("value"))
        ),
    )


@pytest.mark.parametrize("size", [1, 2, 5, 999, 8001, 300_002])
def test_quartiles_are_exact(spark, many_slices, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "skewed": rng.lognormal(0, 3, size),
            "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.6),
            "two_halves": np.arange(size) % 2,
            "sorted": np.arange(size),
            "sparse": np.where(rng.random(size) < 0.1, rng.random(size), np.nan),
            "empty": np.nan,
        }
    )
    expected = pdf.describe().T.reset_index()
    summary_df = profiling.describe(
        materialize(spark.createDataFrame(pdf), "t"), list(pdf)
    )
    assert_same_rows(summary_df, expected.set_axis(summary_df.columns, axis=1))


def test_describe_retries_when_quartiles_fall_outside_estimated_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "_SKETCH_SIZE", 8)
    calls = []
    original_describe = profiling._describe_within
    monkeypatch.setattr(
        profiling,
        "_describe_within",
        lambda *args: calls.append(args) or original_describe(*args),
    )
    summary_df = profiling.describe(spark.range(100_002), ["id"], margin=1e-9)
    assert_same_rows(
        summary_df.select("p25", "p50", "p75"), [(25_000.25, 50_000.5, 75_000.75)]
    )
    assert len(calls) > 1


def test_hot_key_is_sharded_and_context_is_replicated_to_every_shard(spark, lopsided):
    context_df = spark.range(2000).selectExpr("int(id) AS value")
    df, replicated_df = skew.shard_hot_keys(
        lopsided, context_df, "value", "id", shard_rows=1000
    )
    shard_sizes_df = df.groupBy("value", "shard").count()
    assert shard_sizes_df.agg(F.sum("count")).first()[0] == 30_000
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 1100
    assert_same_rows(replicated_df, shard_sizes_df.drop("count"))


def test_sharding_preserves_rows_when_hot_keys_exceed_split_limit(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SPLIT_KEYS", 3)
    context_df = spark.range(1000).selectExpr("int(id) AS value")
    df, replicated_df = skew.shard_hot_keys(
        lopsided, context_df, "value", "id", shard_rows=10
    )
    assert df.join(replicated_df, ["value", "shard"]).count() == 30_000


def test_similarity_search_is_unchanged_when_states_are_sharded(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "SHARD_ROWS", 3)
    actual_df = scenarios.closest_months(spark, dirty_dir)
    assert_same_rows(actual_df, run_sql(SQL["closest_months"], dirty_dir))


def test_small_lookup_is_broadcast(lopsided, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = skew.join_lookup(lopsided, lopsided.groupBy("value").count(), "value")
    assert "BroadcastHashJoin" in executed_plan(joined_df)


def test_large_lookup_uses_adaptive_skew_join(
    lopsided, many_slices, configure, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plan = executed_plan(
        skew.join_lookup(lopsided, lopsided.groupBy("value").count(), "value")
    )
    assert "skew=true" in plan
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted_without_adaptive_execution(
    spark, lopsided, configure, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure({"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(400, 2000).selectExpr("int(id) AS value", "id * 2 AS twice")
    joined_df = skew.join_lookup(lopsided, lookup_df, "value", how)
    assert "_lane" in executed_plan(joined_df)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "value", how))
