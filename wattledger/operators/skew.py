"""Join, deduplication and grouping helpers that handle data skew from hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

BROADCAST_BYTES = 10 * 2**20
# Only the most frequent keys are split, which bounds the broadcast of their shard counts. Any key
# beyond this limit holds less than 1 / MAX_SPLIT_KEYS of the rows and stays in a single shard.
MAX_SPLIT_KEYS = 100_000
# Number of salt buckets that a hot key is spread across in a salted join.
SALT_LANES = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_aqe_enabled(rows: DataFrame) -> bool:
    enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    return enabled and not rows.isStreaming


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table, using a broadcast join if it fits and a skew join otherwise."""
    if estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), on, how)
    return join_skewed(rows, lookup_df, on, how)


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table of any size, spreading hot keys in `rows` across tasks.

    The lookup is explicitly repartitioned because adaptive query execution (AQE) splits a hot key
    only when both sides of the join read directly from a shuffle. A lookup that was just aggregated
    by the join key would not. When AQE is disabled, as in stateful streams and their micro-batches,
    the join key is salted instead.
    """
    join_keys = [on] if isinstance(on, str) else on
    if _is_aqe_enabled(rows):
        # Use hash partitioning rather than round-robin so that task retries are deterministic.
        return rows.join(lookup_df.repartition(xxhash64(*join_keys)), join_keys, how)
    salted_df = rows.withColumn("_lane", spark_partition_id() % SALT_LANES)
    replicated_df = lookup_df.withColumn(
        "_lane", expr(f"explode(sequence(0, {SALT_LANES - 1}))")
    )
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).drop("_lane")


def deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`. On a stream, duplicates are dropped however late they arrive.

    A batch job combines duplicates map-side, but a stream would shuffle them all to one task.
    Streams therefore deduplicate by key and input partition first, which spreads a hot key evenly.
    """
    if rows.isStreaming:
        salted_df = rows.withColumn("_lane", spark_partition_id())
        rows = salted_df.dropDuplicates([key, "_lane"]).drop("_lane")
    return rows.dropDuplicates([key])


def shard_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt: str, shard_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `shard` column to both DataFrames to keep each (key, shard) group small.

    A key with more than `shard_rows` rows is split into as many shards as needed by hashing the
    `salt` column. Its `lookup_df` rows are replicated to each of these shards. Lookup rows whose
    key does not occur in `rows` are dropped.
    """
    shard_counts_df = rows.groupBy(key).agg(
        ceil(count("*") / shard_rows).cast("int").alias("_shards")
    )
    hot_keys_df = (
        shard_counts_df.filter("_shards > 1")
        .orderBy(desc("_shards"), key)
        .limit(MAX_SPLIT_KEYS)
    )
    num_shards = coalesce("_shards", lit(1))
    sharded_df = rows.join(broadcast(hot_keys_df), key, "left").withColumn(
        "shard", pmod(F.hash(salt), num_shards)
    )
    replicated_df = (
        lookup_df.join(shard_counts_df, key, "left_semi")
        .join(broadcast(hot_keys_df), key, "left")
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    )
    return sharded_df.drop("_shards"), replicated_df.drop("_shards")
