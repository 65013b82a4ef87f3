"""Ranks and running totals over groups too large for one task.

A window partitioned by year or decade sends every state through a single task. These operators
range-partition by the sort key instead, compute results within each partition and add an offset
for the preceding ones. The cross-partition window only sees one row per partition and group.
These rows (at most partitions + groups) are broadcast, so use low-cardinality groups such as year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from wattledger.scratch import materialize

SortOrder = Sequence[Column | str]


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows, adding a range partition ID (`_slice`) and a sequential ID within it (`_serial`).

    The result is materialized because range bounds are sampled and vary between evaluations.
    """
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(id_cols), "sorted")


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _with_partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], size_agg: Column
) -> DataFrame:
    """Add each group's `_offset` from preceding partitions and `_first` serial in this one."""
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        size_agg.alias("_size"), F.min("_serial").alias("_first")
    )
    offset = _sum_preceding("_size", Window.partitionBy(*group_cols).orderBy("_slice"))
    return partitioned.join(
        broadcast(partition_stats.withColumn("_offset", offset)),
        [*group_cols, "_slice"],
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by `order_by`. Group columns must not be null."""
    with_offsets = _with_partition_offsets(
        _range_partition_and_sort(df, [*group_cols, *order_by]),
        group_cols,
        F.count("*"),
    )
    return with_offsets.select(
        *df.columns, expr("_offset + _serial - _first + 1").alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive cumulative sum of `value_col` per group, sorted by `order_by`."""
    with_offsets = _with_partition_offsets(
        _range_partition_and_sort(df, [*group_cols, *order_by]),
        group_cols,
        F.sum(value_col),
    )
    local_window = Window.partitionBy(*group_cols, "_slice").orderBy("_serial")
    running_total = col("_offset") + F.sum(value_col).over(local_window)
    return with_offsets.select(*df.columns, running_total.alias(output_col))


def with_dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    salt_col: str,
    output_col: str,
) -> DataFrame:
    """Add a dense rank per group by ascending `value`, which must not be null.

    `salt_col` reduces skew by letting rows with the same value span several partitions.
    """
    partitioned = _range_partition_and_sort(
        df.withColumn("_value", value), [*group_cols, "_value", salt_col]
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count_distinct("_value").alias("_values"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    overlaps_next = (
        col("_high").eqNullSafe(lead("_low").over(offset_window)).cast("int")
    )
    offsets = partition_stats.withColumn(
        "_ended", col("_values") - overlaps_next
    ).select(
        *group_cols, "_slice", _sum_preceding("_ended", offset_window).alias("_offset")
    )
    local_window = Window.partitionBy(*group_cols, "_slice").orderBy("_value")
    rank = col("_offset") + dense_rank().over(local_window)
    return partitioned.join(broadcast(offsets), [*group_cols, "_slice"]).select(
        *df.columns, rank.cast("int").alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the first `count` rows per group, sorted by `order_by`, with their `position`.

    Spark limits each group to `count` rows in every map task, before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def preview_rows(df: DataFrame, key_cols: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first `count` rows in ascending order of a unique key, with their `position`."""
    sortable_row = struct(
        *key_cols, *[name for name in df.columns if name not in key_cols]
    )
    return (
        df.orderBy(*key_cols)
        .limit(count)
        .agg(sort_array(collect_list(sortable_row)).alias("rows"))
        .select(posexplode("rows"))
        .select((col("pos") + 1).alias("position"), "col.*")
        .select("position", *df.columns)
    )
