"""Shared operator helpers for row keys, pass-through columns and checkpointing."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from wattledger.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
_AFTER_EVERY_ID = 2**63 - 1
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def join_key(**key_cols: Column) -> Column:
    """Build a struct of longs with exactly the type it has when read back from a table.

    Otherwise a join with that table would cast the key and reshuffle already partitioned rows.
    """
    fields = ", ".join(f"{name}: long" for name in key_cols)
    return struct(*key_cols.values()).cast(f"struct<{fields}>")


def fingerprint(*values: Column) -> Column:
    """Hash `values` to a 128-bit join key, so the values themselves need not be shuffled."""
    return join_key(high=xxhash64(*values), low=xxhash64(lit(1), *values))


def id_sort_key(doc_id: Column) -> Column:
    """Return the sort key for a document id, with nulls last."""
    return coalesce(doc_id.cast("long"), lit(_AFTER_EVERY_ID))


def document_key() -> Column:
    """Build a key that sorts by `doc_id` and distinguishes texts with duplicate or null ids."""
    return join_key(rank=id_sort_key(col("doc_id")), hash=xxhash64(text_or_empty()))


def pack_input_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `temp_cols`."""
    return rows.select(struct("*").alias("row"), *_alias_columns(temp_cols))


def deliver(packed_df: DataFrame, **outputs: Column) -> DataFrame:
    """Undo `pack_input_columns` and add `outputs`, replacing input columns of the same name."""
    columns = {}
    for name in packed_df.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in outputs else name] = col(
            "row"
        ).getField(name)
    # Select in two steps, because inside a lambda an output alias would shadow a temporary column.
    computed_df = packed_df.select(
        "row", *_alias_columns({f"new_{name}": outputs[name] for name in outputs})
    )
    return computed_df.select(
        *_alias_columns(columns | {name: col(f"new_{name}") for name in outputs})
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each action in the block as soon as it finishes.

    Otherwise the files would fill the executors' disks until a later garbage collection.
    """
    if spark.conf.get(_FREE_SHUFFLES) == "true":
        yield
        return
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, "false")


def stored(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, then clean up the shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label, **options)


def materialize_with_row_id(
    rows: DataFrame, name: str, label: str, **options: str
) -> DataFrame:
    """Add a unique row id and materialize with `stored`, so retries cannot change the ids."""
    return stored(
        rows.withColumn(name, monotonically_increasing_id()), label, **options
    )
