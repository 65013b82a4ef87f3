"""Start and await streaming queries over the input tables.

Spark replays an uncommitted micro-batch on restart. Every sink here is idempotent, so a restart
neither loses nor duplicates records. No query uses a watermark because data can arrive years late
and must still be processed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattledger.schemas import INPUT_SCHEMAS
from wattledger.sources.folders import Folder
from wattledger.sources.inputs import get_input_location
from wattledger.sources.store import Store, StoredTable


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries with shared output, checkpoint and trigger settings.

    Without `every_seconds`, a query processes all available data and then terminates.
    """

    store: Store
    every_seconds: int | None = None
    max_files_per_batch: int | None = None

    def read(self, folder: Folder, name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        # By default, Spark ignores new files over a week older than the newest it has seen.
        reader = folder.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        location = get_input_location(folder, name)
        # The file source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(
            f"{location.path[:-1]}[t]" if location.is_file() else location.path
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        checkpoint = self.store.folder / "_checkpoints" / name
        return writer.option("checkpointLocation", checkpoint.path).start()

    def for_each_batch(
        self, df: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `batch_fn` with each update-mode micro-batch and its ID. It must be idempotent."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(batch_fn), name
        )

    def keep_current(self, agg_df: DataFrame, table: StoredTable) -> StreamingQuery:
        """Upsert the rows of a streaming aggregate into `table` whenever they change."""
        return self.for_each_batch(
            agg_df, table.folder.name, lambda df, _: table.upsert(df)
        )

    def append_files(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append each row exactly once to a plain Parquet folder in the store."""
        writer = df.writeStream.format("parquet").option(
            "path", (self.store.folder / name).path
        )
        return self._start(writer, name)


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
