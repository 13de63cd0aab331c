"""Streaming sources for Parquet files and folder tables, with compaction of their sink tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pricelake.sources.tables import FolderTable, Layout, Receipt

log = logging.getLogger(__name__)

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileFeed:
    """Streams the files at `path`, tracking progress in the `checkpoint` directory.

    By default, a job processes the available files and stops. Set `every` to a trigger interval,
    such as "1 minute", to keep it running.
    With `retention`, the job deletes deltas that it wrote and compacted at least that long ago.
    With `quiet_after`, it compacts all deltas in a day or year partition idle for that long.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    files_per_batch: int | None = None
    every: str | None = None
    retention: timedelta | None = None
    quiet_after: timedelta | None = None

    def follow(
        self, schema: StructType, handler: Callable[[DataFrame, Receipt], None]
    ) -> None:
        """Call `handler` for each micro-batch, with a receipt that is stable across replays."""
        self._run(
            self.spark.readStream.format("parquet").schema(schema), self.path, handler
        )

    def tidy(self, *tables: FolderTable) -> None:
        """Compact the deltas of `tables` when due, then delete compacted deltas past retention."""
        for table in tables:
            if (
                table.fold_deltas(quiet_after=self.quiet_after)
                and self.retention is not None
            ):
                log.info(
                    "freed %d files with %d bytes of %s",
                    *table.expire(self.retention),
                    table,
                )

    def _run(
        self,
        reader: DataStreamReader,
        path: str,
        handler: Callable[[DataFrame, Receipt], None],
    ) -> None:
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is checkpointed: it survives restarts and changes with a new checkpoint.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, Receipt(f"stream {query_id}", str(batch_id)))
            log.info("finished batch %d of %s", batch_id, self.path)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            reader.load(path).writeStream.foreachBatch(process_batch).trigger(**trigger)
        )
        writer.option("checkpointLocation", self.checkpoint).start().awaitTermination()


class TableFeed(FileFeed):
    """Streams the rows added to the folder table at `path`, ignoring rewrites.

    The stream tracks the table's version files rather than its data files. It therefore never reads
    aborted or rejected writes, and picks up slow writes whenever they are committed.
    """

    def follow(
        self, schema: StructType, handler: Callable[[DataFrame, Receipt], None]
    ) -> None:
        table = FolderTable(self.spark, self.path, Layout(schema))

        def read_changes(versions_df: DataFrame, receipt: Receipt) -> None:
            handler(
                table.read_added([version for (version,) in versions_df.collect()]),
                receipt,
            )

        reader = self.spark.readStream.format("json").schema("number long")
        self._run(reader, table.versions_path, read_changes)
