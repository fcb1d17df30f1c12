"""Streaming sinks that append rows to a table or upsert each micro-batch's aggregates."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.storage.parquet import PartitionedTable, write_stage

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamTarget:
    """The directory holding a stream's output table and checkpoint, which must be kept together.

    If ``every`` is set to a trigger interval such as ``"5 minutes"``, the stream keeps running; otherwise it
    processes the available input and stops.
    """

    folder: str
    every: str | None = None

    @property
    def table(self) -> str:
        """The path of the output Parquet table."""
        return f"{self.folder}/table"

    @property
    def progress(self) -> str:
        """The checkpoint location where Spark tracks processed input."""
        return f"{self.folder}/progress"

    @property
    def quarantine(self) -> "StreamTarget":
        """The target for invalid input records."""
        return replace(self, folder=f"{self.folder}/quarantine")


def start_append_sink(
    df: DataFrame, target: StreamTarget, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log hides uncommitted files from readers."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", target.table)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, target)


def start_upsert_sink(
    df: DataFrame,
    target: StreamTarget,
    table: PartitionedTable,
    summarize: Transform,
    combine: Transform,
) -> StreamingQuery:
    """Aggregate each micro-batch with ``summarize`` and upsert it into ``table``; ``combine`` merges rows by key.

    The table is the only state. There is no watermark, so late data is never dropped, even after a far-future
    timestamp. Each batch rewrites only the partitions it has rows for.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the aggregates so the batch is read once, even if an executor is lost between their two uses.
        updates_df = write_stage(
            summarize(batch_df).select(*table.schema.names),
            f"{target.folder}/latest_batch",
        )
        table.update_partitions(
            table.partitions_of(updates_df),
            lambda existing_df: combine(existing_df.unionByName(updates_df)),
            update_id=f"batch {batch_id}",
        )

    return _start_query(df.writeStream.foreachBatch(upsert_batch), target)


def _start_query(writer: DataStreamWriter, target: StreamTarget) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=target.every)
        if target.every
        else writer.trigger(availableNow=True)
    )
    return (
        triggered_writer.queryName(target.table)
        .option("checkpointLocation", target.progress)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    for query in queries:
        log.info(
            "%s is up to date; rows per batch: %s",
            query.name,
            [p.numInputRows for p in query.recentProgress],
        )
