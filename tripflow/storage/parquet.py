"""Parquet I/O for fully overwritten stage outputs and incrementally updated partitioned tables."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow.sources.local import create_local_dataframe
from tripflow.storage import files

log = logging.getLogger(__name__)

# Table readers skip directories whose names start with an underscore.
_UPDATES_DIR = "_updates"
# A row group is read by one task. At the default of 128 MB, a month of trips would keep only a few cores busy.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with small row groups so downstream reads split evenly across tasks."""
    return rows.write.format("parquet").option("parquet.block.size", ROW_GROUP_BYTES)


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path`` with its columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_stage(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, log its row count and return a DataFrame backed by the written files."""
    rows.write.parquet(path, mode="overwrite")
    stored_df = read_stage(rows.sparkSession, path, rows.schema)
    log.info("%s holds %d rows", path, stored_df.count())
    return stored_df


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by day or month. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        df = read_stage(self.spark, self.path, self.schema)
        return (
            df
            if partitions is None
            else df.filter(col(self.partition).isin(list(partitions)))
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``. These are days or months, so the result is small."""
        return [value for (value,) in rows.select(self.partition).distinct().collect()]

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving the others untouched."""
        self._write(rows, "dynamic")

    def replace_exactly(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite only ``partitions``, truncating those absent from ``rows``. Rebalances to avoid small files."""
        rows = rows.filter(col(self.partition).isin(list(partitions)))
        self.replace_partitions(rows.hint("rebalance", self.partition))
        empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
            self.partition
        )
        for empty_partition in set(partitions).difference(self.partitions_of(rows)):
            empty_df.write.parquet(
                f"{self.path}/{self.partition}={empty_partition}", mode="overwrite"
            )

    def update_partitions(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        update_id: str | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, which may update or insert rows.

        Overwriting destroys the input of ``transform``, so its result is staged first and ``finish_update``
        can recover from an interruption at any point. Replaying the latest ``update_id`` is a no-op.
        """
        latest_update_id = self.finish_update()
        if not partitions or (update_id is not None and update_id == latest_update_id):
            return
        updated_df = transform(self.read(partitions)).select(*self.schema.names)
        updated_df.write.parquet(self._saved_rows, mode="overwrite")
        self._updates().append(
            {"update_id": update_id, "partitions": sorted(partitions), "applied": False}
        )
        self.finish_update()

    def finish_update(self) -> str | None:
        """Apply the latest staged update if it is pending. Return its ID, or None if there are no updates."""
        journal = self._updates()
        if not journal:
            return None
        latest_entry = journal[-1]
        if not latest_entry["applied"]:
            self.replace_partitions(
                read_stage(self.spark, self._saved_rows, self.schema)
            )
            journal.append({**latest_entry, "applied": True})
        return latest_entry["update_id"]

    def _updates(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/{_UPDATES_DIR}/journal")

    @property
    def _saved_rows(self) -> str:
        return f"{self.path}/{_UPDATES_DIR}/rows"

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = parquet_writer(rows.select(*self.schema.names)).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition)
