"""Compaction of the small files that frequent loads create in a month-partitioned trip table."""

import logging
import math
import uuid
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    zeroifnull,
)

from tripflow.concurrency import map_concurrently
from tripflow.operators.joins import broadcast_if_small
from tripflow.schemas import INGESTED_TRIPS, PICKUP
from tripflow.sources.local import create_local_dataframe
from tripflow.storage import files
from tripflow.storage.ledger import StageManifest
from tripflow.storage.months import (
    NULL_MONTH_PARTITION,
    filter_by_months,
    overwrite_month_partitions,
)
from tripflow.storage.parquet import read_stage

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 500_000

_REPORT_SCHEMA = "month STRING, files_before BIGINT, rows_before BIGINT, files_after BIGINT, rows_after BIGINT"


class TableCompactor:
    """Compacts the table at ``path`` while keeping its optional ``manifest`` valid.

    The months to compact are staged under ``<path>_compaction`` and then overwritten from there, so ``finish`` can
    recover from an interruption at any point. Each run removes its own staging copy. A copy left by an interrupted
    run is retained and can be expired once a later run has completed.
    """

    def __init__(
        self, spark: SparkSession, path: str, manifest: StageManifest | None = None
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._ledger = manifest
        self._journal = files.Journal(spark, f"{self._path}_compaction/journal")

    def run(self, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
        """Compact every month that needs it and return per-month file and row counts before and after.

        A month of n rows is compact if it has at most ceil(2n / ``max_rows``) files, none of which is empty or
        exceeds ``max_rows``, and their pickup time ranges do not overlap. Null timestamps sort first.
        """
        if max_rows < 1:
            raise ValueError(f"A file must be allowed at least one row, not {max_rows}")
        self.finish()
        before = after = self._measure(max_rows)
        if files.UNPARTITIONED in before:
            raise ValueError(f"{self._path} has data files outside its month folders")
        if to_compact := {
            month: row_count
            for month, (_, row_count, is_compact) in before.items()
            if not is_compact
        }:
            staging_name = f"rows-{uuid.uuid4().hex[:12]}"
            overwrite_month_partitions(
                filter_by_months(self._rows(), to_compact),
                self._beside(staging_name),
                None,
            )
            intact_months = (
                sorted(self._ledger.intact().intersection(to_compact))
                if self._ledger
                else []
            )
            self._journal.append(
                {
                    "copy": staging_name,
                    "rows": to_compact,
                    "max_rows": max_rows,
                    "vouched": intact_months,
                }
            )
            self.finish()
            files.remove_temp_dir(self._spark, self._beside(staging_name))
            after = self._measure(max_rows)

        report = [
            (
                None if month == NULL_MONTH_PARTITION else month,
                *before[month][:2],
                *after.get(month, (0, 0))[:2],
            )
            for month in sorted(before)
        ]
        for row in report:
            log.info("Month %s had %d files with %d rows and has %d with %d", *row)
        return create_local_dataframe(self._spark, report, _REPORT_SCHEMA)

    def finish(self) -> None:
        """Complete any pending compaction by rewriting its months from the staging copy."""
        if not self._journal or "copy" not in (plan := self._journal[-1]):
            return
        staged_df = read_stage(self._spark, self._beside(plan["copy"]), INGESTED_TRIPS)
        with self._ledger.writing() if self._ledger else nullcontext():
            map_concurrently(
                self._spark,
                partial(self._rewrite, staged_df, plan["max_rows"]),
                plan["rows"].items(),
            )
        if self._ledger and (intact_months := plan["vouched"]):
            self._ledger.sign(
                {
                    month: self._ledger.receipts[month]["read"]
                    for month in intact_months
                },
                same_rows=intact_months,
            )
        self._journal.append({"finished": plan["copy"]})

    def numbered_rows(self) -> DataFrame:
        """Return the stored rows with a 1-based ``file_number`` that ranks each month's files by pickup time."""
        file_numbers = broadcast_if_small(self._files().select("file", "file_number"))
        return (
            self._rows("_metadata.file_path AS file")
            .join(file_numbers, "file")
            .drop("file")
        )

    def _rewrite(
        self, staged_df: DataFrame, max_rows: int, month_and_count: tuple[str, int]
    ) -> None:
        """Rewrite one month in range partitions of about ``max_rows`` rows, splitting larger ones across files."""
        month, row_count = month_and_count
        month_df = filter_by_months(staged_df, [month])
        partition_path = f"{self._path}/month={month}"
        if row_count == 0:
            # Unlike an unpartitioned write, a partitioned write creates no data file for empty input.
            overwrite_month_partitions(month_df, partition_path, None)
            return
        # The second key lets rows with the same pickup time span several range partitions.
        partitioned_df = month_df.repartitionByRange(
            math.ceil(row_count / max_rows), PICKUP, monotonically_increasing_id()
        )
        sorted_df = partitioned_df.drop("month").sortWithinPartitions(PICKUP)
        sorted_df.write.option("maxRecordsPerFile", max_rows).parquet(
            partition_path, mode="overwrite"
        )

    def _measure(self, max_rows: int) -> dict[str, tuple[int, int, bool]]:
        """Return ``(file_count, row_count, is_compact)`` for each month."""
        file_count = count("*")
        row_count = F.sum("rows")
        is_compact = bool_and(col("rows").between(1, max_rows) & col("follows"))
        is_compact &= file_count <= ceil(2 * row_count / max_rows)
        month_stats = (
            self._files().groupBy("part").agg(file_count, row_count, is_compact)
        )
        return {row[0]: row[1:] for row in month_stats.collect()}

    def _files(self) -> DataFrame:
        """Return each data file's row count, rank in its month and ``follows`` (no overlap with the previous file)."""
        pickup_time = coalesce(col(PICKUP), expr("TIMESTAMP_NTZ '-200000-01-01'"))
        file_stats = self._rows("_metadata.file_path AS file").groupBy("file")
        file_stats = file_stats.agg(
            count("*").alias("rows"),
            F.min(pickup_time).alias("first"),
            F.max(pickup_time).alias("last"),
        )
        data_files = files.list_data_files(self._spark, [self._path])
        month_window = Window.partitionBy("part").orderBy("first", "last", "file")
        return (
            data_files.select(
                col("_metadata.file_path").alias("file"),
                files.month_partition().alias("part"),
            )
            .join(file_stats, "file", "left")
            .select(
                "file",
                "part",
                zeroifnull("rows").alias("rows"),
                row_number().over(month_window).cast("long").alias("file_number"),
                coalesce(
                    lag("last").over(month_window) <= col("first"), lit(True)
                ).alias("follows"),
            )
        )

    def _rows(self, *extra_exprs: str) -> DataFrame:
        if not files.exists(self._spark, self._path):
            raise FileNotFoundError(f"There is no trip table at {self._path}")
        return (
            self._spark.read.schema(INGESTED_TRIPS)
            .parquet(self._path)
            .selectExpr(*INGESTED_TRIPS.names, *extra_exprs)
        )

    def _beside(self, name: str) -> str:
        return f"{self._path}_compaction/{name}"
